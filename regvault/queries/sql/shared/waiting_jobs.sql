-- Each waiting job once, with its turn in job order.
SELECT *, target AS name, row_number() OVER (ORDER BY created_at, job_id) AS turn
FROM (SELECT DISTINCT * FROM jobs WHERE status IN ('queued', 'built'))
