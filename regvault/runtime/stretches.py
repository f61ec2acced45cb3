"""Split files into byte ranges so that large files are read by multiple tasks."""

from pyspark.sql import DataFrame

from regvault.runtime.frames import sum_column
from regvault.runtime.skew import estimate_task_count


def estimate_read_tasks(files: DataFrame, bytes_per_read: int) -> int:
    """Estimate the number of read tasks from the total `size` of `files`."""
    return estimate_task_count(
        files.sparkSession, sum_column(files, "size"), bytes_per_read
    )


def plan_file_splits(files: DataFrame, bytes_per_read: int, n_tasks: int) -> DataFrame:
    """Return one row per byte range [`start`, `stop`) of each `file`, skipping empty files."""
    return (
        files.where("size > 0")
        .selectExpr("*", f"explode(sequence(0, size - 1, {bytes_per_read}L)) AS start")
        .selectExpr("*", f"least(start + {bytes_per_read}, size) AS stop")
        .repartition(n_tasks, "file", "start")
    )
