-- One row per change in the ledger.
SELECT store, version, place, release_time, unnest(updates, recursive := true) FROM versions
