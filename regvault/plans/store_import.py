"""Import stores from JSON documents into tables. Each store is imported in full or rejected."""

from pyspark.sql import DataFrame

from regvault.functions.parsing import is_json_object
from regvault.functions.sql import matches
from regvault.functions.versions import VERSION, format_version
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.schemas import TABLE_SCHEMAS
from regvault.sources import store_documents as documents
from regvault.sources.output import Output
from regvault.sources.store_documents import DRAFT_CATALOG_FILE, DRAFT_FILE, LEDGER_FILE

REJECTED_SCHEMA = "store string, file_name string, fault string"

_FILE_NAME_KEY = ["store", "file_name"]


def import_stores(store_files: DataFrame, output: Output) -> None:
    """Write the state tables and `store_info` for all valid stores, overwriting any earlier import.

    A store is valid if all documents required by its ledger exist and are readable, and it has no
    backup under `tmp/`, which would indicate an interrupted release. Other documents are ignored.
    Files that fail validation are listed in the `refused` table.
    """
    validated = materialize(_validate_files(store_files))
    rejected = validated.where("fault IS NOT NULL")
    valid_files = store_files.join(
        validated.join(rejected, "store", "left_anti"), _FILE_NAME_KEY, "left_semi"
    )
    versions = documents.load_versions(valid_files)
    attempt = output.begin_afresh("import_stores")
    attempt.write(
        {
            "releases": documents.extract_releases(versions),
            "draft_changes": documents.extract_draft_changes(versions),
            "catalog_entries": documents.load_catalogs(valid_files).drop(
                "file_name", "pos"
            ),
            "data_pointers": documents.load_pointers(valid_files).drop("file_name"),
            "store_info": documents.load_store_info(valid_files),
            "refused": rejected,
        }
    )
    attempt.commit()


def read_import_report(output: Output) -> DataFrame:
    """Return each store's import `status`, with error counts or a summary of the imported data."""

    def read_table(name: str, *columns: str) -> DataFrame:
        return output.read(name, TABLE_SCHEMAS[name]).selectExpr("store", *columns)

    store_info = output.read(
        "store_info", "store string, file_name string, label string"
    )
    combined = union_by_name(
        output.read("refused", REJECTED_SCHEMA),
        store_info.where(f"file_name = '{DRAFT_CATALOG_FILE}'"),
        read_table(
            "releases",
            f"{VERSION} AS version",
            "1 AS releases",
            "size(updates) AS changes",
        ),
        read_table("draft_changes", "1 AS staged"),
        read_table("catalog_entries", "1 AS entries"),
        read_table("data_pointers", "1 AS pointers"),
    )
    return aggregate_by(
        combined,
        ["store"],
        """CASE WHEN bool_or(fault = 'backup') THEN 'interrupted'
            WHEN count(fault) > 0 THEN 'incomplete' ELSE 'imported' END AS status""",
        "count_if(fault = 'missing') AS n_missing",
        "count_if(fault = 'unreadable') AS n_unreadable",
        "max(label) AS label",
        f"{format_version('max(version)')} AS latest_version",
        *(
            f"IF(count(fault) = 0, coalesce(sum({name}), 0), NULL) AS n_{name}"
            for name in ("releases", "changes", "staged", "entries", "pointers")
        ),
    )


def _validate_files(store_files: DataFrame) -> DataFrame:
    """Return one row per required file or backup, with any validation error in `fault`."""
    ledgers = documents.load_versions(store_files.where(f"file_name = '{LEDGER_FILE}'"))
    released_versions = ledgers.where(matches("version", "(?:[0-9]+[.]){3}0"))
    version_files_expr = documents.version_file_names_expr("version")
    store_files_expr = f"array('{LEDGER_FILE}', '{DRAFT_FILE}', '{DRAFT_CATALOG_FILE}')"
    required_files = union_by_name(
        released_versions.selectExpr(
            "store", f"explode({version_files_expr}) AS file_name"
        ),
        store_files.selectExpr("store", f"explode({store_files_expr}) AS file_name"),
    )
    existing_files = store_files.selectExpr(
        *_FILE_NAME_KEY, f"{is_json_object('body')} AS is_readable"
    )
    files = aggregate_by(
        union_by_name(required_files, existing_files),
        _FILE_NAME_KEY,
        "bool_or(is_readable IS NULL) AS is_needed",
        """CASE WHEN startswith(file_name, 'tmp/') THEN 'backup'
            WHEN count(is_readable) = 0 THEN 'missing'
            WHEN NOT bool_and(is_readable) THEN 'unreadable' END AS fault""",
    )
    return files.where("is_needed OR fault = 'backup'").drop("is_needed")
