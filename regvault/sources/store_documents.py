"""Parse a store's JSON documents: the ledger, draft, catalog snapshots and pointer sets.

The loaders take a DataFrame with the `store_files` schema and return DataFrames matching the state
tables. A catalog or ledger may span several rows, one per page, each with the number of items on
earlier pages.
"""

from pyspark.sql import DataFrame

from regvault.functions.parsing import from_camel_case_json, is_json_object
from regvault.functions.sql import evaluate_once, matches
from regvault.runtime.frames import aggregate_by
from regvault.runtime.skew import repartition_if_small
from regvault.schemas import (
    CATALOG_DOCUMENT_SCHEMA,
    LEDGER_DOCUMENT_SCHEMA,
    POINTER_DOCUMENT_SCHEMA,
    STORE_METADATA_SCHEMA,
    VERSION_DOCUMENT_SCHEMA,
)

LEDGER_FILE = "datastore_versions.json"
DRAFT_FILE = "draft_version.json"
DRAFT_CATALOG_FILE = "metadata_all__DRAFT.json"

IS_VERSIONS_FILE = f"file_name IN ('{LEDGER_FILE}', '{DRAFT_FILE}')"
IS_CATALOG_FILE = matches(
    "file_name", "metadata_all__(?:[0-9]+_[0-9]+_[0-9]+|DRAFT)[.]json"
)
IS_POINTER_FILE = matches("file_name", "data_versions__[0-9]+_[0-9]+[.]json")


def version_file_names_expr(version: str) -> str:
    """Build a SQL array of the catalog and pointer file names for a major.minor.patch.0 version."""
    return f"""array(
        'metadata_all__' || replace(substring_index({version}, '.', 3), '.', '_') || '.json',
        'data_versions__' || replace(substring_index({version}, '.', 2), '.', '_') || '.json')"""


def find_unreadable_documents(store_files_df: DataFrame, file_filter: str) -> DataFrame:
    """Return the store and name of each file matching `file_filter` that is not a valid JSON object."""
    malformed_df = store_files_df.where(
        f"({file_filter}) AND NOT {is_json_object('body')}"
    )
    return malformed_df.selectExpr("store", "file_name")


def load_catalogs(store_files_df: DataFrame) -> DataFrame:
    """Parse catalogs into `catalog_entries` rows, with each entry's source `file_name` and `pos`."""
    position_expr = f"{_item_position_expr('i', store_files_df)} AS pos"
    return (
        repartition_if_small(
            store_files_df.where(IS_CATALOG_FILE), "store", "file_name"
        )
        .selectExpr(
            "* EXCEPT (body)",
            *_parse_version_exprs(
                "replace(file_name, 'DRAFT', '0_0_0')", "major", "minor", "patch"
            ),
            evaluate_once(
                document=from_camel_case_json("body", CATALOG_DOCUMENT_SCHEMA)
            ),
        )
        .selectExpr(
            "* EXCEPT (document)", "posexplode(document.data_structures) AS (i, entry)"
        )
        .selectExpr(
            "store", "major", "minor", "patch", "entry.*", "file_name", position_expr
        )
    )


def load_store_info(store_files_df: DataFrame) -> DataFrame:
    """Extract store metadata (text fields and `languages`) from each parseable ledger and catalog."""
    is_ledger = f"file_name = '{LEDGER_FILE}'"
    parsed_df = store_files_df.where(f"{is_ledger} OR {IS_CATALOG_FILE}").selectExpr(
        "store",
        "file_name",
        evaluate_once(document=from_camel_case_json("body", STORE_METADATA_SCHEMA)),
    )
    return aggregate_by(
        parsed_df.where("document IS NOT NULL"),
        ["store", "file_name"],
        *(
            f"max(IF({is_ledger}, document.{field}, document.data_store.{field})) AS {field}"
            for field in ("name", "label", "description")
        ),
        f"max(IF({is_ledger}, NULL, document.data_store.language_code)) AS language_code",
        f"max(IF({is_ledger}, NULL, document.languages)) AS languages",
    )


def load_pointers(store_files_df: DataFrame) -> DataFrame:
    """Load `data_pointers` rows with their `file_name`, keeping the last value of a duplicate key."""
    pointers_df = store_files_df.where(IS_POINTER_FILE).selectExpr(
        "store",
        "file_name",
        f"posexplode({from_camel_case_json('body', POINTER_DOCUMENT_SCHEMA)}) AS (pos, name, path)",
    )
    return aggregate_by(
        pointers_df, ["store", "file_name", "name"], "max_by(path, pos) AS path"
    ).selectExpr(
        "store",
        *_parse_version_exprs("file_name", "major", "minor"),
        "name",
        "path",
        "file_name",
    )


def load_versions(store_files_df: DataFrame) -> DataFrame:
    """Return one row per version in a ledger document and one row per draft document."""
    draft_expr = (
        f"array_compact(array({from_camel_case_json('body', VERSION_DOCUMENT_SCHEMA)}))"
    )
    ledger_expr = f"{from_camel_case_json('body', LEDGER_DOCUMENT_SCHEMA)}.versions"
    position_expr = f"{_item_position_expr('i', store_files_df)} AS version_pos"
    return (
        store_files_df.where(IS_VERSIONS_FILE)
        .selectExpr(
            "* EXCEPT (body)",
            f"posexplode(IF(file_name = '{DRAFT_FILE}', {draft_expr}, {ledger_expr})) AS (i, listed)",
        )
        .selectExpr("store", "file_name", position_expr, "listed.*")
    )


def extract_releases(versions_df: DataFrame) -> DataFrame:
    """Convert the ledger rows from `load_versions` to the `releases` schema."""
    return versions_df.where(f"file_name = '{LEDGER_FILE}'").selectExpr(
        "store",
        *_parse_version_exprs("version", "major", "minor", "patch"),
        "release_time",
        "update_type",
        "description",
        "coalesce(data_structure_updates, array()) AS updates",
    )


def extract_draft_changes(versions_df: DataFrame) -> DataFrame:
    """Convert the draft rows from `load_versions` to the `draft_changes` schema."""
    return (
        versions_df.where(f"file_name = '{DRAFT_FILE}'")
        .selectExpr("store", "posexplode(data_structure_updates) AS (i, change)")
        .selectExpr("store", "i + 1 AS pos", "change.*")
        .selectExpr(
            "store", "name", "pos", "description", "operation", "release_status"
        )
    )


def _item_position_expr(index: str, store_files_df: DataFrame) -> str:
    offset_expr = (
        "coalesce(n_before, 0)" if "n_before" in store_files_df.columns else "0"
    )
    return f"{offset_expr} + {index} + 1"


def _parse_version_exprs(version_expr: str, *components: str) -> list[str]:
    numbers_expr = f"regexp_extract_all({version_expr}, '[0-9]+', 0)"
    return [
        f"try_cast(get({numbers_expr}, {i}) AS int) AS {name}"
        for i, name in enumerate(components)
    ]
