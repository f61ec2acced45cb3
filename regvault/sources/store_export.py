"""Export the stored state as the JSON documents that file-based readers expect.

Each document is split into fragments, one per release, change, entry or pointer. Spark sorts the
fragments and a task streams them to the file, so no document is ever assembled in memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame

from regvault.functions.metadata import DEFAULT_LANGUAGE, ENTRY_STRUCT
from regvault.functions.parsing import from_camel_case_json, to_camel_case_json
from regvault.functions.paths import to_folder_name
from regvault.functions.sql import evaluate_once, literal, struct_expr
from regvault.functions.versions import IS_DRAFT_VERSION, format_version
from regvault.runtime.folders import open_in_task
from regvault.runtime.frames import union_by_name
from regvault.runtime.rows import map_rows
from regvault.schemas import ENTRY_SCHEMA, VERSION_DOCUMENT_SCHEMA
from regvault.sources.output import Output
from regvault.sources.store_documents import (
    DRAFT_CATALOG_FILE,
    DRAFT_FILE,
    IS_POINTER_FILE,
    LEDGER_FILE,
)
from regvault.sources.store_folders import list_documents, read_whole_documents

_DOCUMENT_SUMMARY_SCHEMA = """struct<
    versions array<struct<version string>>, data_structure_updates array<struct<name string>>,
    data_structures array<struct<name string>>>"""


def document_pieces(
    stores: DataFrame,
    releases: DataFrame,
    draft_changes: DataFrame,
    catalog_entries: DataFrame,
    data_pointers: DataFrame,
    store_info: DataFrame,
    draft_time: int,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Build the JSON fragments of all documents, keyed by `store` and `file_name`.

    `numbers` and `name` are the sort keys within a document. Fragments carry a JSON `item`, and
    the first also has the document's `opening` and `closing`. Every row of `stores`, which holds
    the draft's `update_type`, gets a ledger and a draft, even if they are empty.

    Store metadata comes from each document's row in `store_info`. A newer snapshot falls back to
    the draft catalog's metadata, and a store without any uses its key as its name and label.
    """
    language_expr = literal(language)
    store_metadata = store_info.selectExpr(
        "store",
        "file_name",
        "struct(name, label, description, language_code, languages) AS texts",
    )
    return union_by_name(
        _build_ledger_fragments(stores, releases, store_metadata, language_expr),
        _build_draft_fragments(stores, draft_changes, int(draft_time), language_expr),
        _build_catalog_fragments(catalog_entries, store_metadata, language_expr),
        _build_pointer_fragments(data_pointers),
    )


def write_documents(pieces: DataFrame, output: Output) -> None:
    """Write each document to `STORE/FILE_NAME` in the `documents` table folder, in one commit."""
    attempt = output.begin()
    folder = attempt.claim("documents", replace=True)
    fs, path = open_in_task(folder)
    fs.create_dir(path)
    document_index = stream_documents(pieces, folder, to_folder_name("store"))
    attempt.write(replace={"document_index": document_index})
    attempt.commit()


def stream_documents(pieces: DataFrame, root: str, store_folder: str) -> DataFrame:
    """Return each document's `store` and `file_name`, writing the files lazily on evaluation.

    `store_folder` is a SQL expression for a store's document folder, relative to `root`.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_fragments = (
        pieces.selectExpr("*", f"{store_folder} AS store_folder")
        .repartition(n_partitions, "store", "file_name")
        .sortWithinPartitions("store", "file_name", "numbers", "name")
    )
    return map_rows(
        sorted_fragments, partial(write_pieces, root), "store string, file_name string"
    )


def write_pieces(folder: str, pieces: Iterator[dict]) -> Iterator[dict]:
    """Stream one partition's sorted fragments to their files.

    Each file is written to a temporary path and renamed once complete, so failed or retried tasks
    are safe.
    """
    fs, root = open_in_task(folder)
    for (store, name), rows in groupby(
        pieces, key=itemgetter("store_folder", "file_name")
    ):
        first = next(rows)
        items = (row["item"] for row in chain([first], rows) if row["item"] is not None)
        fs.create_dir(f"{root}/{store}")
        temp_path = f"{root}/{store}/.{uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as file:
            file.write(first["opening"].encode())
            for pos, item in enumerate(items):
                file.write(((",\n" if pos else "\n") + item).encode())
            file.write(first["closing"].encode())
        fs.move(temp_path, f"{root}/{store}/{name}")
        yield {"store": first["store"], "file_name": name}


def read_documents(output: Output) -> DataFrame:
    """Read the exported documents, with `n_items` and `first_item` parsed from each `body`."""
    (folder,) = output.folders("documents")
    return with_item_summary(read_whole_documents(list_documents(output.spark, folder)))


def with_item_summary(store_files: DataFrame) -> DataFrame:
    """Add the item count (`n_items`) and `first_item` to each document or document page."""
    item_arrays = "outline.versions.version, outline.data_structure_updates.name"
    parsed = store_files.selectExpr(
        "*",
        evaluate_once(outline=from_camel_case_json("body", _DOCUMENT_SUMMARY_SCHEMA)),
    )
    return parsed.selectExpr(
        "store",
        "file_name",
        f"""bigint(array_size(IF({IS_POINTER_FILE}, json_object_keys(body),
            coalesce({item_arrays}, outline.data_structures.name)))) AS n_items""",
        f"get(coalesce({item_arrays}), 0) AS first_item",
        "body",
    )


def _json_envelope_exprs(key: str, keep_nulls: bool = True, **header: str) -> list[str]:
    """Build `opening` and `closing` for a document of `header` fields followed by array `key`."""
    header_json = (
        f"to_json({struct_expr(**header)}, map('ignoreNullFields', '{not keep_nulls}'))"
    )
    return [
        f"""regexp_replace({header_json}, '[}}]$', ',"{key}":[') AS opening""",
        "']}' AS closing",
    ]


def _metadata_field_expr(name: str, default: str) -> str:
    return f"IF(texts IS NULL, {default}, texts.{name})"


def _store_metadata_exprs() -> dict[str, str]:
    defaults = {"name": "store", "label": "store", "description": "''"}
    return {
        name: _metadata_field_expr(name, default) for name, default in defaults.items()
    }


def _build_ledger_fragments(
    stores: DataFrame, releases: DataFrame, store_metadata: DataFrame, language: str
) -> DataFrame:
    stores = stores.join(
        store_metadata.where(f"file_name = '{LEDGER_FILE}'"), "store", "left"
    )
    version = f"""struct(
        {format_version()}, description, release_time, {language}, update_type, updates)"""
    return union_by_name(
        stores.selectExpr(
            "store", *_json_envelope_exprs("versions", **_store_metadata_exprs())
        ),
        releases.selectExpr(
            "store",
            "array(-major, -minor, -patch) AS numbers",
            f"{to_camel_case_json(version, VERSION_DOCUMENT_SCHEMA, keep_nulls=True)} AS item",
        ),
    ).selectExpr("*", f"'{LEDGER_FILE}' AS file_name")


def _build_draft_fragments(
    stores: DataFrame, changes: DataFrame, draft_time: int, language: str
) -> DataFrame:
    header = {
        "version": f"'0.0.0.{draft_time}'",
        "description": "'Draft'",
        "releaseTime": str(draft_time),
        "languageCode": language,
        "updateType": "update_type",
    }
    change = "struct(name, description, operation, release_status AS releaseStatus)"
    return union_by_name(
        stores.selectExpr(
            "store", *_json_envelope_exprs("dataStructureUpdates", **header)
        ),
        changes.selectExpr(
            "store",
            "array(pos) AS numbers",
            "name",
            f"to_json({change}, map('ignoreNullFields', 'false')) AS item",
        ),
    ).selectExpr("*", f"'{DRAFT_FILE}' AS file_name")


def _build_catalog_fragments(
    entries: DataFrame, store_metadata: DataFrame, language: str
) -> DataFrame:
    version = f"IF({IS_DRAFT_VERSION}, 'DRAFT', concat_ws('_', major, minor, patch))"
    items = entries.selectExpr(
        "store",
        f"concat('metadata_all__', {version}, '.json') AS file_name",
        "name",
        f"{to_camel_case_json(ENTRY_STRUCT, ENTRY_SCHEMA)} AS item",
    )
    draft_metadata = store_metadata.where(f"file_name = '{DRAFT_CATALOG_FILE}'")
    files = (
        items.select("store", "file_name")
        .distinct()
        .join(store_metadata, ["store", "file_name"], "left")
        .join(
            draft_metadata.selectExpr("store", "texts AS draft_texts"), "store", "left"
        )
        .selectExpr("store", "file_name", "coalesce(texts, draft_texts) AS texts")
    )
    languages = _metadata_field_expr(
        "languages", f"array({struct_expr(code=language, label=language)})"
    )
    header = {
        "dataStore": struct_expr(
            **_store_metadata_exprs(),
            languageCode=_metadata_field_expr("language_code", language),
        ),
        "languages": f"coalesce({languages}, array())",
    }
    envelope_exprs = _json_envelope_exprs("dataStructures", keep_nulls=False, **header)
    return union_by_name(files.selectExpr("store", "file_name", *envelope_exprs), items)


def _build_pointer_fragments(pointers: DataFrame) -> DataFrame:
    pointer_json = "to_json(map(name, path))"
    return pointers.selectExpr(
        "store",
        "concat('data_versions__', major, '_', minor, '.json') AS file_name",
        "name",
        f"substr({pointer_json}, 2, length({pointer_json}) - 2) AS item",
        "'{' AS opening",
        "'}' AS closing",
    )
