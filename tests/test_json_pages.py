"""Large JSON documents are read in pages. All documents, valid or corrupt, are synthetic."""

import json
from collections import defaultdict
from random import Random

from regvault.queries import files
from regvault.sources import store_documents
from regvault.sources.json_pages import read_pages
from regvault.sources.store_folders import read_store_files
from regvault.sources.uploads import list_files
from tests.support.tables import assert_same_rows, to_multiset, dicts

# Strings that resemble JSON syntax, or that put a split boundary inside an escape sequence.
EDGE_CASE_STRINGS = ['"},{"', "\\", '\\"', "\\" * 90, "]}", "[{", ",", "blå 😀", ""]


def random_document(rng: Random) -> bytes:
    def make_value(depth: int):
        factories = [
            lambda: rng.choice([*EDGE_CASE_STRINGS, 1.5, None]),
            lambda: [make_value(depth - 1) for _ in range(rng.randrange(4))],
            lambda: make_object(depth - 1),
        ]
        return rng.choice(factories if depth else factories[:1])()

    def make_object(depth: int) -> dict:
        return {
            rng.choice(EDGE_CASE_STRINGS): make_value(depth)
            for _ in range(rng.randrange(4))
        }

    def make_array() -> list:
        return [
            make_object(2) if rng.random() < 0.9 else make_value(1)
            for _ in range(rng.randrange(30))
        ]

    members = {
        key: rng.choice([make_array, make_array, lambda: make_value(2)])()
        for key in EDGE_CASE_STRINGS[:5]
    }
    return json.dumps(
        members, indent=rng.choice([None, 1]), ensure_ascii=False
    ).encode()


def parsed(text: str | bytes) -> dict | None:
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_pages_reconstruct_document_and_all_parse_only_if_it_is_valid(spark, tmp_path):
    rng, documents = Random(4), {}
    for i in range(150):
        content = random_document(rng)
        delimiter_offsets = [
            offset for offset, byte in enumerate(content) if byte in b'",[]{}'
        ][1:]
        pos = rng.choice(delimiter_offsets)
        corrupted = [
            content[:pos],
            content[:pos] + content[pos + 1 :],
            content[: pos + 1] + content[pos:],
        ]
        documents[str(i)] = rng.choice(corrupted) if i % 2 else content
        (tmp_path / str(i)).write_bytes(documents[str(i)])

    pages = defaultdict(list)
    files_df = list_files(spark, tmp_path).select("file", "size")
    for page in dicts(read_pages(files_df, bytes_per_read=61, n_tasks=4)):
        pages[page["file"].rpartition("/")[2]].append(
            (parsed(page["body"]), page["n_before"])
        )

    for name, content in documents.items():
        document = parsed(content)
        assert (document is None) == any(page is None for page, _ in pages[name]), name
        if document is not None:
            actual = [
                row
                for page, n_before in pages[name]
                for row in parse_page_items(page, n_before)
            ]
            assert sorted(actual) == sorted(parse_page_items(document, 0)), name
    assert sum(map(len, pages.values())) > 10 * len(documents)


def parse_page_items(page: dict, item_offset: int) -> list[tuple]:
    items_by_key = {
        key: value if isinstance(value, list) else [value]
        for key, value in page.items()
    }
    return [
        (key, item_index, json.dumps(item))
        for key_index, (key, items) in enumerate(items_by_key.items())
        for item_index, item in enumerate(items, item_offset if key_index == 0 else 0)
    ]


def test_reads_large_catalog_in_parallel_and_rejects_truncated_catalog(spark, tmp_path):
    entries = [
        {"name": f"D{n}", "subjectFields": EDGE_CASE_STRINGS} for n in range(400)
    ]
    languages = [{"code": "no", "label": "Norsk"}]
    catalog = {
        "dataStore": {"name": "s"},
        "dataStructures": entries,
        "languages": languages,
    }
    release_log = {
        "name": "s",
        "versions": [{"version": f"{n}.0.0.0"} for n in range(900, 0, -1)],
    }
    documents_dir = tmp_path / "s/datastore"
    documents_dir.mkdir(parents=True)
    (documents_dir / "metadata_all__1_0_0.json").write_text(json.dumps(catalog))
    (documents_dir / "metadata_all__2_0_0.json").write_text(json.dumps(catalog)[:-5000])
    (documents_dir / "datastore_versions.json").write_text(json.dumps(release_log))

    pages_df = read_store_files(spark, tmp_path, bytes_per_page=10_000)
    catalog_pages_df = pages_df.where("file_name = 'metadata_all__1_0_0.json'")
    sizes = dicts(
        catalog_pages_df.selectExpr(
            "spark_partition_id() AS task", "length(body) AS size"
        )
    )
    assert (
        len(to_multiset(sizes, "task")) > 3
        and max(row["size"] for row in sizes) < 12_000
    )
    loaded = to_multiset(
        store_documents.load_catalogs(pages_df), "pos", "name", "subject_fields"
    )
    assert_same_rows(
        loaded, [(n + 1, f"D{n}", tuple(EDGE_CASE_STRINGS)) for n in range(400)]
    )
    assert_same_rows(
        to_multiset(store_documents.load_versions(pages_df), "version_pos", "version"),
        [(901 - n, f"{n}.0.0.0") for n in range(1, 901)],
    )
    assert_same_rows(
        to_multiset(store_documents.load_store_info(pages_df), "name", "languages"),
        [("s", None), ("s", (("no", "Norsk"),))],
    )
    unreadable_df = store_documents.find_unreadable_documents(pages_df, "true")
    assert_same_rows(to_multiset(unreadable_df), [("s", "metadata_all__2_0_0.json")])
    assert (
        files.read_catalog_files(spark, tmp_path, stores_dir=str(tmp_path)).count()
        == 400
    )


def test_small_pages_share_partitions_and_temporary_files_are_skipped(spark, tmp_path):
    catalog = json.dumps({"dataStructures": [{"name": f"D{n}"} for n in range(500)]})
    for store in ("s", ".unfinished", "_temporary"):
        (tmp_path / store).mkdir()
        (tmp_path / store / "metadata_all__1_0_0.json").write_text(catalog)

    pages_df = read_store_files(spark, tmp_path, bytes_per_page=100)
    partition_ids = [
        row.task
        for row in pages_df.selectExpr("spark_partition_id() AS task").collect()
    ]
    assert (
        len(partition_ids) > 80
        and len(set(partition_ids)) <= spark.sparkContext.defaultParallelism
    )
    assert_same_rows(
        to_multiset(store_documents.load_catalogs(pages_df), "store", "pos", "name"),
        [("s", n + 1, f"D{n}") for n in range(500)],
    )
