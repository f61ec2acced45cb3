"""The vault avoids shuffling the mapping in joins and fully scanning it in collision checks.

All identifiers are synthetic.
"""

from collections import Counter

import pytest

from regvault.operators import pseudonyms
from regvault.plans.mapping import Issuer
from regvault.queries import pseudonyms as queries
from regvault.runtime.scratch import materialize
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from regvault.sources.vault import Vault
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
    select,
    settings,
)
from tests.test_skew import NO_BROADCAST_CONF

SECRETS = "id_type string, secret binary"


def pairs(spark, start: int, end: int):
    columns = ["string(id) AS identifier", "'T' AS id_type", "3 * id AS pseudonym"]
    return spark.range(start, end).selectExpr(*columns)


def add(vault: Vault, mappings_df) -> None:
    txn = vault.output.begin()
    vault.add(mappings_df, txn)
    txn.commit()


@pytest.fixture(scope="module")
def vault(spark, tmp_path_factory) -> Vault:
    """Build a 20-bucket vault in two parts: 20,000 mappings duplicated at source, and 100 new."""
    folder = tmp_path_factory.mktemp("with space+%41")
    vault = Vault(Output(spark, folder), pairs_per_bucket=2000)
    existing_df = pairs(spark, 0, 20_000)
    vault.take_over(Tables(spark, folder, pseudonyms=existing_df.union(existing_df)))
    add(vault, pairs(spark, 20_000, 20_100))
    return Vault(Output(spark, folder))


def test_deduplicates_identifiers_and_leaves_no_catalog_tables(spark, vault):
    assert_same_rows(
        to_multiset(vault.pairs()),
        [(str(n), "T", 3 * n, n >= 20_000) for n in range(20_100)],
    )
    assert vault.n_buckets == 20 and not spark.catalog.listTables(pattern="regvault*")


def test_join_distributes_hot_key_without_shuffling_mapping(spark, vault):
    lines_df = spark.range(30_000, numPartitions=6).selectExpr(
        "1L AS delivery_id",
        "id AS line_no",
        "IF(id % 3 = 1, NULL, 'T') AS unit_id_type",
        "CASE id % 3 WHEN 0 THEN '20050' WHEN 1 THEN 'plain' ELSE string(id) END AS unit_id",
    )
    key_counts_df = (
        lines_df.groupBy("unit_id_type", "unit_id")
        .count()
        .toDF("id_type", "identifier", "n_uses")
    )
    with settings(spark, NO_BROADCAST_CONF):
        hot_keys_df = pseudonyms.get_hot_key_mappings(
            key_counts_df.dropna(), vault.pairs(), vault.n_buckets
        )
        result_df = pseudonyms.pseudonymize_ids(
            lines_df, vault.pairs(), hot_keys_df
        ).selectExpr(
            "line_no",
            "unit_id_pseudonym",
            "unit_id_is_new",
            "spark_partition_id() AS task",
        )
        rows = result_df.collect()

    units = [
        (n, [20_050, None, n if n < 20_100 else None][n % 3]) for n in range(30_000)
    ]
    expected = [(n, unit and 3 * unit, (unit or 0) >= 20_000) for n, unit in units]
    assert_same_rows(Counter(row[:3] for row in rows), expected)
    assert (
        max(Counter(row.task for row in rows).values())
        < 1.2 * len(rows) / vault.n_buckets
    )

    plan_lines = get_physical_plan(result_df).split("Initial Plan")[0].splitlines()
    mapping_side = [line for line in plan_lines if not line.lstrip().startswith(":")]
    assert any("Bucketed: true" in line for line in mapping_side)
    assert not any("Exchange" in line or "Aggregate" in line for line in mapping_side)


def test_small_pseudonym_lookup_reads_only_matching_files(spark, vault):
    unassigned_df = spark.range(300).selectExpr(
        "'T' AS id_type", "3 * id + 1 AS pseudonym"
    )
    lookup_df = create_df(
        spark, "id_type string, pseudonym long", [("T", 30), ("T", 60_003), ("U", 90)]
    )
    assert vault.possible_holders(unassigned_df).inputFiles() == []

    pruned_df = vault.possible_holders(unassigned_df.union(lookup_df))
    assert len(pruned_df.inputFiles()) == 2 and len(vault.pairs().inputFiles()) > 35
    assert_same_rows(
        to_multiset(pruned_df.join(lookup_df, lookup_df.columns), "identifier"),
        [("10",), ("20001",)],
    )


def test_file_pruning_has_no_false_negatives(spark, vault):
    for start in (0, 7777, 19_990, 20_080):
        lookup_df = pairs(spark, start, start + 20)
        assert (
            vault.possible_holders(lookup_df).join(lookup_df, "pseudonym").count() == 20
        )


def test_pruned_and_full_mappings_generate_same_pseudonyms(spark, vault):
    identifiers_df = materialize(pairs(spark, -15, 0).drop("pseudonym"))
    secrets_df = create_df(spark, SECRETS, [("T", b"made up")])
    pruned_dfs = []

    def find_possible_collisions(candidates_df):
        pruned_dfs.append(vault.possible_holders(candidates_df))
        return pruned_dfs[-1]

    generated_df = pseudonyms.draw_pseudonyms(
        identifiers_df, find_possible_collisions, secrets_df, bits=16
    )
    assert_same_rows(
        to_multiset(generated_df),
        to_multiset(
            pseudonyms.generate_pseudonyms(
                identifiers_df, vault.pairs(), secrets_df, bits=16
            )
        ),
    )
    assert len(pruned_dfs) > 1 and all(len(df.inputFiles()) < 10 for df in pruned_dfs)


def test_vault_compacts_and_rebuckets_as_it_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("regvault.sources.output.PARTS_PER_MERGE", 2)
    vault = Vault(Output(spark, tmp_path), pairs_per_bucket=10)
    layouts = []
    for start in range(0, 240, 40):
        add(vault, pairs(spark, start, start + 40))
        layouts.append((len(vault.output.folders("pseudonyms")), vault.n_buckets))

    assert layouts == [(1, 8), (1, 8), (2, 8), (1, 8), (1, 20), (2, 20)]
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            pairs(spark, 0, 240).join(vault.pairs(), ["id_type", "identifier"]).count()
            == 240
        )
    assert vault.possible_holders(pairs(spark, 0, 240)).count() == 240


def test_source_mapping_is_reimported_only_when_changed(spark, make_tables, tmp_path):
    def provider(id_type: str, identifiers: list[str]) -> dict[str, int]:
        return dict.fromkeys(identifiers, 9)

    source = make_tables(pseudonyms=[("01", "T", 1)] * 2)
    identifiers_df = create_df(
        spark,
        "id_type string, identifier string",
        [("T", "01"), ("T", "1"), ("U", "01")],
    )
    issuer = Issuer.from_provider(Output(spark, tmp_path / "vault"), provider)
    expected = [("01", "T", 1, False), ("1", "T", 9, True), ("01", "U", 9, True)]
    assert_same_rows(
        to_multiset(issuer.mapping_for(identifiers_df, Tables(spark, source))), expected
    )

    paths_before = set(tmp_path.rglob("*"))
    issuer.mapping_for(identifiers_df, Tables(spark, source))
    assert set(tmp_path.rglob("*")) == paths_before

    make_tables(pseudonyms=[("1", "T", 5), ("2", "T", 6)])
    mapping_df = issuer.mapping_for(identifiers_df, Tables(spark, source))
    assert_same_rows(to_multiset(mapping_df), [*expected, ("2", "T", 6, False)])


def test_vault_join_sorts_by_identifier_first(spark, vault):
    with settings(spark, NO_BROADCAST_CONF):
        lookup_df = materialize(pairs(spark, 0, 9))
        plan = get_physical_plan(
            lookup_df.join(vault.pairs(), ["id_type", "identifier"])
        )
    assert "SortMergeJoin [identifier" in plan and plan.count("Exchange") == 1


def test_supports_legacy_vault_bucketed_by_id_type_first(spark, tmp_path, monkeypatch):
    vault = Vault(Output(spark, tmp_path), pairs_per_bucket=10)
    with monkeypatch.context() as patch:
        patch.setattr("regvault.sources.vault.BUCKET_KEY", ["id_type", "identifier"])
        txn = vault.output.begin()
        vault.add(pairs(spark, 0, 40), txn)
        txn.note(bucket_key=None)
        txn.commit()

    lookup_df = materialize(pairs(spark, 0, 200))
    for start, end, n_parts in [(40, 80, 2), (80, 200, 1)]:
        add(vault, pairs(spark, start, end))
        assert len(vault.output.folders("pseudonyms")) == n_parts
        with settings(spark, NO_BROADCAST_CONF):
            assert (
                lookup_df.join(vault.pairs(), ["id_type", "identifier"]).count() == end
            )
