"""Storage for the pseudonym mapping, laid out so that lookups avoid shuffling it.

The `pseudonyms` table has one row per identifier and is bucketed by `BUCKET_KEY`, so a join only
shuffles the other side. `is_new` distinguishes pairs issued here from imported ones. For reverse
lookups, which check whether a pseudonym is in use, `pseudonym_filters` holds a Bloom filter of the
pseudonyms in each file of each bucket.

The mapping is append-only. Each append adds a part to both tables. Parts are compacted in tiers,
and all are rebucketed whenever the mapping exceeds twice its buckets' target capacity. A vault
contains identifiers: store it separately from published data and restrict access to it.
"""

from pyspark.sql import DataFrame

from regvault.functions import bloom
from regvault.runtime.buckets import read_buckets, write_buckets
from regvault.runtime.frames import empty_dataframe, aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import listed, estimate_task_count
from regvault.schemas import IDENTIFIER_KEY, TABLE_SCHEMAS
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables

PAIRS_SCHEMA = f"{TABLE_SCHEMAS['pseudonyms']}, is_new boolean"
PAIRS_PER_BUCKET = 2_000_000
# A join sorts both sides in this order, which is fastest with the high-cardinality key first.
BUCKET_KEY = ["identifier", "id_type"]

_PAIRS = "pseudonyms"
_FILTERS = "pseudonym_filters"
_BLOOM_FILTER_SCHEMA = "file string, slot bigint, block array<bigint>"
_PSEUDONYM_KEY = "id_type, pseudonym"


class Vault:
    """The pseudonym mapping stored in an output folder.

    Joins against it run one task per bucket, so the bucket count is at least the shuffle partition
    count of the session that first writes it.
    """

    def __init__(self, output: Output, pairs_per_bucket: int = PAIRS_PER_BUCKET):
        self.output = output
        self.spark = output.spark
        self.pairs_per_bucket = pairs_per_bucket

    @property
    def n_buckets(self) -> int:
        return self.output.note("n_buckets") or 0

    @property
    def n_pairs(self) -> int:
        """An upper bound on the number of committed pairs."""
        return sum(self._part_sizes)

    def pairs(self) -> DataFrame:
        """Read all committed pairs as a single bucketed table."""
        if not (folders := self.output.folders(_PAIRS)):
            return empty_dataframe(self.spark, PAIRS_SCHEMA)
        return read_buckets(
            self.spark, folders, PAIRS_SCHEMA, self._bucket_key, self.n_buckets
        )

    def possible_holders(self, candidates: DataFrame) -> DataFrame:
        """Return a superset of the pairs that match `candidates` on `id_type` and `pseudonym`.

        Only files whose Bloom filter matches are read. A large candidate set would match nearly
        every filter, so in that case pruning is skipped and all pairs are returned.
        """
        block_counts = {
            self._blocks_for(n_pairs, self.n_buckets) for n_pairs in self._part_sizes
        }
        if not block_counts:
            return self.pairs()
        slot_exprs = ", ".join(
            bloom.block_id_for(_PSEUDONYM_KEY, n_blocks) for n_blocks in block_counts
        )
        probes = candidates.selectExpr(
            f"{bloom.key_mask(_PSEUDONYM_KEY)} AS bits",
            f"explode(array({slot_exprs})) AS slot",
        )
        if (probe_slots := listed(probes, "slot")) is None:
            return self.pairs()
        matches = (
            self.output.read(_FILTERS, _BLOOM_FILTER_SCHEMA)
            .where(f"slot IN ({', '.join(map(str, probe_slots)) or 'NULL'})")
            .join(probes, "slot")
            .where(bloom.might_contain("block", "bits"))
        )
        if (files := listed(matches, "file")) is None:
            return self.pairs()
        return self.output.read_partitioned(_PAIRS, PAIRS_SCHEMA, files).drop("attempt")

    def take_over(self, tables: Tables) -> None:
        """Import the identifiers in the `pseudonyms` table that are not yet in the vault.

        Existing identifiers keep their pseudonyms. The table is not read if it is unchanged since
        the last import.
        """
        fingerprint = tables.edition("pseudonyms")
        if fingerprint and fingerprint == self.output.note("taken_over"):
            return
        to_import = tables.pseudonyms
        attempt = self.output.begin()
        if self.n_buckets:
            to_import = materialize(
                to_import.join(self.pairs(), IDENTIFIER_KEY, "left_anti")
            )
        self._append(
            to_import.selectExpr(*IDENTIFIER_KEY, "pseudonym", "false AS is_new"),
            attempt,
        )
        attempt.note(taken_over=fingerprint)
        attempt.commit()

    def add(self, new_pairs: DataFrame, attempt: Attempt) -> None:
        """Append materialized pairs with `is_new` set. Their identifiers must not already exist."""
        self._append(
            new_pairs.selectExpr(*IDENTIFIER_KEY, "pseudonym", "true AS is_new"),
            attempt,
        )

    @property
    def _bucket_key(self) -> list[str]:
        """The bucket columns. If none are recorded, `id_type` comes first until rebucketing."""
        return self.output.note("bucket_key") or IDENTIFIER_KEY

    @property
    def _part_sizes(self) -> list[int]:
        return self.output.note("part_sizes") or []

    @staticmethod
    def _blocks_for(n_pairs: int, n_buckets: int) -> int:
        return bloom.required_blocks(n_pairs // n_buckets)

    def _append(self, pairs: DataFrame, attempt: Attempt) -> None:
        if not (n_added := pairs.count()):
            return
        total = sum(self._part_sizes) + n_added
        bucket_key = self._bucket_key
        n_buckets = self.n_buckets
        n_retained_parts = attempt.n_settled_parts
        if total > 2 * n_buckets * self.pairs_per_bucket:
            n_shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            n_buckets = max(
                estimate_task_count(self.spark, total, self.pairs_per_bucket),
                n_shuffle_partitions,
            )
            bucket_key, n_retained_parts = BUCKET_KEY, 0
        part_sizes = [
            *self._part_sizes[:n_retained_parts],
            total - sum(self._part_sizes[:n_retained_parts]),
        ]
        pairs = union_by_name(
            attempt.take_parts(_PAIRS, PAIRS_SCHEMA, n_retained_parts), pairs
        )
        attempt.take_parts(_FILTERS, _BLOOM_FILTER_SCHEMA, n_retained_parts)

        deduplicated = aggregate_by(
            pairs.repartition(n_buckets, *bucket_key),
            bucket_key,
            "min(pseudonym) AS pseudonym",
            "bool_and(is_new) AS is_new",
        )
        write_buckets(
            deduplicated, folder := attempt.claim(_PAIRS), bucket_key, n_buckets
        )
        bloom_blocks = aggregate_by(
            self.spark.read.schema(PAIRS_SCHEMA).parquet(folder),
            [
                f"'attempt={attempt.id}/' || _metadata.file_name AS file",
                f"{bloom.block_id_for(_PSEUDONYM_KEY, self._blocks_for(part_sizes[-1], n_buckets))} AS slot",
            ],
            f"{bloom.key_mask_agg(_PSEUDONYM_KEY)} AS block",
        )
        attempt.append(_FILTERS, bloom_blocks.sortWithinPartitions("slot"))
        attempt.note(bucket_key=bucket_key, n_buckets=n_buckets, part_sizes=part_sizes)
