"""Group spelling variants under their most frequent form.

The vocabulary is indexed in a `count_trie` whose leaves are range-partitioned into equal-sized
shards. The shard boundaries form the upper levels of the trie. Each word traverses those levels, is
routed to the shards reachable within its edit budget, and is matched against the leaves there. A
shard returns one row per word, so word pairs are never written or shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regvault.functions.sql import literal
from regvault.llm.arrays import apply_text_udf, split_batches_by_key, expand_runs
from regvault.llm.count_trie import CountTrie, EncodedWords, search_trie
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
WORDS_PER_SHARD = 100_000
MAX_SHARDS = 100_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHARDED_WORDS_SCHEMA = "shard int, is_query boolean, path long, word string, n long"
_SEARCH_RESULTS_SCHEMA = "word string, n long, n_near long, best string, best_n long"


def extract_words(documents: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return `doc_id` and `word` for each match of `pattern` in the full text, lowercasing A-Z.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are
    ignored.
    """
    matches = documents.selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, {literal(pattern)}, 0)) AS run"
    )
    # `lower` is much faster, but would also change non-ASCII letters.
    word_expr = f"""IF(octet_length(run) = length(run), lower(run),
        translate(run, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'))"""
    return matches.selectExpr("doc_id", f"{word_expr} AS word")


def build_vocabulary(
    words: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its count `n`."""
    counts = aggregate_by(
        words.where(f"length(word) >= {min_length}"), ["word"], "count(*) AS n"
    )
    return counts.where(f"n >= {min_count}")


def group_spellings(
    vocabulary: DataFrame, min_ratio: float = 2, words_per_shard: int = WORDS_PER_SHARD
) -> DataFrame:
    """Map each `word` in a vocabulary (`word`, `n`) to its preferred `form` and its `root`.

    Two words are neighbours if their Levenshtein distance in code points is exactly one; `n_near`
    counts a word's neighbours. `form` is the most frequent neighbour (ties go to the first in sort
    order) and `form_n` is its count. Both are null unless that count is at least `min_ratio` times
    the word's own. `root` is the end of the chain of forms, or the word itself if it has no form.

    Words may be empty, of any length and in any script. Counts of duplicate words are summed. Rows
    with a null word or a null or non-positive count are dropped, an empty vocabulary produces no
    rows, and other columns are ignored. `words_per_shard` bounds task memory without affecting the
    result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or forms could go round in a circle"
        )
    valid_words = vocabulary.where("word IS NOT NULL AND n > 0")
    path = apply_text_udf(
        lambda words: pa.array(EncodedWords(words.to_pylist()).paths()), "long", "word"
    )
    words = materialize(
        aggregate_by(valid_words, ["word"], "bigint(sum(n)) AS n").withColumn(
            "path", path
        )
    )
    boundaries = _compute_shard_boundaries(words, words_per_shard)
    n_partitions = max(
        len(boundaries) + 1, words.sparkSession.sparkContext.defaultParallelism
    )
    shard_results = (
        words.mapInArrow(partial(_assign_to_shards, boundaries), _SHARDED_WORDS_SCHEMA)
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard", "is_query", "path")
        .mapInArrow(_search_shards, _SEARCH_RESULTS_SCHEMA)
    )
    neighbour_stats = aggregate_by(
        shard_results,
        ["word", "n"],
        "sum(n_near) AS n_near",
        "min(struct(-best_n, best)).best AS best",
        "max(best_n) AS best_n",
    )
    has_form = f"best_n >= {min_ratio} * n"
    forms = neighbour_stats.selectExpr(
        "word",
        f"IF({has_form}, best, NULL) AS form",
        "n",
        "n_near",
        f"IF({has_form}, best_n, NULL) AS form_n",
    )
    return _resolve_roots(materialize(forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _compute_shard_boundaries(words: DataFrame, words_per_shard: int) -> np.ndarray:
    """Return the trie paths that separate shards. A large leaf may appear more than once."""
    n_words = words.count()
    n_cores = words.sparkSession.sparkContext.defaultParallelism
    min_shards = min(n_cores, 10 * n_words // words_per_shard)
    n_shards = min(max(math.ceil(n_words / words_per_shard), min_shards), MAX_SHARDS)
    quantiles = [shard / n_shards for shard in range(1, n_shards)]
    return np.array(
        quantiles and words.approxQuantile("path", quantiles, 0.1 / n_shards), np.int64
    )


def _assign_to_shards(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each word once for the shard that indexes it, and as a query for each reachable shard.

    Words in a leaf on a shard boundary are salted across all shards that share the leaf.
    """
    n_shards = len(cuts) + 1
    for batch in batches:
        paths = batch["path"].to_numpy()
        words = EncodedWords(batch["word"].to_pylist())
        first_shard = cuts.searchsorted(paths)
        last_shard = cuts.searchsorted(paths, "right")
        salt = words.end_hashes(words.lengths)[0].view(np.int64)
        yield _build_shard_batch(
            batch, first_shard + salt % (last_shard - first_shard + 1), False
        )

        routes = []
        for query_idx, first_shard, last_shard in search_trie(cuts, paths):
            branch, offsets = expand_runs(last_shard - first_shard + 1)
            routes.append(
                np.unique(query_idx[branch] * n_shards + first_shard[branch] + offsets)
            )
        query_idx, shard_ids = np.divmod(np.unique(np.concatenate(routes)), n_shards)
        yield _build_shard_batch(batch.take(query_idx), shard_ids, True)


def _build_shard_batch(
    words: pa.RecordBatch, shard_ids: np.ndarray, is_query: bool
) -> pa.RecordBatch:
    routing_columns = {
        "shard": shard_ids.astype(np.int32),
        "is_query": np.full(len(shard_ids), is_query),
    }
    return pa.record_batch(
        routing_columns | {name: words[name] for name in ("path", "word", "n")}
    )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one shard's words in memory at a time and stream its queries against the index."""
    indexed_shard = None
    for (shard, is_query), group in groupby(
        split_batches_by_key(batches, "shard", "is_query"), lambda r: r[0]
    ):
        group_batches = (batch for _, batch in group)
        if not is_query:
            sort_keys = [("n", "descending"), ("word", "ascending")]
            indexed_words = pa.concat_batches(list(group_batches)).sort_by(sort_keys)
            indexed_shard, trie = shard, CountTrie(indexed_words["word"].to_pylist())
        elif shard == indexed_shard:
            yield from (
                _query_shard(trie, indexed_words, queries) for queries in group_batches
            )


def _query_shard(
    trie: CountTrie, indexed_words: pa.RecordBatch, queries: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each query's neighbour count and most frequent neighbour in this shard.

    A query with no neighbours is returned only if the shard contains its leaf.
    """
    n_neighbours = np.zeros(len(queries), np.int64)
    best_idx = np.full(len(queries), len(indexed_words))
    for query_idx, word_idx in trie.near_words(queries["word"].to_pylist()):
        np.add.at(n_neighbours, query_idx, 1)
        np.minimum.at(best_idx, query_idx, word_idx)
    best_matches = indexed_words.take(pa.array(best_idx, mask=n_neighbours == 0))
    columns = {"word": queries["word"], "n": queries["n"], "n_near": n_neighbours}
    results = pa.record_batch(
        columns
        | {"best": best_matches["word"], "best_n": best_matches["n"].fill_null(0)}
    )
    return results.filter(
        (n_neighbours > 0) | np.isin(queries["path"].to_numpy(), trie.leaves)
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow along each link, so few rounds are needed."""
    links = forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "false AS is_final"
    )
    while not (unresolved := links.where("NOT is_final")).isEmpty():
        parent_links = links.selectExpr(
            "word AS root", "root AS higher", "is_final AS is_top"
        )
        updated_links = join_lookup(
            unresolved, parent_links, ["root"], "left"
        ).selectExpr(
            "word",
            "coalesce(higher, root) AS root",
            "coalesce(is_top, true) AS is_final",
        )
        links = materialize(union_by_name(links.where("is_final"), updated_links))
    return forms.join(links, "word", "left").selectExpr(
        *forms.columns, "coalesce(root, word) AS root"
    )
