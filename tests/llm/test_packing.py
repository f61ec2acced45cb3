import random
import zlib
from collections import Counter, defaultdict, deque
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regvault.llm import queries
from regvault.llm.packing import PackingSettings, assemble_sequences, pack_documents
from regvault.llm.round_robin import CREDIT_PER_TOKEN, plan_turns, with_credits
from regvault.llm.tokenization import TextEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    dicts,
    create_df,
    read_table,
)

QUEUES_SCHEMA = "queue string, total long, weight long"
QUEUED_DOCS_SCHEMA = "row long, queue string, position long, doc_tokens long"
ROWS = [(i, random_text(i, 1 + i % 90), "abbccc"[i % 6]) for i in range(240)]


@pytest.fixture(scope="module")
def ids_of_text():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def assert_contiguous(pieces: list[dict], group_col: str, offset_col: str) -> dict:
    """Assert that each group's pieces are contiguous from 0 and return the total length per group."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[group_col]] and piece["length"] > 0
        lengths[piece[group_col]] += piece["length"]
    return lengths


def count_tokens_by_source(pieces: list[dict]) -> list[Counter]:
    mixtures = defaultdict(Counter)
    for piece in pieces:
        mixtures[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [mixtures[sequence_id] for sequence_id in range(len(mixtures))]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    path = Path(queries.get_tokenizer_path()).with_name(name)
    fragments = [
        *"   \n\t\x1c\x85\xa0\u2003\u3000aéЖ\u0301\xad漢😀1.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encoder = TextEncoder(path.read_text("utf-8"), 1)
    tokenizer = Tokenizer.from_file(str(path))
    for batch in (texts, [""], [" "]):
        encoded = encoder(pa.array(["skipped", *batch])[1:]).to_pylist()
        assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in batch
        ]


def collect_planned_tokens(
    spark, lengths: dict[str, list[int]], credits_df, window: int, n_rounds: int
):
    """Return (stream position, queue, queue position) for each token, in merged stream order."""
    rows = [
        (queue, sum(doc_lengths[:index]), length)
        for queue, doc_lengths in lengths.items()
        for index, length in enumerate(doc_lengths)
    ]
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    queued_df = create_df(spark, QUEUED_DOCS_SCHEMA, indexed_rows).join(
        credits_df, "queue"
    )
    return sorted(
        (
            piece.sequence_id * window + piece.offset + i,
            queue,
            position + piece.start + i,
        )
        for row in plan_turns(queued_df, window, n_rounds).collect()
        for queue, position, _ in [rows[row.row]]
        for piece in row.pieces
        for i in range(piece.length)
    )


@pytest.mark.parametrize("min_run", [1, 6])
def test_plan_matches_reference_deficit_round_robin_for_any_rounds_per_task(
    spark, min_run
):
    lengths = {"a": [400, 1, 499], "b": [2000], "c": [3], "d": [50] * 50}
    queue_rows = [
        (queue, sum(lengths[queue]), weight)
        for queue, weight in zip("abcd", [3, 7, 1, 16])
    ]
    credits_df = with_credits(create_df(spark, QUEUES_SCHEMA, queue_rows), 13, min_run)
    queues = sorted(dicts(credits_df), key=lambda queue: queue["queue"])
    expected = []
    pending = {queue: deque(range(total)) for queue, total, _ in queue_rows}
    available_credit = dict.fromkeys(pending, 0)
    while any(pending.values()):
        for queue in queues:
            queue["deficit"] += queue["quantum"]
            if queue["deficit"] >= queue["run"]:
                queue["deficit"] -= queue["run"]
                available_credit[name := queue["queue"]] += queue["run"]
                while available_credit[name] >= CREDIT_PER_TOKEN and pending[name]:
                    available_credit[name] -= CREDIT_PER_TOKEN
                    expected.append((len(expected), name, pending[name].popleft()))

    assert queues[0]["quantum"] / CREDIT_PER_TOKEN == pytest.approx(13 * 3 / 27)
    for n_rounds in (1, 7, 10_000):
        assert (
            collect_planned_tokens(spark, lengths, credits_df, 13, n_rounds) == expected
        )


def test_plan_is_exact_for_tens_of_trillions_of_tokens(spark):
    totals = {"a": 10**13 + 1, "b": 3 * 10**13 + 7, "c": 5000}
    credits_df = with_credits(
        create_df(spark, QUEUES_SCHEMA, [(q, n, n) for q, n in totals.items()]),
        2048,
        64,
    )
    last_rows = [
        (row_id, queue, totals[queue] - 5000, 5000)
        for row_id, queue in enumerate(totals)
    ]
    plan_df = plan_turns(
        create_df(spark, QUEUED_DOCS_SCHEMA, last_rows).join(credits_df, "queue"),
        2048,
        128,
    )
    pieces = dicts(plan_df.selectExpr("row", "inline(pieces)"))
    assert assert_contiguous(pieces, "row", "start") == {0: 5000, 1: 5000, 2: 5000}
    assert sum(assert_contiguous(pieces, "sequence_id", "offset").values()) == 15_000


def test_many_sources_do_not_cause_excessive_fragmentation(spark):
    rows = [(i, random_text(i, 150 + i % 90), f"s{i % 1000}") for i in range(1500)]
    pieces = dicts(pack_documents(documents(spark, rows), queries.get_tokenizer_path()))
    assert np.median([piece["length"] for piece in pieces]) >= 64
    mixtures, cumulative = count_tokens_by_source(pieces), Counter()
    totals = sum(mixtures, Counter())
    for mixture in mixtures:
        cumulative += mixture
        progress = cumulative.total() / totals.total()
        assert all(
            abs(cumulative[source] - n * progress) < 2 * 64
            for source, n in totals.items()
        )


def test_query_packs_each_token_once_into_full_sequences(
    spark, sample_dir, ids_of_text
):
    ids_by_doc = {
        row["doc_id"]: ids_of_text(row["text"])
        for row in read_table(sample_dir, "documents")
    }
    pieces = dicts(queries.packed_pieces(spark, sample_dir))
    assert assert_contiguous(pieces, "doc_id", "start") == {
        i: len(token_ids) for i, token_ids in ids_by_doc.items()
    }
    lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert {lengths[sequence_id] for sequence_id in range(len(lengths) - 1)} == {2048}
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        expected_bytes = encode_token_ids(
            token_ids[piece["start"] : piece["start"] + piece["length"]]
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(expected_bytes),
            len(token_ids),
        )
    mixtures = count_tokens_by_source(pieces)
    totals = sum(mixtures, Counter())
    for mixture in mixtures[:-2]:
        assert all(
            abs(mixture[s] - 2048 * n / totals.total()) < 20 for s, n in totals.items()
        )


def test_windows_match_source_weights_regardless_of_partitioning(spark):
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    results = []
    for n_partitions, rounds in ((1, 10_000), (5, 3)):
        settings = PackingSettings(
            window=101, weights=weights, min_run=1, rounds_per_task=rounds
        )
        corpus = documents(spark, ROWS).repartition(n_partitions)
        results.append(
            dicts(pack_documents(corpus, queries.get_tokenizer_path(), settings))
        )
    assert_same_rows(to_multiset(results[0]), to_multiset(results[1]))

    mixtures = count_tokens_by_source(results[0])
    last_a, last_b = (
        max(i for i, counts in enumerate(mixtures) if counts[source]) for source in "ab"
    )
    assert 20 < last_a < last_b - 20
    for n, mixture in enumerate(mixtures[:last_a], 1):
        assert abs(mixture["a"] - 50.5) < 3 and abs(mixture["b"] - 30.3) < 1
        assert abs(sum(counts["b"] for counts in mixtures[:n]) - 30.3 * n) < 1.01
    assert all(
        abs(mixture["b"] - 60.6) < 2 for mixture in mixtures[last_a + 2 : last_b - 1]
    )


def test_preserves_proportions_across_many_sources(spark, ids_of_text):
    rows = [
        (i, random_text(i, 1 + i % 90), f"s{i % 90}" if i % 7 else None)
        for i in range(360)
    ]
    results = []
    for n_partitions, rounds in ((1, 10_000), (5, 3)):
        settings = PackingSettings(window=512, min_run=1, rounds_per_task=rounds)
        corpus = documents(spark, rows).repartition(n_partitions)
        results.append(
            dicts(pack_documents(corpus, queries.get_tokenizer_path(), settings))
        )
    assert_same_rows(to_multiset(results[0]), to_multiset(results[1]))

    pieces = results[0]
    ids_by_doc = {i: ids_of_text(text) for i, text, _ in rows}
    assert assert_contiguous(pieces, "doc_id", "start") == {
        i: len(token_ids) for i, token_ids in ids_by_doc.items()
    }
    assert all(
        p["ids"]
        == encode_token_ids(ids_by_doc[p["doc_id"]][p["start"] :][: p["length"]])
        for p in pieces
    )
    lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert {lengths[sequence_id] for sequence_id in range(len(lengths) - 1)} == {512}
    mixtures = count_tokens_by_source(pieces)
    totals = sum(mixtures, Counter())
    cumulative = Counter()
    for mixture in mixtures:
        cumulative += mixture
        for source, n in totals.items():
            # A source deviates from its target by at most one turn's tokens plus its deficit.
            share = n / totals.total()
            assert (
                abs(cumulative[source] - share * cumulative.total()) < share * 512 + 2
            )


def test_handles_edge_case_rows(spark, ids_of_text):
    settings = PackingSettings(rounds_per_task=16)
    packed_df = pack_documents(
        make_edge_case_documents(spark), queries.get_tokenizer_path(), settings
    )
    pieces = dicts(packed_df)
    tokens = Counter(
        (piece["doc_id"], piece["start"] + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece["ids"], "<u4").tolist())
    )
    assert tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, text, _ in EDGE_CASE_ROWS
        for indexed_token in enumerate(ids_of_text(text))
    )

    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    stream = b"".join(piece["ids"] for piece in sorted_pieces)
    sequences = sorted(assemble_sequences(packed_df, pad_id=7).collect())
    padding = encode_token_ids([7] * (-tokens.total() % 2048))
    assert b"".join(row.ids for row in sequences) == stream + padding
    assert (
        pack_documents(documents(spark, []), queries.get_tokenizer_path()).collect()
        == []
    )


def test_power_of_two_length_is_not_padded_and_missing_weight_raises(spark):
    corpus = documents(spark, [(i, "", "a") for i in range(4)])
    packed_df = pack_documents(corpus, queries.get_tokenizer_path())
    assert assemble_sequences(packed_df).first() == (0, 4, encode_token_ids([1] * 4))
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(
            corpus, queries.get_tokenizer_path(), PackingSettings(weights={"b": 1})
        )
