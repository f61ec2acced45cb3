"""All abusive text and credentials in this file are synthetic test data."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from regvault.llm import queries
from regvault.runtime.scratch import materialize
from tests.llm.support import (
    documents,
    replace_random_words,
    count_ids,
    make_edge_case_documents,
    random_words,
    random_text,
)

CLEAN_DOCS = {i: random_text(i, 120) for i in range(100, 400)}
TOXIC_DOCS = {i: f"{random_text(i, 60)} you stupid idiot" for i in range(400, 440)}
BENCHMARK_ITEM = random_text(1000, 30)
INJECTED_DOCS = {
    500: CLEAN_DOCS[100],
    501: " ".join(replace_random_words(random_words(101, 120), 1, seed=1)),
    502: f"{random_text(502, 90)} {BENCHMARK_ITEM}",
    503: f"{random_text(503, 90)} password=hunter22 end",
    # Has the lowest ID in its duplicate class, but is filtered out before deduplication.
    50: f"{CLEAN_DOCS[102]} stupid idiot",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i in TOXIC_DOCS)) for i in [*CLEAN_DOCS, *TOXIC_DOCS][::2]]
    tables = {
        "documents": documents(spark, CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_output_contains_exactly_the_clean_and_redacted_documents(spark, corpus_dir):
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        503: INJECTED_DOCS[503].replace("hunter22", "[SECRET]")
    }


@pytest.mark.parametrize(
    ("condition", "kept"), [("true", {1, 3, 4, 5, 6, 7, None}), ("false", set())]
)
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, corpus_dir, condition, kept
):
    df = input_df = make_edge_case_documents(spark).where(condition)
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, corpus_dir))
    assert set(count_ids(df)) == kept
