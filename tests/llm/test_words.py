import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from regvault.llm.arrays import iter_text_slices
from regvault.llm.frames import bounded_sample
from regvault.llm.words import hash_words
from tests.llm.support import count_ids, tokenize_words

TEXTS_STRATEGY = st.lists(st.text("abAB éÉßs1_.\n\0😀漢", max_size=12), max_size=6)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_hashes_match_iff_words_match(texts):
    hashed_words = hash_words(texts)
    assert np.diff(hashed_words.bounds).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]
    expected = [word for text in texts for word in tokenize_words(text)]
    assert hashed_words.lengths.tolist() == list(map(len, expected))
    assert hashed_words.hashes.tolist() == [
        hash_words([word]).hashes[0] for word in expected
    ]
    assert len(set(hashed_words.hashes)) == len(set(expected))


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_text_slices_preserve_content_and_order(texts):
    slices = iter_text_slices([pa.array([None, *texts], pa.string())], 10)
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == [
        "",
        *texts,
    ]


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [
        count_ids(bounded_sample(spark.range(0, 9000, 1, n), "id", 500)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 500
    assert bounded_sample(spark.range(20), "id", 500).count() == 20
