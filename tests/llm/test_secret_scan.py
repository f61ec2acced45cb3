"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
import string

import pytest

from regvault.llm import queries
from regvault.llm.secret_model import (
    ALPHABET,
    generate_labelled_samples,
    train_randomness_model,
)
from regvault.llm.secret_scan import SECRET_KINDS, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_words,
    random_text,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
    read_table,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    (ASSIGNMENT_PATTERN, 2, 6),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"token PassWD api_key ſecret = = : \" ' abc . 😀 é \ufeff \n AKIA".split(" "),
    " ",
]
FRAGMENTS += ["Q7X2M9ZK", "0f3a9c41be7d", "zR8vLq2TnW5xKp0JhY3d"]


def reference_spans(text, model=None, whole_assignments=False):
    spans = [
        (match.start(0 if whole_assignments else group), kind_index, match.end(group))
        for kind_index, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text or "") if model else ():
        states = [0] + [ALPHABET.index(char) + 1 for char in match[0]]
        if sum(model.step_ratios[a][b] for a, b in zip(states, states[1:])) >= 12.005:
            spans.append((match.start(), 3, match.end()))
    return [
        (SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def reference_redact(text, model):
    result, cursor = "", 0
    for _, start, end in reference_spans(text, model):
        result += text[cursor:start] + "[SECRET]" if start >= cursor else ""
        cursor = max(cursor, end)
    return text and result + text[cursor:]


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(spark, {i: random_text(i, 50) for i in range(200)})
    return train_randomness_model(generate_labelled_samples(corpus))


@pytest.fixture(scope="module")
def tricky_texts() -> dict:
    rng = random.Random(1)
    texts = {
        i: "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for i in range(1500)
    }
    return texts | {-1: "token=token = abcdefg", -2: "é token=abcdef " * 20_000}


def test_query_matches_reference(spark, sample_dir):
    findings = collect_by_id(queries.secret_findings(spark, sample_dir))
    for document in read_table(sample_dir, "documents"):
        row = findings[document["doc_id"]]
        spans = reference_spans(document["text"], whole_assignments=True)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_KINDS[:3]
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = {1: "😀 Token = 'abcdef' token=abc", 2: "api_key:" + "0f" * 12}
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, expected_spans in {1: "assign:2:17", 2: "assign:0:32,hex:8:32"}.items():
        assert (
            findings[doc_id].base_sha256
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
        assert findings[doc_id].spans.startswith(expected_spans)


def test_spans_match_reference(spark, model, tricky_texts):
    findings_df = find_secrets(
        documents(spark, tricky_texts), model, min_log_ratio=12.005
    )
    expected = [
        (i, tuple(reference_spans(text, model))) for i, text in tricky_texts.items()
    ]
    assert {span[0] for _, spans in expected for span in spans} == set(SECRET_KINDS)
    assert_same_rows(to_multiset(findings_df), expected)


def test_redaction_matches_reference(spark, model, tricky_texts):
    input_df = documents(spark, tricky_texts).selectExpr("*", "length(text) AS n_chars")
    expected = {i: reference_redact(text, model) for i, text in tricky_texts.items()}
    assert_same_rows(
        to_multiset(
            redact_secrets(input_df, model, min_log_ratio=12.005),
            "doc_id",
            "text",
            "n_chars",
        ),
        [(i, text, len(text)) for i, text in expected.items()],
    )


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        ALPHABET,
        ALPHABET[:36],
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 4], k=rng.randint(24, 40)))
        for i in range(400)
    ]
    identifiers = [
        ("_", "", "-")[i % 3].join(random_words(1000 + i, 6)) for i in range(300)
    ]
    identifiers += """getElementsByTagName IllegalArgumentException MAX_RETRY_ATTEMPTS 4111111111111111
        internationalization /usr/share/doc/python3 release-notes-2024-05""".split()
    findings = collect_by_id(
        find_secrets(documents(spark, dict(enumerate(keys + identifiers))), model)
    )
    flagged = [
        any(span.kind == "random" for span in findings[i].spans)
        for i in range(len(findings))
    ]
    assert sum(flagged[: len(keys)]) >= 0.95 * len(keys)
    assert not any(flagged[len(keys) :])


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_dir, model):
    corpus = queries.read_table(spark, sample_dir, "documents")
    for result_df in (find_secrets(corpus, model), redact_secrets(corpus, model)):
        assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    model = train_randomness_model(generate_labelled_samples(edge_case_df))
    assert_same_rows(
        to_multiset(find_secrets(edge_case_df, model)),
        [(row[0], ()) for row in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        to_multiset(redact_secrets(edge_case_df, model)), to_multiset(edge_case_df)
    )
    empty_df = documents(spark, [])
    assert generate_labelled_samples(empty_df).where("NOT is_random").count() > 0
    assert (
        find_secrets(empty_df, model).collect()
        == redact_secrets(empty_df, model).collect()
        == []
    )


def test_log_ratios_are_zero_without_valid_samples(spark):
    rows = [(None, True), ("", False), ("a", None)]
    samples_df = create_df(spark, "text string, is_random boolean", rows)
    assert not any(map(any, train_randomness_model(samples_df).step_ratios))
