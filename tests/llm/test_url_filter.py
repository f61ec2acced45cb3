import random
import re
import string
from urllib.parse import unquote

import pytest

from regvault.llm import queries
from regvault.llm.url_filter import MAX_RULES, VOCABULARY, Rule, Term, classify_urls
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support.tables import assert_same_rows, to_multiset, create_df, read_table

PAGES_SCHEMA = "page_id long, url string"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_verdict(page_id, url):
    _, _, after_scheme = (url or "").partition("://")
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    if matching_rules:
        rule = max(matching_rules, key=lambda rule: len(rule.host + rule.path))
        return page_id, host, path, rule.host + rule.path, rule.verdict
    normalized_url = unquote(url or "").lower()
    words = set("".join(c if c.isalpha() else " " for c in normalized_url).split())
    matched_terms = [
        term
        for term in VOCABULARY
        if term.text in (normalized_url if term.anywhere else words)
    ]
    soft_weights = [term.weight for term in matched_terms if not term.strict]
    is_blocked = (
        len(soft_weights) < len(matched_terms)
        or len(soft_weights) >= 2
        and sum(soft_weights) >= 1.5
    )
    return page_id, host, path, None, "block" if is_blocked else "allow"


def test_query_matches_reference(spark, sample_dir):
    expected = [
        reference_verdict(p["page_id"], p["url"])
        for p in read_table(sample_dir, "pages")
    ]
    assert_same_rows(
        to_multiset(queries.url_verdicts(spark, sample_dir), *RESULT_COLUMNS), expected
    )


def test_edge_case_urls_match_reference(spark):
    # Synthetic test URLs.
    fragments = "http :// :// . / / ? # - example net .ORG com /en/ /fr/ /de/ free bets sex É %41 \n 7"
    rng = random.Random(1)
    urls = [
        "".join(rng.choices(fragments.split(" "), k=rng.randint(0, 9)))
        for _ in range(3000)
    ]
    urls += [
        "x://example.net/en/",
        "x://a.Example.NET/e",
        "x://myexample.com/de/",
        "x://net",
        None,
    ]
    rows = [
        *enumerate(urls),
        (0, urls[0]),
        (None, "x://h/" + "a/" * 400_000 + "casino"),
    ]
    result_df = classify_urls(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
        queries.SITE_RULES,
    )
    assert_same_rows(
        to_multiset(result_df, *RESULT_COLUMNS),
        [reference_verdict(*row) for row in rows],
    )


def test_verdict_uses_word_boundaries_distinct_terms_and_weights(spark):
    # Synthetic test URLs.
    expected = {
        "http://casino7.test/": "block",
        "http://occasinox.test/": "allow",
        "http://a.test/%43asino": "block",
        "http://bestpornsite.test/": "block",
        "http://essex.test/alphabets": "allow",
        "http://poker.test/poker/poker": "allow",
        "http://poker.test/bonus": "block",
        "http://free.test/bonus": "allow",
    }
    results = collect_by_id(
        classify_urls(create_df(spark, PAGES_SCHEMA, list(enumerate(expected)))),
        "page_id",
    )
    assert {url: results[i].verdict for i, url in enumerate(expected)} == expected
    assert (results[6].terms, results[6].soft_weight) == (["bonus", "poker"], 1.5)


@pytest.mark.parametrize("vocabulary", [[], [Term("A", strict=True)]])
def test_rules_override_vocabulary_and_ties_resolve_to_first_rule(spark, vocabulary):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/b/")]
    row = classify_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "x://a.test/b/")]), rules, vocabulary
    ).first()
    assert (row.rule, row.verdict, row.n_strict) == (
        "a.test/",
        "allow",
        len(vocabulary),
    )


def test_handles_large_rule_list_and_enforces_max_rules(spark):
    rules = [Rule("block", f"site{n}.test", "/") for n in range(100_000)]
    rules.append(Rule("allow", "a.site7.test", ""))
    expected_rules = {
        "x://www.site99999.test/a": "site99999.test/",
        "x://b.a.site7.test/a": "a.site7.test",
        "x://" + "a." * 100_000 + "site8.test/": "site8.test/",
        "x://mysite7.test/": None,
        "x://site7.test": None,
    }
    pages_df = create_df(spark, PAGES_SCHEMA, list(enumerate(expected_rules)))
    assert_same_rows(
        to_multiset(classify_urls(pages_df, rules), "page_id", "rule"),
        list(enumerate(expected_rules.values())),
    )
    with pytest.raises(ValueError, match="at most"):
        classify_urls(pages_df, rules[:1] * (MAX_RULES + 1))


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_df(spark, PAGES_SCHEMA, [])).collect() == []
