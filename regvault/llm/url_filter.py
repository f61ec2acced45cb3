"""Judging pages by their URLs alone, before any of their content is fetched or parsed."""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Tuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regvault.runtime.rows import arrow_schema


class Term(NamedTuple):
    """A telling word. Unless it may stand `anywhere`, no letter may touch it on either side."""

    text: str
    weight: float = 1.0
    strict: bool = False
    anywhere: bool = False


class Rule(NamedTuple):
    """A fixed verdict, 'allow' or 'block', for paths under `path` at `host` and its subdomains."""

    verdict: str
    host: str
    path: str


# Words that are typical of the addresses of adult, gambling, pharmacy and advertising sites.
VOCABULARY = (
    *(Term(text, strict=True, anywhere=True) for text in "porn hentai viagra".split()),
    *(
        Term(text, strict=True)
        for text in "xxx nsfw casino sportsbook cialis warez keygen".split()
    ),
    *(Term(text) for text in "adult sex sexy nude escort webcam dating".split()),
    *(Term(text) for text in "bet bets betting poker slots jackpot lottery".split()),
    *(
        Term(text)
        for text in "pills pharmacy payday replica crack torrent ads spam scam".split()
    ),
    *(
        Term(text, 0.5)
        for text in "free cheap win bonus prize cash loan hot x girls".split()
    ),
    *(Term(text, 0.5) for text in "click track tracker promo popup farm".split()),
)

MAX_RULES = 500_000

_FINDINGS_SCHEMA = """
    rule string, ruling string, n_strict int, n_soft int, soft_weight double, terms array<string>"""
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Sequence[Term] = VOCABULARY,
    min_soft_terms: int = 2,
    min_soft_weight: float = 1.5,
) -> DataFrame:
    """A `verdict`, 'allow' or 'block', for each row of `pages` (`page_id`, `url`).

    The longest rule that fits decides, and of equally long ones the first. Every task holds all
    rules, so more than `MAX_RULES` are an error. Where none fits, the words in the URL decide: an
    Aho-Corasick automaton finds the vocabulary in the whole URL, percent-decoded and in lower case.
    One strict term blocks; so do `min_soft_terms` distinct soft terms of `min_soft_weight` in all.
    Also returned are the URL's `host` and `path`, the `rule`, and the distinct `terms` found.

    A null URL, or one without '://', has an empty host and path. URLs of any length are searched
    whole. Every row gives one row, repeats and null ids included; other columns are ignored.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"there may be at most {MAX_RULES} rules")
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    parts = pages.selectExpr("page_id", "coalesce(url, '') AS url").selectExpr(
        "*",
        f"translate(regexp_extract(url, '{_HOST_PATH_PATTERN}', 1), '{upper}', '{lower}') AS host",
        f"regexp_extract(url, '{_HOST_PATH_PATTERN}', 2) AS path",
    )
    examined = parts.withColumn("found", _match_rules_and_terms(rules, vocabulary))
    suspect = f"n_strict > 0 OR n_soft >= {min_soft_terms} AND soft_weight >= {min_soft_weight}"
    return examined.select("page_id", "host", "path", "found.*").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(ruling, IF({suspect}, 'block', 'allow')) AS verdict",
        "* EXCEPT (page_id, host, path, rule, ruling)",
    )


def _match_rules_and_terms(rules: Sequence[Rule], vocabulary: Sequence[Term]) -> Column:
    """The rule for `host` and `path` and the terms in `url`, from one pass over the rows."""
    sites = _SiteRuleIndex(rules)
    findings_type = pa.struct(arrow_schema(_FINDINGS_SCHEMA))

    def examine(
        batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        search = _TermMatcher(vocabulary)
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            found = [
                sites.longest(host, path) + search.hits(url) for url, host, path in rows
            ]
            yield pa.array(found, findings_type)

    # Marked like this, the function is not copied into the filters that use its result.
    return F.arrow_udf(examine, f"struct<{_FINDINGS_SCHEMA}>").asNondeterministic()(
        "url", "host", "path"
    )


class _SiteRuleIndex:
    """Rules by domain, so that only those of a host's own domains are tried."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_domain = defaultdict(list)
        longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        for rank, (verdict, host, path) in enumerate(longest_first):
            self.by_domain[host.lower()].append((rank, path, host + path, verdict))
        self.depth = max(
            (domain.count(".") + 1 for domain in self.by_domain), default=0
        )

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", self.depth)
        fitting = [
            (rank, name, verdict)
            for first in range(len(labels))
            for rank, prefix, name, verdict in self.by_domain.get(
                ".".join(labels[first:]), ()
            )
            if path.startswith(prefix)
        ]
        return min(fitting)[1:] if fitting else (None, None)


class _TermMatcher:
    """An Aho-Corasick automaton over a vocabulary, with the boundary checks of its terms."""

    def __init__(self, vocabulary: Sequence[Term]):
        self.automaton = ahocorasick.Automaton()
        for term in vocabulary:
            self.automaton.add_word(
                term.text.lower(), term._replace(text=term.text.lower())
            )
        self.automaton.make_automaton()

    def hits(self, url: str) -> tuple[int, int, float, list[str]]:
        padded = f" {unquote(url).lower()} "
        found = {
            term
            for last, term in (
                self.automaton.iter(padded) if len(self.automaton) else ()
            )
            if term.anywhere
            or not (
                padded[last - len(term.text)].isalpha() or padded[last + 1].isalpha()
            )
        }
        soft = sorted(term.weight for term in found if not term.strict)
        texts = sorted(term.text for term in found)
        return len(found) - len(soft), len(soft), float(sum(soft)), texts
