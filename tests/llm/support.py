"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """weight node identity key row ids spans tokens words hash label place queue p score
    host path verdict digest shard class_id fingerprint paragraph content item_id hit i""".split()

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü ber lich tion".split()
)


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate nonsense words. Different seeds are very unlikely to give the same sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_cjk_text(seed: int, n_characters: int) -> str:
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5000), k=n_characters))
    )


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


LONG_TEXT = random_text(-1, 120_000)

# Null, empty, punctuation-only, short and very long texts, ties, a duplicate row and a null id.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \n?! ", "a"),
    (4, "one", "b"),
    (5, "😀 straße 漢字 e\u0301\u00a0x", "b"),
    (6, LONG_TEXT, "a"),
    (7, random_text(7, 40), "a"),
    (7, random_text(7, 40), "a"),
    (8, random_text(7, 40), None),
    (None, random_text(9, 40), "b"),
]


def documents(spark: SparkSession, rows: list | dict) -> DataFrame:
    """Create a `DOCUMENTS_SCHEMA` DataFrame from a list of rows or an id-to-text mapping."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, list(rows.items()) if isinstance(rows, dict) else rows
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def count_ids(rows) -> Counter:
    return Counter(
        row[0] for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+", (text or "").casefold())


def count_shingles(words: list[str], size: int = 5) -> Counter:
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    )


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}n{i}" if i in positions else word for i, word in enumerate(words)
    ]
