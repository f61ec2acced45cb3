"""Tests for what a build writes and excludes. All identifiers and keys are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from regvault.plans.build import (
    build_deliveries,
    prepare_build,
    read_outcomes,
    read_rows,
)
from regvault.plans.validation import Scope
from regvault.sources.uploads import read_line_files
from tests.support.samples import (
    delivery,
    make_described_measure,
    descriptor,
    make_keyed_measure,
    lines,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    select,
)

ANNE = "01017012345"
BJORN = "02028054321"
NOBODY = "03039099999"
PSEUDONYMS = [
    (ANNE, "PERSON_NO", 2**47),
    (BJORN, "PERSON_NO", 7),
    (BJORN, "PERSON_NO", 7),
]
TEST_KEY = b"a made-up key of thirty-two byte"


def test_reading_file_in_splits_preserves_lines_and_order(spark, tmp_path):
    file_lines = [["", "a;b\r", f"{i};x;;;"][i % 3] for i in range(900)]
    file_lines[5] = "longer than a stretch" * 30
    (tmp_path / "D.csv").write_bytes("\n".join(file_lines).encode())
    for split_bytes in (131, 1000):
        actual = to_multiset(
            read_line_files(spark, tmp_path, split_bytes), "line_no", "line"
        )
        assert_same_rows(actual, enumerate(file_lines, 1))
