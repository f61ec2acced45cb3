"""Check research, history and audit queries on a small store against hand-computed results."""

import pytest

from regvault.queries import get_standalone_queries
from tests.support import samples
from tests.support.samples import code, make_coded_measure, entry, period, variable
from tests.support.tables import assert_same_rows, to_multiset, write_tables

CURRENT_VERSION = (2, 0, 0)

# Query name -> (subset of columns to compare, all expected rows).
CASES = {
    "label_observations": (
        "name period_no value category n_rows n_units",
        [
            ("S", 1, "a", "old a 0", 2, 2),
            ("S", 2, "a", "old a 1", 1, 1),
            ("S", 2, "b", "old b 0", 1, 1),
            ("E", 1, "x", "old x 0", 1, 1),
        ],
    ),
    "follow_links": ("link_name unit_id linked_id target_value", [("L", 1, 2, "f")]),
    "status_by_spell": (
        "status_day status_value event_value n_units",
        [(10, "b", "x", 1)],
    ),
    "score_unusual_transitions": (
        "from_value to_value n_delivered n_released probability",
        [("a", "a", 1, 1, 0.4)],
    ),
    "check_code_dates": ("code n_lines first_day last_day", [("a", 1, 10, 10)]),
    "preview_change": (
        "n_kept n_added n_dropped n_new_units n_lost_units",
        [(1, 1, 3, 0, 1)],
    ),
    "diff_dataset_versions": (
        "name n_kept n_added n_dropped n_new_units n_lost_units",
        [("S", 1, 3, 1, 1, 1)],
    ),
    "dataset_history": (
        "name change_no next_version data_version",
        [
            ("S", 1, "2.0.0.0", "1.0.0.0"),
            ("S", 2, None, "2.0.0.0"),
            ("GONE", 1, "2.0.0.0", "1.0.0.0"),
            ("GONE", 2, None, None),
        ],
    ),
    "audit_coverage": (
        "name last_day n_unlisted_dates is_accurate",
        [
            ("S", 10, 1, False),
            ("E", 5, 0, False),
            ("L", 9, 0, True),
            ("F", 9, 0, False),
        ],
    ),
    "audit_drafts": (
        "name problem blocks_release",
        [("NEW", "entry_missing", True), ("NEW", "file_missing", False)],
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    status_measure = variable(
        "S", "Measure", periods=[period(0, 4, "a"), period(5, None, "ba")]
    )
    event_measure = variable("E", "Measure", periods=[period(0, None, "x")])
    coded_measure = make_coded_measure(
        [code("a", "1970-01-01", "1970-01-05"), code("b", "1970-01-01")]
    )
    status_rows = [(1, "a", 0), (1, "b", 10), (2, "a", 0), (2, "a", 10)]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        unit_types=samples.UNIT_TYPES,
        pseudonyms=[("001", "PERSON_NO", 1)],
        deliveries=[
            samples.delivery(
                1, samples.descriptor("STATUS", coded_measure), dataset="S"
            )
        ],
        delivery_lines=samples.lines(
            1, "001;a;1970-01-01;1970-01-01;", "001;a;1970-01-11;1970-01-11;"
        ),
        releases=[
            samples.release((1, 0, 0), {"S": "ADD", "GONE": "ADD"}),
            samples.release(CURRENT_VERSION, {"S": "CHANGE", "GONE": "REMOVE"}),
        ],
        draft_changes=[("s", "NEW", 1, "why", "ADD", "DRAFT")],
        catalog_entries=[
            entry(
                "S",
                CURRENT_VERSION,
                measure=status_measure,
                temporality="STATUS",
                temporal_status_dates=[0],
            ),
            entry("E", CURRENT_VERSION, measure=event_measure, temporality="EVENT"),
            entry(
                "L",
                CURRENT_VERSION,
                measure=variable("L", "Measure", "PERSON"),
                temporality="EVENT",
            ),
            entry("F", CURRENT_VERSION),
        ],
        data_pointers=[
            ("s", 1, 0, "S", "OLD"),
            *(("s", 2, 0, name, name) for name in "SELF"),
        ],
        observations=[
            *(("s", "OLD", unit_id, "a", 0, 0) for unit_id in (1, 3)),
            *(
                ("s", "S", unit_id, value, day, day)
                for unit_id, value, day in status_rows
            ),
            ("s", "E", 1, "x", 5, None),
            ("s", "L", 1, "2", 0, 9),
            ("s", "L", 2, "77", 0, 9),
            ("s", "F", 2, "f", None, 9),
        ],
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, source, name):
    columns, expected = CASES[name]
    assert_same_rows(
        to_multiset(get_standalone_queries()[name](spark, source), *columns.split()),
        expected,
    )
