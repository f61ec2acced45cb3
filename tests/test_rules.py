"""Tests for line, descriptor, code list and patch rules, with hand-computed expected results.

The malformed lines and documents are synthetic.
"""

import json
from datetime import date, timedelta

import pytest

from regvault.functions.parsing import is_json_object
from regvault.operators import patches
from regvault.operators.descriptor_checks import filter_valid_descriptors
from regvault.operators.entries import catalog_entries
from regvault.plans.validation import load_checked_descriptors
from regvault.queries import intake, metadata, validation
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.samples import (
    code,
    make_coded_measure,
    delivery,
    make_described_measure,
    descriptor,
    make_keyed_measure,
    lines,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    dicts,
    create_df,
    settings,
)

LINE_CASES = [
    ("FIXED", "STRING", "001;x;;2020-01-01;", []),
    ("FIXED", "STRING", "001;x;;2020-01-01;\r", []),
    ("FIXED", "STRING", "001;x;;2020-01-01", ["field_count"]),
    ("FIXED", "STRING", '001;"a;b";;2020-01-01;', ["field_count"]),
    ("FIXED", "STRING", "", ["field_count"]),
    ("FIXED", "STRING", ";;;;", ["missing_id", "missing_value", "bad_period"]),
    ("FIXED", "STRING", "001;x;2020-01-01;2020-01-01;", ["bad_period"]),
    ("FIXED", "LONG", "001;-9223372036854775808;;1880-04-14;", []),
    (
        "FIXED",
        "LONG",
        "001;9223372036854775808;;1880-04-13;",
        ["bad_value", "bad_date"],
    ),
    ("FIXED", "LONG", "001;1.0;;2059-09-18;", ["bad_value"]),
    ("FIXED", "DOUBLE", "001;+1.5E-3;;2059-09-19;", ["bad_date"]),
    ("FIXED", "DOUBLE", "001;1e999;;2020-1-1;", ["bad_value", "bad_date"]),
    ("FIXED", "DOUBLE", "001;Infinity;;2020-01-01 ;", ["bad_value", "bad_date"]),
    ("FIXED", "DATE", "001;1582-10-10;;2024-02-29;", []),
    ("FIXED", "DATE", "001;0000-01-01;;2023-02-29;", ["bad_value", "bad_date"]),
    ("STATUS", "STRING", "001;x;2020-01-01;2020-01-01;", []),
    ("STATUS", "STRING", "001;x;2020-01-01;2020-01-02;", ["bad_period"]),
    ("ACCUMULATED", "STRING", "001;x;2020-01-01;;", ["bad_period"]),
    ("EVENT", "STRING", "001;x;2020-01-01;;", []),
    ("EVENT", "STRING", "001;x;2020-01-02;2020-01-01;", ["bad_period"]),
    ("weekly", "odd", "001;x;2020-01-02;2020-01-01;", []),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_rules(spark, make_tables, ansi):
    cases = list(enumerate(LINE_CASES))
    source = make_tables(
        deliveries=[
            delivery(n, descriptor(c[0], make_described_measure(c[1])))
            for n, c in cases
        ],
        delivery_lines=[(n, 1, case[2]) for n, case in cases],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = to_multiset(
            validation.check_rows(spark, source), "delivery_id", "rule"
        )
    assert_same_rows(actual, [(n, rule) for n, case in cases for rule in case[3]])


def test_detects_overlap_with_any_earlier_period_of_same_unit(spark, make_tables):
    periods = [
        ("01", "20"),
        ("02", "03"),
        ("10", "11"),
        ("21", "22"),
        ("25", ""),
        ("25", "26"),
    ]
    content = [
        f"a;x;2020-01-{start};{stop and '2020-01-' + stop};" for start, stop in periods
    ]
    source = make_tables(
        deliveries=[delivery(1, descriptor("EVENT"))],
        delivery_lines=lines(1, *content, content[3], "b;x;2020-01-02;;"),
    )
    actual = to_multiset(validation.check_overlaps(spark, source), "line_no")
    assert_same_rows(actual, [(2,), (3,), (5,), (7,)])


def test_is_json_object_accepts_only_single_complete_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": null}], "a": "\\u00e5"}\r\n',
        '{"end_of_text": 1}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{",
        '{"a": 1',
        "{}}",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    invalid += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1,,2]}',
        '{"a": "\n"}',
    ]
    texts_df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    actual = to_multiset(texts_df.selectExpr("text", is_json_object("text")))
    assert_same_rows(actual, [(text, text in valid) for text in valid + invalid])


def test_type_mismatch_does_not_affect_other_fields(spark, make_tables):
    content = json.dumps(
        descriptor(subjectFields="society", populationDescription={"a": [1]})
    )
    source = make_tables(
        unit_types=samples.UNIT_TYPES, deliveries=[delivery(1, content)]
    )
    assert_same_rows(
        to_multiset(intake.read_descriptors(spark, source), "readable", "n_measures"),
        [(True, 1)],
    )
    violations = to_multiset(validation.check_descriptors(spark, source), "rule")
    assert_same_rows(violations, [("missing_field",), ("language",)])


def test_code_lists_are_split_at_validity_boundaries(spark, make_tables):
    recurring_codes = [
        code("b", "1970-01-11", "1970-01-20", "first b"),
        code("a", "1969-12-31"),
        code("b", "1970-01-21", None, "second b"),
    ]
    codes_with_gap = [
        code("a", "1970-01-01", "1970-01-10"),
        code("b", "1970-01-21", "1970-01-30"),
    ]
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[
            delivery(
                1, descriptor(measure=make_coded_measure(recurring_codes, ["99"]))
            ),
            delivery(2, descriptor(measure=make_coded_measure(codes_with_gap))),
        ],
    )
    assert_same_rows(
        to_multiset(metadata.code_list_periods(spark, source)),
        [
            (1, 1, -1, 9, 1, "99"),
            (1, 2, 10, 19, 2, "99"),
            (1, 3, 20, None, 2, "99"),
            (2, 1, 0, 9, 1, ""),
            (2, 2, 10, 19, 0, ""),
            (2, 3, 20, 29, 1, ""),
        ],
    )
    period_codes_df = metadata.codes_per_period(spark, source).where(
        "delivery_id = 1 AND period_no > 1"
    )
    assert_same_rows(
        to_multiset(period_codes_df, "period_no", "pos", "category", "is_missing"),
        [
            (2, 1, "first b", False),
            (2, 2, "label a", False),
            (2, 3, "label 99", True),
            (3, 1, "label a", False),
            (3, 2, "second b", False),
            (3, 3, "label 99", True),
        ],
    )


def test_large_code_list_with_short_validity_periods(spark, make_tables):
    def to_iso_date(epoch_days: int) -> str:
        return str(date(1970, 1, 1) + timedelta(epoch_days))

    code_list = [
        code(str(n), to_iso_date(n), to_iso_date(n + 1)) for n in range(200)
    ] + [code("always", to_iso_date(0))]
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[delivery(1, descriptor(measure=make_coded_measure(code_list)))],
    )
    expected = [
        [*(str(n) for n in (d - 1, d) if 0 <= n < 200), "always"] for d in range(202)
    ]
    assert_same_rows(
        to_multiset(
            metadata.codes_per_period(spark, source),
            "period_no",
            "start_day",
            "pos",
            "code",
        ),
        [
            (d + 1, d, *item)
            for d, codes in enumerate(expected)
            for item in enumerate(codes, 1)
        ],
    )
    (entry,) = dicts(catalog_entries(load_checked_descriptors(Tables(spark, source))))
    periods = entry["measure_variable"]["represented_variables"]
    assert [
        [item["code"] for item in p["value_domain"]["code_list"]] for p in periods
    ] == expected


def coded(
    codes=("2", "10", "2"), since="1970-01-01", sentinels=("8", "9"), **overrides
) -> dict:
    code_list = [
        code(value, since, label=f"new {value} {pos}")
        for pos, value in enumerate(codes)
    ]
    return descriptor(
        measure=make_coded_measure(code_list, sentinels) | overrides.pop("measure", {}),
        **overrides,
    )


PATCH_CASES = [
    (coded(), []),
    (coded(codes=("2", "2", "10")), []),
    (coded(temporality="EVENT"), ["temporality"]),
    (coded(attributeVariables=[]), ["attributes"]),
    (coded(sensitivityLevel="SECRET"), ["sensitivity"]),
    (coded(unit="FAMILY"), ["identifier"]),
    (coded(measure={"format": "x"}), ["measure"]),
    (coded(since="1970-01-02"), ["period_span"]),
    (coded(sentinels=("9", "8")), ["missing_values"]),
    (coded(codes=("2", "10", "10")), ["codes"]),
    (descriptor(measure=make_keyed_measure("PERSON")), ["key_type", "measure"]),
    (descriptor(measure=make_described_measure()), ["domain_kind"]),
    (
        descriptor(
            measure=make_coded_measure(
                [code("2", "1970-01-01"), code("10", "1980-01-01")]
            )
        ),
        ["period_count"],
    ),
]


@pytest.fixture
def patching(spark, make_tables):
    """Return the entries built from `PATCH_CASES` and the single released entry they target."""
    period = samples.period(0, None, ["2", "10", "2", "8", "9"], ["8", "9"])
    released_entry = samples.entry(
        "A", measure=samples.variable("A", "Measure", periods=[period])
    )
    released_entry["identifier_variables"] *= 2
    released_entry["temporal_end"] = {
        "description": "to be dropped",
        "successors": None,
    }
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        catalog_entries=[released_entry],
        deliveries=[
            delivery(n, c[0], "metadata", dataset="A")
            for n, c in enumerate(PATCH_CASES)
        ],
    )
    tables = Tables(spark, source)
    return (
        catalog_entries(filter_valid_descriptors(load_checked_descriptors(tables))),
        tables.catalog_entries,
    )


def test_patch_rules(patching):
    actual = to_multiset(
        patches.join_patches_to_entries(*patching).select("delivery_id", "broken_rules")
    )
    assert_same_rows(
        actual, [(n, tuple(case[1])) for n, case in enumerate(PATCH_CASES)]
    )


def test_patch_updates_only_descriptive_fields_and_is_idempotent(patching):
    patch_df = patching[0].where("delivery_id = 0")
    released_df = patching[1]

    def apply_patch(entries_df):
        joined_df = patches.join_patches_to_entries(patch_df, entries_df)
        return patches.apply_patches(joined_df).select("store", "entry.*")

    (old,), (new,) = dicts(released_df), dicts(apply_patch(released_df))
    domain = new["measure_variable"]["represented_variables"][0]["value_domain"]
    labels = [item["category"] for item in domain["code_list"]]
    assert labels == ["new 10 1", "new 2 0", "new 2 2", "label 8", "label 9"]
    assert (new["population_description"], new["temporal_end"]) == ("everyone", None)
    assert new["identifier_variables"] == old["identifier_variables"][:1]
    for field in ("attribute_variables", "temporal_coverage", "temporal_status_dates"):
        assert new[field] == old[field]
    assert dicts(apply_patch(apply_patch(released_df))) == [new]
