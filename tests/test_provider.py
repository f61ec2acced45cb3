"""Tests for requests to a slow or failing pseudonym provider. Identifiers are synthetic."""

import json
import time
from pathlib import Path
from uuid import uuid4

import pytest

from regvault.operators.provider import ProviderLimits, Provider
from regvault.plans.mapping import ProviderError, fetch_pseudonyms
from regvault.queries.pseudonyms import PROVIDER_RESULTS_SCHEMA, lookup_pseudonyms
from regvault.sources.output import Output
from tests.support import samples
from tests.support.tables import assert_same_rows, to_multiset, create_df

IDENTIFIERS_SCHEMA = "id_type string, identifier string"


def make_recording_provider(
    log_dir: Path, should_fail=lambda identifiers, n_calls: False
) -> Provider:
    """Return a provider that logs each call to `log_dir` and raises if `should_fail` returns true."""
    log_dir.mkdir()

    def provider(id_type: str, identifiers: list[str]) -> dict[str, int]:
        start = time.time()
        has_failed = should_fail(identifiers, len(list(log_dir.iterdir())))
        time.sleep(0.05)
        call = {"type": id_type, "asked": identifiers, "failed": has_failed}
        (log_dir / uuid4().hex).write_text(
            json.dumps(call | {"span": [start, time.time()]})
        )
        if has_failed:
            raise TimeoutError(identifiers[0])
        return {
            identifier: int(identifier) + len(id_type) for identifier in identifiers
        }

    return provider


def read_recorded_calls(log_dir: Path) -> list[dict]:
    return [json.loads(file.read_text()) for file in log_dir.iterdir()]


def test_requests_each_identifier_once_within_provider_limits(spark, tmp_path):
    identifiers = [
        (id_type, f"{number:03}") for number in range(80) for id_type in ("A", "BB")
    ]
    result_df = fetch_pseudonyms(
        create_df(spark, IDENTIFIERS_SCHEMA, identifiers).repartition(8),
        make_recording_provider(tmp_path / "calls"),
        Output(spark, tmp_path / "out"),
        ProviderLimits(batch_size=7, max_concurrent=2, answers_per_commit=60),
    )
    assert_same_rows(
        to_multiset(result_df),
        [
            (id_type, raw_id, int(raw_id) + len(id_type))
            for id_type, raw_id in identifiers
        ],
    )

    calls = read_recorded_calls(tmp_path / "calls")
    requested = [(call["type"], raw_id) for call in calls for raw_id in call["asked"]]
    assert sorted(requested) == sorted(identifiers)
    assert max(len(call["asked"]) for call in calls) == 7
    spans = [call["span"] for call in calls]
    assert (
        max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 2
    )


def test_retries_failed_call_with_exponential_backoff(spark, tmp_path):
    provider = make_recording_provider(
        tmp_path / "calls", lambda identifiers, n_calls: n_calls < 2
    )
    identifiers_df = create_df(spark, IDENTIFIERS_SCHEMA, [("T", "5")])
    output = Output(spark, tmp_path / "out")
    result_df = fetch_pseudonyms(
        identifiers_df, provider, output, ProviderLimits(first_pause=0.2)
    )
    assert_same_rows(to_multiset(result_df), [("T", "5", 6)])
    first, second, third = sorted(
        call["span"] for call in read_recorded_calls(tmp_path / "calls")
    )
    assert second[0] - first[1] >= 0.2 and third[0] - second[1] >= 0.4


def test_rerun_requests_only_unresolved_identifiers(spark, make_tables, tmp_path):
    identifiers = [f"{number:03}" for number in range(100)]
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[samples.delivery(1, samples.descriptor())],
        delivery_lines=samples.lines(
            1, *(f"{raw_id};x;;2020-01-01;" for raw_id in identifiers)
        ),
    )
    target = str(tmp_path / "out")
    limits = ProviderLimits(5, 2, first_pause=0, answers_per_commit=50)
    failing_provider = make_recording_provider(
        tmp_path / "first", lambda batch, n_calls: "077" in batch
    )
    with pytest.raises(ProviderError, match="raised TimeoutError for PERSON_NO"):
        lookup_pseudonyms(spark, source, failing_provider, target, limits)
    assert Output(spark, target).read("answers", PROVIDER_RESULTS_SCHEMA).isEmpty()

    result_df = lookup_pseudonyms(
        spark, source, make_recording_provider(tmp_path / "second"), target, limits
    )
    assert_same_rows(
        to_multiset(result_df),
        [("PERSON_NO", raw_id, 1, int(raw_id) + 9) for raw_id in identifiers],
    )
    first_run_ids, second_run_ids = (
        [
            raw_id
            for call in read_recorded_calls(tmp_path / run)
            if not call["failed"]
            for raw_id in call["asked"]
        ]
        for run in ("first", "second")
    )
    assert (
        len(first_run_ids) > 20
        and sorted(first_run_ids + second_run_ids) == identifiers
    )


@pytest.mark.parametrize(
    ("provider", "message"),
    [
        (lambda id_type, identifiers: {}, "left 1 of T unanswered"),
        (lambda id_type, identifiers: {}[identifiers[0]], "raised KeyError"),
    ],
)
def test_provider_failure_raises_without_leaking_identifiers(
    spark, tmp_path, provider, message
):
    identifiers_df = create_df(spark, IDENTIFIERS_SCHEMA, [("T", "01017012345")])
    with pytest.raises(ProviderError, match=message) as exc_info:
        fetch_pseudonyms(
            identifiers_df,
            provider,
            Output(spark, tmp_path),
            ProviderLimits(first_pause=0),
        )
    assert "01017012345" not in str(exc_info.value)
