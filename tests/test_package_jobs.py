"""Tests for tar package import jobs. Keys, identifiers and corrupt data are synthetic."""

import json
import os
import random
from datetime import timedelta

import pytest

from regvault.operators.jobs import match_packages_to_jobs
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.packages import tar
from tests.support.samples import delivery, descriptor, job, lines
from tests.support.tables import assert_same_rows, to_multiset

PACKAGE_KEY = b"a made-up key of thirty-two byte"
PERSON = "01017012345"


def make_upload(
    archive_id: int,
    dataset: str,
    offset_minutes: int,
    body: bytes = b"",
    store: str = "s",
) -> dict:
    received_at = samples.START + timedelta(minutes=offset_minutes)
    key_fields = {"archive_id": archive_id, "store": store, "dataset": dataset}
    return key_fields | {"received_at": received_at, "body": body}


@pytest.mark.parametrize("rows_per_window", [10_000, 20])
def test_job_matches_latest_package_as_of_creation_time(
    spark, make_tables, rows_per_window
):
    rng = random.Random(1)
    uploads = [
        make_upload(
            n, rng.choice("AAB"), rng.randrange(40, 120), store=rng.choice("st")
        )
        for n in range(200)
    ]
    jobs = [job(n, "ADD", rng.choice("AABC")) for n in range(150)]
    ineligible_jobs = [job(200, "ADD", "A", delivery_id=1), job(201, "REMOVE", "A")]
    ineligible_jobs.append(job(202, "ADD", "A", status="failed"))
    tables = Tables(
        spark,
        make_tables(jobs=jobs + jobs[::7] + ineligible_jobs, delivery_archives=uploads),
    )
    expected = {}
    for upload in sorted(
        uploads, key=lambda upload: (upload["received_at"], upload["archive_id"])
    ):
        for import_job in jobs:
            keys_match = (upload["store"], upload["dataset"]) == (
                import_job["store"],
                import_job["target"],
            )
            if keys_match and upload["received_at"] <= import_job["created_at"]:
                expected[import_job["job_id"]] = upload["archive_id"]
    packages_df = tables.delivery_archives.selectExpr("*", "-archive_id AS delivery_id")
    matched_df = match_packages_to_jobs(tables.jobs, packages_df, rows_per_window)
    assert_same_rows(
        to_multiset(matched_df, "job_id", "archive_id"), list(expected.items())
    )
