"""Seeded generator of small edge-case tables with frequent invalid values and key collisions.

All data is synthetic, including the corrupted text and the keys.
"""

import copy
import json
import re
from datetime import timedelta
from random import Random

from tests.support import samples
from tests.support.one_by_one import (
    DRAFT_STATUSES,
    EDIT_OPERATIONS,
    IMPORT_OPERATIONS,
    JobQueueModel,
    format_version,
)

STORES = ["north", "North", "a/b c+%41", "_blåbær", "..", "", "new", "quiet"]
DATASET_NAMES = [
    "AGE",
    "age",
    "JOB__DRAFT",
    "MOTHER",
    "SPOUSE",
    "S 1/ø=*",
    "DATASTORE",
    "_PAY",
    "SPELL",
]
# Every store includes these person-level datasets so that there is always data to join.
LINKABLE_DATASETS = {
    "AGE": ("STATUS", "coded"),
    "SPELL": ("EVENT", "coded"),
    "MOTHER": ("FIXED", "keyed"),
}
TEMPORALITIES = ["FIXED", "STATUS", "ACCUMULATED", "EVENT"]
UNIT_IDS = [f"{number:03}" for number in range(24)]
ID_TYPES = ["PERSON_NO", "FIRM_NO"]
CODES = ["1", "10", "2", "a", "A", "\U0001f600", "￮"]
EPOCH_DAYS = [-1, 0, 17166, 17167, 17531, 17532, 17533, 17897, 18262]
VALID_VALUES = {
    "STRING": ["x", " ", "NULL", '"q', "æ\r"],
    "LONG": ["+7", "-0", "007", "9223372036854775807", "-9223372036854775808"],
    "DOUBLE": ["1.50", "-2", "1E3", "1e-400", "+0.1e+2"],
    "DATE": ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"],
}
INVALID_VALUES = [
    "",
    " 1",
    "1.",
    ".5",
    "1e999",
    "NaN",
    "1d",
    "0x1",
    "٣",
    "9223372036854775808",
    "1\r",
]
INVALID_DATES = [
    "",
    "0000-01-01",
    "2023-02-29",
    "2020-1-1",
    "2020-01-01\r",
    "1880-04-13",
    "2059-09-19",
]
BOUNDARY_DATES = ["1880-04-14", "2059-09-18"]


class _DatasetSpec:
    """Random dataset spec used to generate descriptors, input lines, catalog entries and rows."""

    def __init__(self, rng: Random, name: str):
        self.random, self.name = rng, name
        self.temporality = rng.choice([*TEMPORALITIES, "STATUS", "EVENT"])
        self.unit = rng.choice(["PERSON"] * 6 + ["FAMILY", "TOWN"])
        self.form = rng.choice(["keyed"] * 3 + ["coded"] * 6 + list(VALID_VALUES))
        self.linked = rng.choice([self.unit, self.unit, "FIRM", "TOWN"])
        self.codes = rng.choices(CODES, k=3)
        self.sentinels = rng.sample(["9", "1"], rng.randint(0, 2))

    def descriptor(self, label: str) -> dict:
        if self.form == "keyed":
            measure = samples.make_keyed_measure(self.linked, label) | {
                "dataType": "DOUBLE"
            }
        elif self.form == "coded":
            date_ranges = [
                ("1970-01-01", "2016-12-31"),
                ("2018-01-01", None),
                ("2018-01-01", None),
            ]
            code_list = [
                samples.code(code, *date_range, label=f"{label} {pos}")
                for pos, (code, date_range) in enumerate(zip(self.codes, date_ranges))
            ]
            measure = samples.make_coded_measure(code_list, self.sentinels, label)
        else:
            measure = samples.make_described_measure(self.form, label)
        return samples.descriptor(self.temporality, measure, self.unit, revision=label)

    def entry(self, label: str) -> dict:
        measure = samples.variable(self.name, "Measure", label=label)
        if self.form == "keyed":
            measure = samples.variable(self.name, "Measure", self.linked, label=label)
        elif self.form == "coded":
            periods = [
                (0, 17166, self.codes[:1]),
                (17167, 17531, []),
                (17532, None, self.codes[1:]),
            ]
            measure["represented_variables"] = [
                samples.period(start, stop, codes + self.sentinels, self.sentinels)
                for start, stop, codes in periods
            ]
        else:
            measure["data_type"] = (
                "Instant" if self.form == "DATE" else self.form.title()
            )
        entry = samples.entry(self.name, unit=self.unit, measure=measure)
        successors = self.random.choices(
            [*DATASET_NAMES, "GONE"], k=self.random.choice([0, 1, 1, 2])
        )
        temporal_end = {"description": "ended", "successors": successors or None}
        temporal_end = temporal_end if self.random.random() < 0.8 else None
        return entry | {"temporality": self.temporality, "temporal_end": temporal_end}

    def lines(self) -> list[str]:
        date_ranges = {
            "FIXED": [("", self.random.choice(["2018-01-01", *BOUNDARY_DATES]))],
            "STATUS": [(f"{year}-01-01",) * 2 for year in (1969, 2017, 2018, 2019)],
            "ACCUMULATED": [
                (f"{year}-01-01", f"{year}-12-31") for year in (2017, 2018)
            ],
            "EVENT": [
                (BOUNDARY_DATES[0], "2016-12-31"),
                ("2017-01-01",) * 2,
                ("2018-01-01", ""),
            ],
        }[self.temporality]
        values = {
            "keyed": UNIT_IDS,
            "coded": self.codes + self.sentinels,
            **VALID_VALUES,
        }[self.form]
        return [
            f"{unit_id};{self.random.choice(values)};{start};{stop};"
            for unit_id in self.random.sample(UNIT_IDS, 4)
            for start, stop in date_ranges
        ]

    def observations(self, store: str, version: str) -> tuple[str, list[tuple]]:
        rng = self.random
        partition_by_year = self.temporality in ("STATUS", "ACCUMULATED")
        path = f"{self.name}__{version}{'' if partition_by_year else '.parquet'}"
        foreign_keys = [*map(str, range(100, 140)), "0101", "-5", "+102", "9" * 20]
        rows = []
        for _ in range(rng.choice([0, 12, 25, 25, 25, 25])):
            start = rng.choice([*EPOCH_DAYS, None])
            stop = rng.choice([*EPOCH_DAYS, None, None])
            year = (
                rng.choice(["2017", "2018", "0999"] * 30 + [None, "17"])
                if partition_by_year
                else None
            )
            value = rng.choice(
                [*(foreign_keys if self.form == "keyed" else self.codes + ["9"]), None]
            )
            unit_id = rng.choice(
                [*range(100, 140 if self.form == "keyed" else 108), -5]
            )
            rows += [(store, path, unit_id, value, start, stop, year)] * rng.choice(
                [1, 1, 1, 2]
            )
        return path, rows


def _camel_case_keys(value):
    if isinstance(value, dict):
        return {
            re.sub("_(.)", lambda match: match[1].upper(), key): _camel_case_keys(item)
            for key, item in value.items()
            if item is not None
        }
    return list(map(_camel_case_keys, value)) if isinstance(value, list) else value


def _generate_jobs(queue: JobQueueModel, rng: Random) -> list[dict]:
    jobs = []

    def add_job(
        store: str, operation: str, target: str = "DATASTORE", **overrides
    ) -> dict:
        # Each pair of jobs shares a timestamp, and IDs decrease from one pair to the next.
        pair_index, offset = divmod(len(jobs), 2)
        created_at = samples.START + timedelta(seconds=pair_index)
        job_id = 10_000 - 2 * pair_index + offset
        jobs.append(
            samples.job(
                job_id,
                operation,
                target,
                store=store,
                created_at=created_at,
                **overrides,
            )
        )
        return jobs[-1]

    for store_name in STORES[::2]:
        manifest = rng.choice([None, []])
        latest_version = format_version(queue.stores[store_name].latest)
        add_job(
            store_name,
            "BUMP",
            status="initiated",
            manifest=manifest,
            bump_to_version=latest_version,
        )
    queue.jobs = {job["job_id"]: dict(job) for job in jobs}
    queue.recover()

    for store_name in STORES[:-1]:
        if rng.random() < 0.6:
            queue.run(
                add_job(
                    store_name,
                    "BUMP",
                    manifest=copy.deepcopy(queue.stores[store_name].pending),
                )
            )
    for _ in range(600):
        job = _generate_next_job(queue, rng, add_job)
        if rng.random() < 0.1:
            job["status"] = rng.choice(
                ["completed", "failed", "validating", "importing"]
            )
        is_retryable = job["operation"] in {
            "importing": IMPORT_OPERATIONS + EDIT_OPERATIONS
        }.get(job["status"], EDIT_OPERATIONS)
        if job["status"] == "queued" or (
            is_retryable and job["status"] not in ("completed", "failed")
        ):
            queue.run(job)
    return jobs + rng.sample(jobs, 30)


def _generate_next_job(queue: JobQueueModel, rng: Random, add_job) -> dict:
    """Generate a job: usually valid for the store state, sometimes random, rarely malformed."""
    store_name = rng.choice(STORES[:-1])
    target = rng.choice(DATASET_NAMES)
    store = queue.stores[store_name]
    applicable_operations = {
        "RELEASED": ["CHANGE", "PATCH_METADATA", "PATCH_METADATA", "REMOVE"],
        "DRAFT": ["SET_STATUS"] * 4 + ["DELETE_DRAFT"],
        "PENDING_RELEASE": ["BUMP", "BUMP", "SET_STATUS", "DELETE_DRAFT"],
        "PENDING_DELETE": ["BUMP", "REMOVE", "ROLLBACK_REMOVE", "SET_STATUS"],
    }.get(store.status(target), ["ADD"])
    all_operations = [
        *IMPORT_OPERATIONS,
        *EDIT_OPERATIONS,
        "BUMP",
        "DELETE_ARCHIVE",
        "GENERATE_RSA_KEYS",
        "RELEASE_CLAIM",
    ]
    operation = rng.choice(
        applicable_operations if rng.random() < 0.8 else all_operations
    )
    job = add_job(store_name, operation, "DATASTORE" if operation == "BUMP" else target)
    if operation in IMPORT_OPERATIONS:
        expected_key = (store_name, target, operation == "PATCH_METADATA")
        matching_ids = [
            delivery_id
            for delivery_id, d in queue.deliveries.items()
            if (d.store, d.dataset, d.is_patch) == expected_key
        ]
        job["delivery_id"] = rng.choice(matching_ids * 8 + [None, matching_ids[0] + 1])
    elif operation == "SET_STATUS":
        job["release_status"] = rng.choice([*DRAFT_STATUSES, *["PENDING_RELEASE"] * 4])
    elif operation == "BUMP":
        valid_manifest = rng.sample(list(store.draft.values()), len(store.draft))
        null_change = dict.fromkeys(samples.CHANGE_FIELDS)
        stale_manifests = [
            valid_manifest[1:],
            valid_manifest + valid_manifest[:1],
            valid_manifest[1:] + valid_manifest[-1:],
            [null_change],
        ]
        job["manifest"] = copy.deepcopy(
            rng.choice([valid_manifest] * 16 + stale_manifests)
        )
    if rng.random() < 0.06:
        invalid_fields = {
            "description": None,
            "release_status": "odd",
            "manifest": None,
            "target": target,
        }
        job.update([rng.choice(list(invalid_fields.items()))])
    return job
