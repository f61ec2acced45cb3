"""Reference implementation of the job queue that runs jobs sequentially on in-memory dicts."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field, replace

from tests.support.samples import CHANGE_FIELDS
from tests.support.tables import read_table, select

TERMINAL_OR_WAITING_STATUSES = ("queued", "built", "completed", "failed")
DRAFT_STATUSES = ("DRAFT", "PENDING_RELEASE", "PENDING_DELETE")
IMPORT_OPERATIONS = ("ADD", "CHANGE", "PATCH_METADATA")
EDIT_OPERATIONS = ("REMOVE", "SET_STATUS", "DELETE_DRAFT", "ROLLBACK_REMOVE")
MAINTENANCE_OPERATIONS = ("DELETE_ARCHIVE", "GENERATE_RSA_KEYS")
DRAFT = (0, 0, 0)


@dataclass(frozen=True)
class CatalogEntry:
    label: str
    population: str
    coverage_start: int | None
    unit_type: str | None
    meaning: tuple


@dataclass
class Delivery:
    store: str
    dataset: str
    is_patch: bool
    revision: str | None
    entry: CatalogEntry | None = None
    path: str | None = None
    n_rows: int | None = None


@dataclass
class Store:
    ledger: dict = field(default_factory=dict)
    draft: dict = field(default_factory=dict)
    catalogs: dict = field(default_factory=lambda: defaultdict(dict))
    pointers: dict = field(default_factory=lambda: defaultdict(dict))
    files: Counter = field(default_factory=Counter)
    archive: dict = field(default_factory=dict)

    @property
    def latest(self) -> tuple | None:
        return max(self.ledger, default=None)

    @property
    def current(self) -> dict:
        return self.catalogs.get(self.latest, {})

    @property
    def current_pointers(self) -> dict:
        return self.pointers.get(self.latest and self.latest[:2], {})

    @property
    def pending(self) -> list[dict]:
        return [
            change
            for change in self.draft.values()
            if change["release_status"] != "DRAFT"
        ]

    def status(self, name: str) -> str | None:
        history = [
            change for version in sorted(self.ledger) for change in self.ledger[version]
        ]
        statuses = {
            c["name"]: c["release_status"] for c in [*history, *self.draft.values()]
        }
        return statuses.get(name)

    def file_of(self, name: str, version: str = "DRAFT") -> str | None:
        paths = [f"{name}__{version}", f"{name}__{version}.parquet"]
        return next((path for path in paths if path in self.files), None)

    def drop_draft_files(self, name: str) -> None:
        while path := self.file_of(name):
            del self.files[path]

    def stage(self, name: str, description: str, operation: str, status: str) -> None:
        self.draft.pop(name, None)
        self.draft[name] = dict(
            zip(CHANGE_FIELDS, (name, description, operation, status))
        )

    def run(self, job: dict, delivery: Delivery | None) -> str:
        """Execute a job and return its outcome."""
        operation = job["operation"]
        if not is_valid_job(job):
            return "invalid"
        if operation in IMPORT_OPERATIONS:
            expected_key = (job["store"], job["target"], operation == "PATCH_METADATA")
            if (
                not delivery
                or (delivery.store, delivery.dataset, delivery.is_patch) != expected_key
            ):
                return "no_delivery"
            return (
                self._import(operation, delivery) if delivery.entry else "build_failed"
            )
        handlers = {
            "REMOVE": self._remove,
            "SET_STATUS": self._set_status,
            "DELETE_DRAFT": self._discard,
            "ROLLBACK_REMOVE": self._discard,
            "BUMP": self._publish,
        }
        return handlers[operation](job) if operation in handlers else "completed"

    def undo_latest(self) -> None:
        version = self.latest
        for change in self.ledger.pop(version):
            name = change["name"]
            operation = change["operation"]
            status = "PENDING_DELETE" if operation == "REMOVE" else "PENDING_RELEASE"
            self.stage(name, change["description"], operation, status)
            path = self.file_of(name, f"{version[0]}_{version[1]}")
            if path and operation in ("ADD", "CHANGE"):
                self.drop_draft_files(name)
                self.files[f"{name}__DRAFT{_parquet_suffix(path)}"] = self.files.pop(
                    path
                )
        self.catalogs.pop(version, None)
        if all(other[:2] != version[:2] for other in self.ledger):
            self.pointers.pop(version[:2], None)

    def _import(self, operation: str, delivery: Delivery) -> str:
        name, entry = delivery.dataset, delivery.entry
        if self.status(name) not in (
            (None, "DELETED") if operation == "ADD" else ("RELEASED",)
        ):
            return "wrong_status"
        if delivery.is_patch:
            if not (existing := self.current.get(name)):
                return "wrong_status"
            if existing.meaning != entry.meaning or existing.unit_type not in (
                None,
                entry.unit_type,
            ):
                return "illegal_change"
            entry = replace(existing, label=entry.label, population=entry.population)
        else:
            self.drop_draft_files(name)
            self.files[delivery.path] = delivery.n_rows
        self.catalogs[DRAFT][name] = entry
        self.stage(name, delivery.revision, operation, "DRAFT")
        return "completed"

    def _remove(self, job: dict) -> str:
        name = job["target"]
        status = self.status(job["target"])
        if status not in ("RELEASED", "PENDING_DELETE"):
            return "wrong_status"
        self.catalogs[DRAFT].pop(name, None)
        if status == "PENDING_DELETE":
            return "unchanged"
        self.stage(name, job["description"], "REMOVE", "PENDING_DELETE")
        return "completed"

    def _set_status(self, job: dict) -> str:
        if not (change := self.draft.get(job["target"])):
            return "not_staged"
        if change["release_status"] == job["release_status"]:
            return "unchanged"
        if "PENDING_DELETE" in (change["release_status"], job["release_status"]):
            return "illegal"
        self.draft[job["target"]] = change | {"release_status": job["release_status"]}
        return "completed"

    def _discard(self, job: dict) -> str:
        name = job["target"]
        if name not in self.draft:
            return "not_staged"
        staged_operation = self.draft[name]["operation"]
        if job["operation"] != (
            "ROLLBACK_REMOVE" if staged_operation == "REMOVE" else "DELETE_DRAFT"
        ):
            return "wrong_operation"
        if staged_operation == "ADD":
            self.catalogs[DRAFT].pop(name, None)
        elif name in self.current:
            self.catalogs[DRAFT][name] = self.current[name]
        else:
            return "no_released_entry"
        if staged_operation in ("ADD", "CHANGE"):
            self.drop_draft_files(name)
        del self.draft[name]
        return "completed"

    def _publish(self, job: dict) -> str:
        pending = self.pending
        draft_catalog = self.catalogs[DRAFT]
        approved = [
            change for change in job["manifest"] if change["release_status"] != "DRAFT"
        ]
        if _count_changes(approved) != _count_changes(pending):
            return "manifest_mismatch"
        if not pending:
            return "nothing_pending"
        names_requiring_data = [
            c["name"] for c in pending if c["operation"] in ("ADD", "CHANGE")
        ]
        names_requiring_entry = [
            name for name, c in self.draft.items() if c["operation"] != "REMOVE"
        ]
        if not all(
            map(self.file_of, names_requiring_data)
        ) or not draft_catalog.keys() >= set(names_requiring_entry):
            return "incomplete"

        version = self._next_version({change["operation"] for change in pending})
        entries = dict(self.current)
        pointers = dict(self.current_pointers)
        self.archive[version] = list(self.draft.values())
        self.ledger[version] = []
        for change in pending:
            name, is_removal = change["name"], change["operation"] == "REMOVE"
            status = "DELETED" if is_removal else "RELEASED"
            self.ledger[version].append(
                self.draft.pop(name) | {"release_status": status}
            )
            if is_removal:
                entries.pop(name, None)
                pointers.pop(name, None)
            else:
                entries[name] = draft_catalog[name]
        for name in names_requiring_data:
            path = self.file_of(name)
            pointers[name] = f"{name}__{version[0]}_{version[1]}{_parquet_suffix(path)}"
            self.files[pointers[name]] = self.files[path]
            self.drop_draft_files(name)
        self.catalogs[version] = entries
        if version[2] == 0:
            self.pointers[version[:2]] = pointers
        unstaged = {
            name: entry for name, entry in entries.items() if name not in self.draft
        }
        self.catalogs[DRAFT] = unstaged | {
            name: draft_catalog[name] for name in self.draft
        }
        return "completed"

    def _next_version(self, operations: set[str]) -> tuple:
        major, minor, patch = self.latest or DRAFT
        if not self.latest or operations & {"CHANGE", "REMOVE"}:
            return major + 1, 0, 0
        return (
            (major, minor + 1, 0) if "ADD" in operations else (major, minor, patch + 1)
        )


class JobQueueModel:
    """In-memory model of the stores, deliveries and jobs in a table directory.

    `plain_tables` is the result of `as_plain_tables` for that directory.
    """

    def __init__(self, data_dir: str, plain_tables: dict):
        self.stores = _load_stores(data_dir)
        self.deliveries = _load_deliveries(data_dir, plain_tables)
        self.jobs = {job["job_id"]: job for job in read_table(data_dir, "jobs")}

    def recover(self) -> None:
        interrupted_jobs = [
            job
            for job in self.jobs.values()
            if job["status"] not in TERMINAL_OR_WAITING_STATUSES
        ]
        interrupted_releases = {
            (j["store"], j["bump_to_version"])
            for j in interrupted_jobs
            if j["operation"] == "BUMP"
        }
        for name, store in self.stores.items():
            if (
                store.latest
                and (name, format_version(store.latest)) in interrupted_releases
            ):
                store.undo_latest()
        for job in interrupted_jobs:
            was_built = (
                job["operation"] in IMPORT_OPERATIONS and job["status"] == "importing"
            )
            if was_built or job["operation"] in EDIT_OPERATIONS:
                job["status"] = "queued"

    def run(self, job: dict) -> dict:
        """Execute a job and return its record with the outcome and resulting store state."""
        store = self.stores[job["store"]]
        outcome = store.run(job, self.deliveries.get(job["delivery_id"]))
        return job | {
            "outcome": outcome,
            "status": (
                "completed" if outcome in ("completed", "unchanged") else "failed"
            ),
            "target_status": store.status(job["target"]),
            "latest_version": format_version(store.latest),
            "n_staged": len(store.draft),
        }

    def waiting(self) -> list[dict]:
        jobs = [
            job for job in self.jobs.values() if job["status"] in ("queued", "built")
        ]
        return sorted(jobs, key=lambda job: (job["created_at"], job["job_id"]))


def is_valid_job(job: dict) -> bool:
    required_fields = {
        "SET_STATUS": ["release_status"],
        "REMOVE": ["description"],
        "BUMP": ["description", "manifest", "bump_from_version", "bump_to_version"],
    }
    return (
        job["operation"]
        in (*IMPORT_OPERATIONS, *EDIT_OPERATIONS, *MAINTENANCE_OPERATIONS, "BUMP")
        and job["release_status"] in (None, *DRAFT_STATUSES)
        and all(
            job[name] is not None for name in required_fields.get(job["operation"], [])
        )
        and (job["operation"] != "BUMP" or job["target"] == "DATASTORE")
    )


def format_version(version: tuple | None) -> str | None:
    return version and "{}.{}.{}.0".format(*version)


def _parquet_suffix(path: str) -> str:
    return ".parquet" if path.endswith(".parquet") else ""


def _count_changes(changes: list[dict]) -> Counter:
    return Counter(tuple(change[name] for name in CHANGE_FIELDS) for change in changes)


def _load_stores(data_dir: str) -> dict[str, Store]:
    stores = defaultdict(Store)
    for row in read_table(data_dir, "releases"):
        stores[row["store"]].ledger[row["major"], row["minor"], row["patch"]] = row[
            "updates"
        ]
    for row in sorted(
        read_table(data_dir, "draft_changes"), key=lambda r: (r["pos"], r["name"])
    ):
        stores[row["store"]].stage(*(row[name] for name in CHANGE_FIELDS))
    for row in read_table(data_dir, "catalog_entries"):
        catalog = stores[row["store"]].catalogs[
            row["major"], row["minor"], row["patch"]
        ]
        catalog[row["name"]] = _entry_from_row(row)
    for row in read_table(data_dir, "data_pointers"):
        stores[row["store"]].pointers[row["major"], row["minor"]][row["name"]] = row[
            "path"
        ]
    for row in select(data_dir, "SELECT * FROM file_sizes"):
        stores[row["store"]].files[row["path"]] = row["n_rows"]
    return stores


def _entry_from_row(row: dict) -> CatalogEntry:
    def get_period_signature(period: dict):
        domain = period["value_domain"]
        non_null_fields = {name for name, value in domain.items() if value is not None}
        if non_null_fields - {"missing_values"} == {"code_list"}:
            codes = sorted(item["code"] for item in domain["code_list"])
            return *period["valid_period"].values(), domain["missing_values"], codes
        return (
            "described"
            if non_null_fields == {"description", "unit_of_measure"}
            else "neither"
        )

    measure = row["measure_variable"]
    measure_signature = (
        measure["name"],
        [get_period_signature(p) for p in measure["represented_variables"]],
    )
    entry_signature = (
        (row["temporality"], row["language_code"], row["sensitivity_level"]),
        len(row["attribute_variables"]),
        (measure["data_type"], measure["format"], measure["variable_role"]),
        measure["key_type"]["name"] if measure["key_type"] else measure_signature,
    )
    key_type = next(
        (variable["key_type"] for variable in row["identifier_variables"]), None
    )
    text_fields = measure["label"], row["population_description"]
    return CatalogEntry(
        *text_fields,
        row["temporal_coverage"]["start"],
        key_type and key_type["name"],
        entry_signature,
    )


def _load_deliveries(data_dir: str, plain_tables: dict) -> dict[int, Delivery]:
    def query_by_delivery(statement: str) -> dict[int, list[dict]]:
        rows_by_delivery = defaultdict(list)
        for row in select(data_dir, statement, **plain_tables):
            rows_by_delivery[row["delivery_id"]].append(row)
        return rows_by_delivery

    files = query_by_delivery(
        "SELECT delivery_id, path, count(*) AS n FROM build_datasets GROUP BY ALL"
    )
    descriptors = query_by_delivery("SELECT * FROM normalize_descriptors")
    variables = query_by_delivery(
        "SELECT * FROM normalize_variables ORDER BY role, pos"
    )
    attributes = query_by_delivery("SELECT * FROM select_attributes")
    periods = query_by_delivery("SELECT * FROM code_list_periods ORDER BY period_no")
    codes = query_by_delivery("SELECT * FROM codes_per_period ORDER BY pos")

    def get_period_signature(period: dict) -> tuple:
        period_codes = [
            c
            for c in codes[period["delivery_id"]]
            if c["period_no"] == period["period_no"]
        ]
        missing_values = [c["code"] for c in period_codes if c["is_missing"]]
        return (
            period["start_day"],
            period["stop_day"],
            missing_values,
            sorted(c["code"] for c in period_codes),
        )

    def build_entry(delivery_id: int) -> CatalogEntry:
        (descriptor,), (identifier, *_, measure) = (
            descriptors[delivery_id],
            variables[delivery_id],
        )
        measure_signature = (
            measure["name"],
            [get_period_signature(p) for p in periods[delivery_id]] or ["described"],
        )
        entry_signature = (
            (
                descriptor["temporality"],
                descriptor["language_code"],
                descriptor["sensitivity_level"],
            ),
            len(attributes[delivery_id]),
            (measure["data_type"], measure["format"], measure["role"]),
            measure["key_type"] or measure_signature,
        )
        text_fields = measure["label"], descriptor["population_description"]
        return CatalogEntry(
            *text_fields,
            descriptor["coverage_start"],
            identifier["key_type"],
            entry_signature,
        )

    deliveries = {}
    deliveries_sql = "SELECT delivery_id, store, dataset, kind = 'metadata', revision FROM descriptors"
    for delivery_id, (row,) in query_by_delivery(deliveries_sql).items():
        deliveries[delivery_id] = delivery = Delivery(*list(row.values())[1:])
        if delivery_id in files:
            delivery.path, delivery.n_rows = (
                files[delivery_id][0]["path"],
                files[delivery_id][0]["n"],
            )
        if delivery_id in (descriptors if delivery.is_patch else files):
            delivery.entry = build_entry(delivery_id)
    return deliveries
