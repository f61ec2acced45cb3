"""SQL expressions for semantic versions, change types and versioned file paths."""

VERSION_COLUMNS = ["major", "minor", "patch"]
RELEASE_KEY = ["store", "major", "minor", "patch"]
POINTER_SET_KEY = ["store", "major", "minor"]
DATASET_KEY = ["store", "name"]
FILE_KEY = ["store", "path"]

# Structs compare field by field, so 1.10.0 sorts after 1.9.0.
VERSION = "struct(major, minor, patch)"
VERSION_TYPE = "struct<major int, minor int, patch int>"
IS_DRAFT_VERSION = "(major = 0 AND minor = 0 AND patch = 0)"

FLAT_SUFFIX = ".parquet"
DRAFT_SUFFIX = "__DRAFT"
IS_DRAFT_PATH = (
    f"endswith(path, '{DRAFT_SUFFIX}') OR endswith(path, '{DRAFT_SUFFIX}{FLAT_SUFFIX}')"
)


def format_version(version: str = VERSION) -> str:
    """Format a version struct as major.minor.patch.0. Null input yields null."""
    return f"concat({version}.major, '.', {version}.minor, '.', {version}.patch, '.0')"


def change_severity(operation: str) -> str:
    """Return an operation's severity: 3 for breaking, 2 for additive, 1 for metadata-only."""
    return f"""CASE WHEN {operation} IN ('CHANGE', 'REMOVE') THEN 3
        WHEN {operation} = 'ADD' THEN 2 ELSE 1 END"""


def update_type(max_severity: str) -> str:
    """Map the highest change severity to the required version bump. Null input yields null."""
    return f"""CASE {max_severity}
        WHEN 3 THEN 'MAJOR' WHEN 2 THEN 'MINOR' WHEN 1 THEN 'PATCH' END"""


def has_data_file(operation: str) -> str:
    """Check whether an operation has its own data file."""
    return f"({operation} IN ('ADD', 'CHANGE'))"


def is_flat(path: str) -> str:
    """Check whether a path refers to a flat dataset rather than one partitioned by year."""
    return f"endswith({path}, '{FLAT_SUFFIX}')"


def draft_path(name: str, flat: str) -> str:
    """Return the path of a dataset's staged data."""
    return f"concat({name}, '{DRAFT_SUFFIX}', IF({flat}, '{FLAT_SUFFIX}', ''))"


def released_path(name: str, flat: str, version: str = VERSION) -> str:
    """Return the path of a dataset's data as released in `version`."""
    major_minor = f"{version}.major, '_', {version}.minor"
    return f"concat({name}, '__', {major_minor}, IF({flat}, '{FLAT_SUFFIX}', ''))"


def draft_paths(name: str) -> str:
    """Return both possible paths of a dataset's staged data: partitioned by year, and flat."""
    return f"array({draft_path(name, 'false')}, {draft_path(name, 'true')})"
