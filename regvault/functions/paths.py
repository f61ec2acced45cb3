"""Encode and decode data values as folder and partition names."""

from regvault.functions.versions import FLAT_SUFFIX

_MAX_NAME_LENGTH = 240


def to_folder_name(name: str) -> str:
    """Percent-encode a name so that it is never empty, hidden or usable for path traversal."""
    encoded = f"replace(replace(url_encode({name}), '+', '%20'), '*', '%2A')"
    return f"""CASE WHEN {name} = '' THEN '%'
        WHEN left({name}, 1) IN ('.', '_')
            THEN concat('%', hex(left({name}, 1)), substr({encoded}, 2))
        ELSE {encoded} END"""


def from_folder_name(name: str) -> str:
    """Decode a name produced by `to_folder_name`. Invalid encodings are returned unchanged."""
    return f"""CASE WHEN NOT contains({name}, '%') THEN {name} WHEN {name} = '%' THEN ''
        ELSE coalesce(try_url_decode(replace({name}, '+', '%2B')), {name}) END"""


def to_truncated_folder_name(name: str) -> str:
    """Apply `to_folder_name`, truncating with a hash suffix if too long for the file system."""
    extension = f"IF(endswith({name}, '{FLAT_SUFFIX}'), '{FLAT_SUFFIX}', '')"
    return _truncate_with_hash(to_folder_name(name), name, extension)


def to_partition_name(name: str) -> str:
    """Encode a name for a `KEY=NAME` partition, using '~' because Spark would double-escape '%'.

    Names too long for the file system are truncated with a hash suffix and cannot be decoded.
    """
    return _truncate_with_hash(f"replace({to_folder_name(name)}, '%', '~')", name)


def is_truncated(partition_name: str) -> str:
    """Check whether `to_partition_name` truncated the name."""
    return f"contains({partition_name}, '~~')"


def from_partition_name(partition_name: str) -> str:
    """Decode a name produced by `to_partition_name`, provided it was not truncated."""
    return from_folder_name(f"replace({partition_name}, '~', '%')")


def _truncate_with_hash(encoded: str, name: str, extension: str = "''") -> str:
    truncated = f"concat(left({encoded}, 100), '~~', sha2({name}, 256), {extension})"
    return f"IF(length({encoded}) > {_MAX_NAME_LENGTH}, {truncated}, {encoded})"
