"""Helpers for building tar packages, and reference logic for unpacking them with JVM ciphers."""

import hashlib
import io
import re
import tarfile
from tests.support.tables import read_table

_TAR_BLOCK_BYTES = 512
_REPORT_COLUMNS = [
    "problem",
    "kind",
    "descriptor",
    "n_chunks",
    "n_lines",
    "data_sha256",
    "lines",
]


def tar(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            header = tarfile.TarInfo(name)
            header.size = len(content)
            archive.addfile(header, io.BytesIO(content))
    return buffer.getvalue()


def _is_complete_tar(tar_bytes: bytes) -> bool:
    offset = 0
    while len(
        header := tar_bytes[offset : offset + _TAR_BLOCK_BYTES]
    ) == _TAR_BLOCK_BYTES and any(header):
        if not header[148:156].startswith(
            b"%06o" % sum(header[:148] + b" " * 8 + header[156:])
        ):
            return False
        offset += _TAR_BLOCK_BYTES * (
            1 + -(-int(header[124:135], 8) // _TAR_BLOCK_BYTES)
        )
    return len(header) == _TAR_BLOCK_BYTES
