"""Read large JSON documents in parallel by splitting them into pages.

Each document is an object that consists mostly of arrays of objects. A page is a byte range that
is split between two elements of such an array and wrapped at both ends to form a document with the
same structure:

    {"name": "x", "items": [{...}, {...}]}        {"items": [{...}, {...}], "more": 1}

Whether a comma separates two elements depends on its nesting depth and on whether it is inside a
string. Each file split is therefore scanned for both cases (starting inside or outside a string),
and running sums over the per-split statistics determine which applies. No JSON is parsed here: the
pages are all valid JSON if and only if the document is.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from regvault.runtime.folders import read_range
from regvault.runtime.frames import union_by_name
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import materialize
from regvault.runtime.stretches import plan_file_splits

_QUOTE, _COMMA, _OPEN, _CLOSE = b'",{}'
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_IS_STRUCTURAL_BYTE = np.array([byte in b'",[]{}' for byte in range(256)])
_KEY = re.compile(rb'"(?:[^"\\]|\\.)*"')
_PEEK_BYTES = 4096

_FILE_WINDOW = "PARTITION BY file ORDER BY start"
_PRECEDING_SPLITS_WINDOW = (
    f"{_FILE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_POSITION_SCHEMA = "struct<position bigint, n_commas bigint>"


def read_pages(files_df: DataFrame, bytes_per_read: int, n_tasks: int) -> DataFrame:
    """Split JSON files into pages and return one row per page, with its text in `body`.

    `files_df` must be materialized and have at least the columns `file` and `size`.
    `n_before` counts the elements of the page's first array that are on earlier pages. A page is
    about `bytes_per_read` bytes long, but an element is never split across pages.
    """
    splits_df = plan_file_splits(
        files_df.select("file", "size"), bytes_per_read, n_tasks
    )
    split_stats_df = map_rows(
        splits_df,
        _compute_depth_deltas,
        "file string, start bigint, stop bigint, n_quotes bigint, depth_rises array<bigint>",
    )
    split_states_df = split_stats_df.selectExpr(
        "*",
        f"int(coalesce(sum(n_quotes) OVER ({_PRECEDING_SPLITS_WINDOW}), 0) % 2) AS in_string",
    ).selectExpr(
        "*",
        f"coalesce(sum(depth_rises[in_string]) OVER ({_PRECEDING_SPLITS_WINDOW}), 0) AS depth",
    )
    boundaries_df = map_rows(
        split_states_df.repartition(n_tasks, "file", "start"),
        _find_page_boundaries,
        f"file string, start bigint, n_commas bigint, key {_POSITION_SCHEMA}, cut {_POSITION_SCHEMA}",
    )
    key_expr = "IF(key IS NULL, NULL, struct(key.position, key.n_commas + n_earlier AS n_commas))"
    page_starts_df = (
        boundaries_df.selectExpr(
            "*",
            f"coalesce(sum(n_commas) OVER ({_PRECEDING_SPLITS_WINDOW}), 0) AS n_earlier",
        )
        .selectExpr("* EXCEPT (key)", f"max({key_expr}) OVER ({_FILE_WINDOW}) AS key")
        .where("cut IS NOT NULL AND key IS NOT NULL")
        .selectExpr(
            "file",
            "cut.position + 1 AS start",
            "key.position AS key_position",
            "int(cut.n_commas + n_earlier - key.n_commas) AS n_before",
        )
    )
    pages_df = union_by_name(
        page_starts_df, files_df.selectExpr("file", "0L AS start", "0 AS n_before")
    )
    stop_expr = f"coalesce(lead(start) OVER ({_FILE_WINDOW}) - 1, size) AS stop"
    page_ranges_df = materialize(
        pages_df.join(files_df, "file").selectExpr("*", stop_expr)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in files_df.dtypes)
    repartitioned_df = page_ranges_df.repartition(n_tasks, "file", "start")
    return map_rows(
        repartitioned_df, _read_page_bodies, f"{schema}, body binary, n_before int"
    ).selectExpr(*files_df.columns, "string(body) AS body", "n_before")


class _StructuralIndex(NamedTuple):
    """Offsets, byte values and running quote parity of a split's quotes, commas and brackets."""

    positions: np.ndarray
    signs: np.ndarray
    is_odd: np.ndarray


def _build_structural_index(split: dict) -> _StructuralIndex:
    content = read_range(split["file"], split["start"], split["stop"])
    if _count_preceding_backslashes(split["file"], split["start"]) % 2:
        content = b"_" + content[1:]
    chars = np.frombuffer(
        content.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[chars])
    return _StructuralIndex(
        offsets + split["start"],
        chars[offsets],
        np.cumsum(chars[offsets] == _QUOTE) % 2,
    )


def _count_preceding_backslashes(file: str, position: int) -> int:
    count = 0
    while preceding := read_range(
        file, max(position - count - _PEEK_BYTES, 0), position - count
    ):
        stripped = preceding.rstrip(b"\\")
        count += len(preceding) - len(stripped)
        if stripped:
            break
    return count


def _compute_depth_deltas(stretches: Iterator[dict]) -> Iterator[dict]:
    """Compute each split's quote count and net depth change, starting outside or inside a string."""
    for split in stretches:
        _, tokens, is_odd = _build_structural_index(split)
        depth_deltas = [
            int(_DEPTH_DELTA[tokens[is_odd == in_string]].sum()) for in_string in (0, 1)
        ]
        yield split | {
            "n_quotes": int((tokens == _QUOTE).sum()),
            "depth_rises": depth_deltas,
        }


def _find_page_boundaries(stretches: Iterator[dict]) -> Iterator[dict]:
    """Find each split's last top-level `key` and the last comma after it that can end a page (`cut`)."""
    for split in stretches:
        positions, tokens, is_odd = _build_structural_index(split)
        is_outside_string = is_odd == split["in_string"]
        depth = split["depth"] + np.cumsum(_DEPTH_DELTA[tokens] * is_outside_string)
        is_separator = is_outside_string & (tokens == _COMMA) & (depth == 2)
        keys = np.flatnonzero(~is_outside_string & (tokens == _QUOTE) & (depth == 1))
        is_between_objects = (tokens[:-2] == _CLOSE) & (tokens[2:] == _OPEN)
        boundaries = 1 + np.flatnonzero(is_separator[1:-1] & is_between_objects)
        last_positions = {
            name: {
                "position": int(positions[i]),
                "n_commas": int(is_separator[: i + 1].sum()),
            }
            for name, indices in (
                ("key", keys),
                ("cut", boundaries[boundaries > keys.max(initial=0)]),
            )
            for i in indices[-1:]
        }
        yield split | last_positions | {"n_commas": int(is_separator.sum())}


def _read_page_bodies(pages: Iterator[dict]) -> Iterator[dict]:
    for page in pages:
        prefix = b""
        suffix = b"]}" if page["stop"] < page["size"] else b""
        if (key_position := page["key_position"]) is not None:
            key_match = _KEY.match(
                read_range(page["file"], key_position, key_position + _PEEK_BYTES)
            )
            prefix = b"{%s:[" % (key_match[0] if key_match else b'""')
        content = read_range(page["file"], page["start"], page["stop"])
        yield page | {"body": b"".join([prefix, content, suffix])}
