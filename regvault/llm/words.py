"""Tokenize texts into arrays of 64-bit word hashes.

A word is a case-insensitive run of letters, digits and combining marks. In scripts that are
written without spaces, each character is a word.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from regvault.llm.arrays import sizes_to_offsets, splitmix64, expand_runs

# The code points of Thai and Lao, Myanmar, Khmer, kana, and the blocks of Han ideographs.
UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
]

_HASH_BASE = 0xD6E8FEB86659FD93


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. Text `i` occupies the slice `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WeightedSets(NamedTuple):
    """Weighted sets, with one entry per set id (`owner`) and element, sorted by set id."""

    owner: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def hash_words(texts: list[str]) -> TokenizedTexts:
    """Tokenize `texts` and hash their words in a single batch."""
    chars, starts, ends, bounds = _find_word_boundaries(texts)
    return TokenizedTexts(hash_spans(chars, starts, ends), ends - starts, bounds)


def hash_stems(texts: list[str], sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and its stems (prefixes of the given sizes)."""
    chars, starts, ends, bounds = _find_word_boundaries(texts)
    stops = np.stack([*(starts + size for size in sizes), ends], axis=1)
    word_idx, size_idx = np.nonzero(
        (stops < ends[:, None]) | (np.arange(len(sizes) + 1) == len(sizes))
    )
    text_ids, _ = expand_runs(np.diff(bounds))
    return text_ids[word_idx], hash_spans(
        chars, starts[word_idx], stops[word_idx, size_idx]
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `values[start:end]` using the prefix sums of a polynomial rolling hash."""
    n = len(values)
    powers = np.cumprod(np.full(n + 1, _HASH_BASE, np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=sums[1:])
    return splitmix64(
        (sums[ends] - sums[starts])
        * powers[n - starts]
        * np.uint64(pow(_HASH_BASE, -n, 2**64))
    )


def count_hashes(set_ids: np.ndarray, hashes: np.ndarray) -> WeightedSets:
    """Count the occurrences of each hash per set. The input must be sorted by set id."""
    hashes = hashes.copy()
    is_first = np.diff(set_ids, prepend=-1) != 0
    for group in np.split(hashes, np.flatnonzero(is_first)):
        group.sort()
    is_first[1:] |= hashes[1:] != hashes[:-1]
    starts = np.flatnonzero(is_first)
    return WeightedSets(
        set_ids[starts], hashes[starts], np.diff(starts, append=len(hashes))
    )


def _find_word_boundaries(texts: list[str]) -> tuple[np.ndarray, ...]:
    texts = [text.replace("ß", "ss") for text in texts]
    joined = " ".join(["", *texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    folded = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(folded).tolist():
        is_word_char = unicodedata.category(chr(code))[0] in "LMN"
        folded[code] = ord(chr(code).casefold()[0]) if is_word_char else 0
    chars = folded[codes]
    edges = np.flatnonzero(np.diff(chars != 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    is_unspaced = np.zeros(len(folded), bool)
    for first, last in UNSPACED_SCRIPT_RANGES:
        is_unspaced[first : last + 1] = folded[first : last + 1]
    if is_unspaced.any():
        unspaced = np.flatnonzero(is_unspaced[codes])
        splits = np.concatenate(
            [unspaced[chars[unspaced - 1] != 0], unspaced[chars[unspaced + 1] != 0] + 1]
        )
        starts = np.union1d(starts, splits)
        ends = np.union1d(ends, splits)
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return chars, starts, ends, bounds
