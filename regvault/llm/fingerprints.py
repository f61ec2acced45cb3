"""Compact MinHash fingerprints for estimating text similarity.

Each shingle is hashed once, and the high bits of the hash select its bin (Li, Owen and Zhang, "One
permutation hashing", 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Only a
few low bits of each bin are kept (Li and König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from regvault.functions.sql import let
from regvault.llm.words import UNSPACED_SCRIPT_RANGES

_N_PROBES = 12
_UNSPACED_CHAR_CLASS = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPT_RANGES
)


@dataclass(frozen=True)
class OnePermutationHash:
    """SQL expression builder for word-shingle fingerprints of `n_bins * bits` bits.

    Text is lowercased and split on whitespace. In scripts written without spaces, each character is
    treated as a word.
    """

    n_bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be 1, 2, 4, 8, 16 or 32")
        if self.n_bins.bit_count() != 1 or self.n_bins * self.bits < 64:
            raise ValueError(
                "n_bins must be a power of two that makes at least 64 bits"
            )

    def fingerprint(self, text: str) -> str:
        """Return SQL for the fingerprint of `text`, packed into an array of 64-bit integers."""
        shingle = ", ".join(
            f"get(words, i + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        prev_bin = f"IF(i = 0, -1, {self._bin('minima[i - 1]')})"
        repeated_minima = f"transform(minima, (h, i) -> array_repeat(h, {self._bin('h')} - {prev_bin}))"
        bins_per_long = 64 // self.bits
        # Hash each value with its bin index so that copied values collide independently.
        low_bits = f"xxhash64({self._densified('bin')}, bin) & {2**self.bits - 1}L"
        normalized = f"regexp_replace(lower(coalesce({text}, '')), '[{_UNSPACED_CHAR_CLASS}]', ' $0 ')"
        return let(
            f"""transform(sequence(0, {self.n_bins - 1}, {bins_per_long}), first_bin -> aggregate(
                sequence(first_bin, first_bin + {bins_per_long - 1}), 0L,
                (packed, bin) -> shiftleft(packed, {self.bits}) | ({low_bits})))""",
            words=rf"array_remove(split({normalized}, r'\s+'), '')",
            hashes=f"sort_array(transform({starts}, i -> xxhash64({shingle})))",
            minima=f"""filter(hashes, (h, i) ->
                i = 0 OR shiftright(h ^ hashes[i - 1], {self._shift}) != 0)""",
            bins=f"transform(flatten({repeated_minima}), (h, i) -> IF({self._bin('h')} = i, h, NULL))",
        )

    def likeness(self, left: str, right: str) -> str:
        """Return SQL that estimates shingle Jaccard similarity (0 to 1) from two fingerprints.

        The estimate is corrected for unequal bins whose low bits collide by chance.
        """
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(x ^ y, {shift})" for shift in range(self.bits)
        )
        low_bit_mask = (
            f"shiftleft({sum(2**bit for bit in range(0, 64, self.bits)) // 2}L, 1) | 1"
        )
        mismatches = f"zip_with({left}, {right}, (x, y) -> bit_count(({any_bit_differs}) & ({low_bit_mask})))"
        n_mismatches = f"aggregate({mismatches}, 0, (total, n) -> total + n)"
        return (
            f"greatest(0D, 1 - {n_mismatches} / {self.n_bins * (1 - 2.0**-self.bits)}D)"
        )

    @property
    def _shift(self) -> int:
        return 65 - self.n_bins.bit_length()

    def _bin(self, value: str) -> str:
        return f"(int(shiftright({value}, {self._shift})) + {self.n_bins // 2})"

    def _densified(self, bin_idx: str) -> str:
        """Return SQL for a bin's minimum hash, falling back to the first non-empty bin probed.

        A text with few shingles may miss on many probes, so the probe sequence continues with all
        bins ranked by hash. Only the non-empty bins in that ranking need to be evaluated.
        """
        probes = (
            f"get(bins, hash({bin_idx} + {attempt * self.n_bins}) & {self.n_bins - 1})"
            for attempt in range(_N_PROBES)
        )
        ranked = f"transform(minima, h -> struct(xxhash64({bin_idx}, {self._bin('h')}), h AS h))"
        return f"coalesce(get(bins, {bin_idx}), {', '.join(probes)}, array_min({ranked}).h)"


def fingerprint_to_hex(fingerprint: str) -> str:
    """Return SQL that formats a packed fingerprint as a hexadecimal string."""
    return f"array_join(transform({fingerprint}, number -> lpad(hex(number), 16, '0')), '')"


def fingerprint_documents(
    documents: DataFrame, scheme: OnePermutationHash = OnePermutationHash()
) -> DataFrame:
    """Compute each document's `fingerprint`, which depends only on its full text.

    A text shorter than one shingle is treated as a single shingle, and null as empty text. Returns
    one row per input row, including duplicates and null ids. Other columns are ignored.
    """
    return documents.selectExpr(
        "doc_id", f"{scheme.fingerprint('text')} AS fingerprint"
    )
