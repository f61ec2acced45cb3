"""Mergeable HyperLogLog sketches for distinct counts, with a standard error below 1%."""

_INDEX_BITS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate a group's values into an HLL sketch."""
    return f"hll_sketch_agg({value}, {_INDEX_BITS})"


def merged_estimate(sketch: str) -> str:
    """Merge a group's HLL sketches and estimate the distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"
