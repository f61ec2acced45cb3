"""Blocked Bloom filters stored as table rows, built by aggregation and probed with an equi-join.

Each key hashes to one block of eight words and sets one bit per word. Each block is one row, so a
probe reads a single row instead of the whole filter. At `KEYS_PER_BLOCK` keys per block, the false
positive rate is about 1 in 50,000.
"""

KEYS_PER_BLOCK = 16

_WORDS_PER_BLOCK = 8


def required_blocks(n_keys: int) -> int:
    """Return the number of blocks needed for `n_keys` keys, always a power of two."""
    return 1 << (n_keys // KEYS_PER_BLOCK).bit_length()


def block_id_for(key: str, n_blocks: int) -> str:
    """Return the block id for a key. Ids never collide between filters of different sizes."""
    return f"({n_blocks} + pmod(xxhash64({key}, 'block'), {n_blocks}))"


def key_mask(key: str) -> str:
    """Return the key's bitmask as an array of words with only its bits set."""
    return f"array({', '.join(_mask_words(key))})"


def key_mask_agg(key: str) -> str:
    """Aggregate the bitmasks of all keys in a group into one block with bitwise OR."""
    return f"array({', '.join(f'bit_or({word})' for word in _mask_words(key))})"


def might_contain(block: str, mask: str) -> str:
    """Check whether a block has all bits of a `key_mask`. If not, the key is definitely absent."""
    return " AND ".join(
        f"{block}[{i}] & {mask}[{i}] != 0" for i in range(_WORDS_PER_BLOCK)
    )


def _mask_words(key: str) -> list[str]:
    return [
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]
