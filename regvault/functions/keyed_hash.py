"""HMAC-SHA-256 (RFC 2104) from built-in functions, so that identifiers never leave the JVM."""

_BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def padded_key(secret: str, pad: int) -> str:
    """The key block of a binary secret, with every byte XORed with `pad`."""
    key = f"IF(length({secret}) > {_BLOCK_BYTES}, sha2({secret}, 256), hex({secret}))"
    byte = f"CAST(conv(rpad(substr({key}, 2 * i + 1, 2), 2, '0'), 16, 10) AS int)"
    block = f"transform(sequence(0, {_BLOCK_BYTES - 1}), i -> lpad(hex({byte} ^ {pad}), 2, '0'))"
    return f"unhex(array_join({block}, ''))"


def hmac_hex(inner_key: str, outer_key: str, message: str) -> str:
    """The digest of a text under the two `padded_key` blocks of one secret."""
    inner = f"unhex(sha2(concat({inner_key}, CAST({message} AS binary)), 256))"
    return f"sha2(concat({outer_key}, {inner}), 256)"


def leading_bits(digest_hex: str, bits: int) -> str:
    """The first `bits` bits of a digest, at most 60, as a number."""
    return (
        f"shiftright(CAST(conv(left({digest_hex}, 15), 16, 10) AS bigint), {60 - bits})"
    )
