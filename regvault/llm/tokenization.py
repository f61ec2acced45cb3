"""Encode full texts to the token ids that `tokenizers` produces for a given tokenizer file.

With byte-level BPE, no token crosses the space before a word. Each distinct word is therefore
encoded once, and short words use `tiktoken`, which applies the same merges several times faster.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from regvault.llm.arrays import sizes_to_offsets

# The ByteLevel pre-tokenizer's split pattern, and the bytes that its vocabulary does not remap.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# A short, space-prefixed word whose characters are classified alike in all Unicode versions in use.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{A1}-\x{52F}](\n?[!-~\x{A1}-\x{52F}]){0,40}$"
_SPACE_BYTE = 0x20
_PIECES_PER_CALL = 5_000


class TextEncoder:
    """Encodes texts as token ids followed by `end_id`, without adding special tokens.

    The tokenizer definition is stored on the instance, so executors need no copy of the file.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._tokenizer = self._quick = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value holding its token ids, packed as `id_type`."""
        if self._tokenizer is None:
            self._load()
        texts = pa.concat_arrays([texts.cast(pa.string())])
        text_offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        text_bytes = np.frombuffer(
            texts.buffers()[2] or b"", np.uint8, text_offsets[-1]
        )
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self._quick:
            starts_word = np.arange(256) > _SPACE_BYTE
            starts_word[_WHITESPACE_LEAD_BYTES] = False
            spaces = np.flatnonzero(text_bytes[:-1] == _SPACE_BYTE)
            is_boundary[spaces] = starts_word[text_bytes[1:][spaces]]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(text_bytes)]
        pieces = pa.Array.from_buffers(
            pa.string(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encoded(pieces.dictionary).take(pieces.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], self.end_id)
        return to_binary_array(ids, np.diff(token_offsets) + 1)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if ranks := _extract_bpe_ranks(json.loads(self.definition)):
            self._quick = tiktoken.Encoding(
                "quick",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._spaced_ids = [
                rank for token, rank in ranks.items() if token[0] == _SPACE_BYTE
            ]

    def _encoded(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = np.array(
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN)
        ) & bool(self._quick)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~np.array(pc.match_substring(pieces, added_token.content))
        chunks = [pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))]
        for mask, encode in (
            (is_plain, self._plain_words),
            (~is_plain, self._any_pieces),
        ):
            selected = pieces.filter(mask)
            for start in range(0, len(selected), _PIECES_PER_CALL):
                offsets, ids = encode(
                    selected.slice(start, _PIECES_PER_CALL).to_numpy(False).tolist()
                )
                chunks.append(pa.ListArray.from_arrays(offsets.astype(np.int32), ids))
        return pa.concat_arrays(chunks).take(
            np.argsort(~is_plain, stable=True).argsort()
        )

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._quick.encode_ordinary("".join(words)), self.id_type)
        return np.append(np.flatnonzero(np.isin(ids, self._spaced_ids)), len(ids)), ids

    def _any_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return sizes_to_offsets(list(map(len, id_lists))), np.fromiter(
            chain.from_iterable(id_lists), self.id_type
        )


def to_binary_array(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `ids` into consecutive slices of the given `sizes`, each stored as a binary value."""
    offsets = (sizes_to_offsets(sizes) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _extract_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, or return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(unprintable_bytes, 256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not model["vocab"].keys() >= set(
        map(chr, byte_decoder)
    ):
        return None
    tokens = chain(map(chr, byte_decoder), merged_tokens)
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
