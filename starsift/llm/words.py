"""Vectorised tokenisation and 64-bit hashing of words and n-grams. Runs on the executors."""

import itertools
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

# Processing this much text at a time keeps the temporary arrays in the CPU cache.
SLICE_BYTES = 2**18

_SPACE_CODE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Hashed tokens of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    openings: np.ndarray  # each token's eight-byte prefix, little-endian

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def iter_slices(batches: Iterable[Rows], column: str = "text") -> Iterator[Rows]:
    """Split batches into non-empty slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 16, dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
        for start, end in itertools.pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert non-null texts to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return _tokenize(to_utf8_bytes(texts), _WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    lower = pc.utf8_lower(texts)
    return _tokenize(
        to_utf8_bytes(
            pc.replace_substring_regex(lower, _NON_ASCII_SEPARATOR_PATTERN, " ")
        ),
        _ALPHANUMERIC_TABLE,
    )


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram given by the ascending token ``offsets`` at each position where it fits."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined = mix(combined + hashes[offset : offset + count])
    return combined


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, using the SplitMix64 multipliers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def keep_first_bytes(values: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Mask values from ``sliding_uint64`` to their first ``count`` bytes."""
    return values & _LOW_BYTE_MASKS[np.minimum(count, 8)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is much faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(size)`` for each size: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _tokenize(texts: list[bytes], translation_table: bytes) -> Words:
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_token = np.frombuffer(data, np.uint8) != _SPACE_CODE
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    windows = sliding_uint64(data)
    prefixes = keep_first_bytes(windows[starts], sizes)
    hashes = mix(prefixes) + sizes.view(np.uint64)
    long_indices = np.flatnonzero(sizes > 8)
    if len(long_indices):
        extra_chunks = (sizes[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, extra_chunks)
        chunk_offsets = 8 * concat_ranges(extra_chunks) + 8
        chunk_hashes = mix(
            keep_first_bytes(
                windows[starts[token_indices] + chunk_offsets],
                sizes[token_indices] - chunk_offsets,
            )
        )
        positional_hashes = mix(chunk_hashes + chunk_offsets.view(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            positional_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(mix(hashes), offsets, prefixes)


def _build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A to Z and maps separators to spaces."""
    mapping = string.ascii_uppercase + separators, string.ascii_lowercase + " " * len(
        separators
    )
    return bytes.maketrans(*(characters.encode() for characters in mapping))


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
