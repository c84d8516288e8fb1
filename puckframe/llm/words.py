"""Words of whole Arrow text columns, found and hashed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Each word becomes a 64-bit hash of
all its bytes, so operators that compare words never build Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x94D049BB133111EB)]
#: Words longer than this many bytes finish with a library hash of their rest.
_LONG_WORD = 256


def text_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Cut a text column into slices of about ``size`` bytes; longer texts stay whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.unique(np.searchsorted(ends, np.arange(size, ends[-1] if len(ends) else 0, size)))
    bounds = [0, *cuts[cuts > 0].tolist(), len(texts)]
    return zip(bounds, bounds[1:])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[4]
    values = (values ^ (values >> np.uint64(29))) * _ODD[1]
    return values ^ (values >> np.uint64(32))


def hashed_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each text's words begin.

    The second array has one entry more than there are texts. A null text has
    no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.empty(0, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    offsets = offsets - offsets[0]
    data = _LOWER[data]
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    starts, lengths = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lengths -= starts
    return _hashed(data, starts, lengths), np.searchsorted(starts, offsets)


def _hashed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    hashes = mix((lengths.astype(np.uint64) * _ODD[0]) ^ (blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]))
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest) and done < _LONG_WORD:
        left = lengths[rest] - done
        hashes[rest] = mix(hashes[rest] * _ODD[2] ^ (blocks[starts[rest] + done] & _LOW_BYTES[np.minimum(left, 8)]))
        rest, done = rest[left > 8], done + 8
    for i in rest:
        tail = hashlib.blake2b(data[starts[i] + done : starts[i] + lengths[i]], digest_size=8).digest()
        hashes[i] ^= np.frombuffer(tail, np.uint64)[0]
    return hashes


def hashed_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mix(total * _ODD[3] + words[k : k + count])
    return total


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane: in sorted or small numbers the high planes repeat, so shuffles compress them."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def range_edges(keys: np.ndarray, ranges: int) -> list[int]:
    """Where each of so many equal hash ranges begins in sorted keys, and the end."""
    return np.searchsorted(keys, np.array([(r << 64) // ranges for r in range(ranges)], dtype=np.uint64)).tolist() + [len(keys)]
