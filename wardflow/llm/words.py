"""Hashes of the words of a whole Arrow batch of texts, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_RANDOM = np.random.default_rng(20240501)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
BYTE_CODES[ord(" ")] = 0
PLACE_CODES = _RANDOM.integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of about two million bytes each (or one text), with their first row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield a, texts.slice(a, b - a)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, in order, and the row that it stands in.

    Words are runs of letters, marks and digits, in lower case.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " ")
    plain = pa.concat_arrays([pc.fill_null(plain, "").cast(pa.large_string())])
    edges = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset:plain.offset + len(plain) + 1]
    if edges[-1] == edges[0]:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(plain.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    inside = data != ord(" ")
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    own = edges[:-1][edges[:-1] < len(data)]
    first[own] = inside[own]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    codes = BYTE_CODES[data] * PLACE_CODES[place & 4095]
    hashes = np.add.reduceat(codes, starts)
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(edges, starts, side="right") - 1
