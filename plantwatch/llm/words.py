"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A-Z are read as a-z. Equal words have equal hashes, and two
different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
#: Bytes of text hashed at a time; bounds the size of the temporary arrays.
BLOCK_BYTES = 1 << 18

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


_EXACT_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_WORD_BYTE = np.ones(256, dtype=bool)
_IS_WORD_BYTE[list(SEPARATORS)] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _block_powers(base: np.uint64) -> np.ndarray:
    return _new_powers(base, 2 * BLOCK_BYTES)


def _new_powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _block_powers(base)[:n] if n <= 2 * BLOCK_BYTES else _new_powers(base, n)


class Words(NamedTuple):
    """All words of some texts in order: their hashes, each text's first word, and their places in the bytes."""

    hashes: np.ndarray
    #: One entry more than texts.
    text_starts: np.ndarray
    raw: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one entry more than texts).

    ``texts`` is a string or large_string array; a null text has no words.
    """
    return located_words(texts)[:2]


def located_words(texts: pa.Array, exact: bool = False) -> Words:
    """``word_hashes`` with the words' places; if ``exact``, A-Z differ from a-z."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    none = np.zeros(0, np.int64)
    if len(texts) == 0:
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none.astype(np.uint8), none, none)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    if len(raw) == 0:
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), raw, none, none)
    inside = np.empty(len(raw) + 2, bool)
    inside[[0, -1]] = False
    np.take(_IS_WORD_BYTE, raw, out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    values = _EXACT_VALUES if exact else _BYTE_VALUES
    np.cumsum(values[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, len(raw))[starts]
    return Words(mixed(hashes), np.searchsorted(starts, ends), raw, starts, stops)


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about BLOCK_BYTES each, with the index of their first text.

    A single text longer than that forms a slice of its own; texts are never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
    block = np.cumsum(sizes) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield int(start), texts.slice(start, stop - start)
