"""Words of text columns as 64-bit hashes, worked out on whole Arrow columns in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together.
PIECE = 1 << 18

_CODES = np.arange(256)
#: Bytes that separate words: white space only, or all ASCII that is neither letter nor digit.
WHITE_SPACE = np.isin(_CODES, [32, 9, 10, 11, 12, 13])
PUNCTUATION = (_CODES < 128) & ~np.isin(_CODES, [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])

_BYTE = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(int(BASE)), _powers(pow(int(BASE), -1, 1 << 64))


def _long_word(data: np.ndarray) -> np.ndarray:
    """The hash of one word of any length, from the sums of its pieces."""
    total, shift = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(data), PIECE):
        part = data[at : at + PIECE]
        total += (_BYTE[part] * _UP[: len(part)]).sum(dtype=np.uint64) * shift
        shift *= _UP[PIECE]
    return mixed(total)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, row offsets into them) of a text column; null texts are empty."""
    whole = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(whole, pa.ChunkedArray):
        whole = whole.combine_chunks()
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def row_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in slices of at most so many bytes; a longer text comes alone and whole."""
    _, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield column[row:stop]
        row = stop


def _pieces(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most PIECE bytes that cut no word, or of one longer word."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(end, at + PIECE)
        if stop < end:
            row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            gaps = np.flatnonzero(separators[data[at:stop]])
            cut = max(row, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if cut <= at:  # a word longer than a piece ends at the next separator or row
                cut = int(offsets[np.searchsorted(offsets, stop, "left")])
                for a in range(stop, cut, PIECE):
                    gaps = np.flatnonzero(separators[data[a : min(cut, a + PIECE)]])
                    if len(gaps):
                        cut = a + int(gaps[0])
                        break
            stop = cut
        yield at, stop
        at = stop


def word_hashes(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, row offsets into them). A-Z equal a-z; words never cross rows."""
    data, offsets = text_buffers(column)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    with np.errstate(over="ignore"):
        for at, stop in _pieces(data, offsets, separators):
            part = data[at:stop]
            if len(part) > PIECE:
                hashes.append(_long_word(part))
                places.append(np.array([at]))
                continue
            inside = ~separators[part]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop, "left")] - at
            first[edges] = inside[edges]
            last[edges - 1] = inside[edges - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last)
            # A word's hash is the difference of two running sums, shifted back to the word's start.
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * _UP[: len(part)], out=sums[1:])
            hashes.append(mixed((sums[ends + 1] - sums[starts]) * _DOWN[starts]))
            places.append(starts + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
