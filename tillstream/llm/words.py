"""Hashes of words and word shingles, computed on the UTF-8 bytes of whole columns of text.

The functions work on one piece of an Arrow batch at a time (see ``pieces``), so a Python worker's memory
depends on ``PIECE_BYTES`` and on the longest single text, not on the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Kinds of bytes.  White space (0) ends a word, and so does a change between kinds 1 and 2; kind 4 goes with any.
#: Words are runs of anything but white space.
WORDS = np.where(_SPACE, 0, 4).astype(np.uint8)
#: Letters and digits are words of their own, and so are marks.
WORDS_AND_MARKS = np.where(_SPACE, 0, 2).astype(np.uint8)
WORDS_AND_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[_SPACE] = 0
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[65:91] = _BYTE[97:123]
_PLACE = mixed(np.arange(1, 33, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


_BASE = 0xA0761D6478BD642F
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, kept between calls."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", _inverse(_BASE))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``most`` bytes; a longer text stands alone."""
    text = batch.column(column)
    if not len(text):
        return
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; a null counts as empty."""
    if text.null_count:
        text = text.fill_null("")
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = text.buffers()[2]
    buffer = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return buffer, ends - ends[0]


def word_bounds(buffer: np.ndarray, ends: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start byte of every word (see the kinds of bytes), and each row's offset among the words."""
    kind = kinds[buffer]
    first = kind > 0
    first[1:] &= (kind[:-1] == 0) | (kind[1:] + kind[:-1] == 3)
    row_starts = ends[:-1][ends[:-1] < len(buffer)]
    first[row_starts] = kind[row_starts] > 0
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, ends)


def word_hashes(text: pa.Array, any_case: bool = True, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and each row's offset among them.  ``any_case`` ignores the case of A-Z."""
    buffer, ends = text_bytes(text)
    starts, rows = word_bounds(buffer, ends, kinds)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    up, down = _power_table(len(buffer))
    terms = (_BYTE_ANY_CASE if any_case else _BYTE)[buffer]
    terms *= up[:len(buffer)]
    return mixed(np.add.reduceat(terms, starts) * down[starts]), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` words, and each row's offset among them.

    A row with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(rows)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    # Where each shingle starts among the words: its number plus what earlier rows have in excess.
    at = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = padded[at] * _PLACE[0]
    for j in range(1, width):
        total += padded[at + j] * _PLACE[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for j in range(width):
            own += np.where(j < counts[short], padded[rows[short] + j], 0).astype(np.uint64) * _PLACE[j]
        total[offsets[short]] = own
    return mixed(total), offsets


def character_hashes(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` bytes, and each row's offset among them.

    A-Z count as lower case and all white space as the same byte; one such byte is added around each text.
    """
    buffer, ends = text_bytes(text)
    rows = ends + 2 * width * np.arange(len(ends))
    padded = np.full(rows[-1], _STEP, np.uint64)
    codes = np.where(_SPACE[buffer], _STEP, _BYTE_ANY_CASE[buffer])
    padded[np.arange(len(buffer)) + np.repeat(rows[:-1] + width - ends[:-1], np.diff(ends))] = codes
    total = padded[:len(padded) - width + 1] * _PLACE[0] if len(padded) else padded
    for j in range(1, width):
        total += padded[j:len(padded) - width + 1 + j] * _PLACE[j]
    return mixed(total), np.minimum(rows, len(total))
