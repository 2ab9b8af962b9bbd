"""Search for benchmark items in documents, by SimHash fingerprints of windows as long as the items.

A window's fingerprint has a bit per hash bit: what most of its five-word shingles have there.  Similar windows differ
in few bits.  Fingerprints are looked up in four blocks of 16 bits: if two differ in at most ``RADIUS`` bits, one block
differs in at most a quarter of that, so a table of the values near each item's block misses none of them.  Windows
within the radius are then compared exactly, by the Jaccard similarity of their shingles weighted by occurrence.

A window can't have more in common with an item than it holds shingles of items.  Stretches of text without any are
passed over, and so are windows with too few of them to be similar.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.tables import by_piece, table
from tillstream.llm.words import shingle_hashes, word_hashes

#: Of windows with a similarity of 0.75, hardly one in ten thousand is further from its item.
RADIUS = 23
#: Items are broadcast in blocks of about this many.
BLOCK = 5_000
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)], np.uint16)


def _fingerprints(set_bits: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """64-bit fingerprints of windows of ``size`` shingles, from how many of these have each bit set."""
    return np.packbits(set_bits > size // 2, axis=1).view(">u8").ravel().astype(np.uint64)


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running counts of set bits; differences of two give a window's counts, even if a count wraps around."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8)).reshape(-1, 64)
    out = np.zeros((len(bits) + 1, 64), np.int16 if len(bits) < 1 << 15 else np.int32)
    np.cumsum(bits, axis=0, out=out[1:], dtype=out.dtype)
    return out


def item_index(items: list[tuple[int, str]], width: int) -> tuple[np.ndarray, dict[int, tuple]]:
    """All shingles of the items; and by size, the items of that size: ids, fingerprints, block tables and weighted
    shingles."""
    texts = pa.array([text for _, text in items], pa.string())
    shingles, rows = shingle_hashes(*word_hashes(texts), width)
    groups: dict[int, list] = {}
    for (item_id, _), a, b in zip(items, rows[:-1], rows[1:]):
        if b > a:
            own = shingles[a:b]
            print_ = _fingerprints(_bit_sums(own)[-1:], b - a)[0]
            groups.setdefault(int(b - a), []).append((item_id, print_, Counter(own.tolist())))
    index = {}
    for size, group in groups.items():
        prints = np.array([p for _, p, _ in group], np.uint64)
        tables = np.zeros((4, 1 << 16), bool)
        for block, near in enumerate(tables):
            near[((prints >> np.uint64(16 * block)).astype(np.uint16)[:, None] ^ _NEAR).ravel()] = True
        index[size] = ([i for i, _, _ in group], prints, tables, [c for _, _, c in group])
    return np.unique(shingles), index


def _similarity(window: np.ndarray, item: Counter) -> float:
    own = Counter(window.tolist())
    both = sum((own & item).values())
    return both / (len(window) + item.total() - both)


def _known(shingles: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the shingles are among the sorted known ones."""
    return known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles


def _stretches(shingles: np.ndarray, rows: np.ndarray, known: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of the parts of the texts that hold shingles of items, with room for a window around them."""
    hits = np.flatnonzero(_known(shingles, known))
    row = np.searchsorted(rows, hits, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(hits) > longest) | (np.diff(row) > 0), [True]])) if len(hits) else []
    for a, b in zip(new[:-1], new[1:]):
        yield int(row[a]), int(max(rows[row[a]], hits[a] - longest)), int(min(rows[row[a] + 1], hits[b - 1] + longest))


def _candidates(shingles: np.ndarray, known: np.ndarray, index: dict[int, tuple], percent: int) -> Iterator[tuple[int, int, int]]:
    """(first shingle, window size, number of the item among those of the size) of the windows within the radius."""
    sums = _bit_sums(shingles)
    held = np.concatenate([[0], np.cumsum(_known(shingles, known))])
    for size, (_, prints, tables, _) in index.items():
        # A text shorter than an item is one window.
        own = min(size, len(shingles))
        first = np.flatnonzero((held[own:] - held[:-own]) * (100 + percent) >= percent * (own + size))
        found = _fingerprints(sums[first + own] - sums[first], own)
        near = np.zeros(len(found), bool)
        for block in range(4):
            near |= tables[block][(found >> np.uint64(16 * block)).astype(np.uint16)]
        first, found = first[near], found[near]
        for number, print_ in enumerate(prints):
            for start in first[np.bitwise_count(found ^ print_) <= RADIUS].tolist():
                yield start, size, number


def contaminated(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Returns a row per document and benchmark item found in it: doc_id, item_id, similarity and first_word.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Null and empty texts on either side match nothing, and
    items without an id are left out.  Repeated rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.filter("item_id is not null and text <> ''").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK))
    rows = docs.filter("text <> ''").select(F.col("doc_id").cast("long"), "text")
    out = None
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(item_index(sorted(map(tuple, some)), width))

        def search(piece: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            known, index = shared.value
            shingles, ends = shingle_hashes(*word_hashes(piece.column("text")), width)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for row, start, end in _stretches(shingles, ends, known, max(index)) if index else ():
                part = shingles[start:end]
                for first, size, number in _candidates(part, known, index, percent):
                    ids, _, _, weighted = index[size]
                    found = _similarity(part[first:first + size], weighted[number])
                    if found * 100 >= percent:
                        at = first + start - int(ends[row])
                        best[row, ids[number]] = max(best.get((row, ids[number]), (0.0, 0)), (found, -at))
            doc_ids = piece.column("doc_id").to_pylist()
            found = [(doc_ids[row], item_id, similarity, -at) for (row, item_id), (similarity, at) in best.items()]
            kinds = {"doc_id": pa.int64(), "item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
            return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 4, kinds.values())], list(kinds))

        found = rows.mapInArrow(by_piece(search), "doc_id long, item_id long, similarity double, first_word long")
        out = found if out is None else out.union(found)
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
