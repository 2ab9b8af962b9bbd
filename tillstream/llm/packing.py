"""Packing of tokenised documents into as few training sequences as possible.

The bin-packing instance is the number of pieces of each length, so its size depends on the sequence length alone.
Its solution, a list of sequence patterns with how often each is used, is found from the longest length down:

- *Dominance reduction*: for the longest piece, if no other pieces together, however many, fill its sequence better
  than the best single one, then that piece with its best partner (or alone) is as good as any choice and is fixed.
- *Best fit*: what the reduction can't settle goes, longest first, to the fullest open sequence that has room.  If that
  takes more sequences than the tokens need, they are also filled one by one, and the shorter result counts.

Each piece then takes its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstream.llm.tables import by_piece, kept, table
from tillstream.llm.tokens import word_tokens

#: Text encoded at a time: each distinct word in it is looked up once.
TEXT_BYTES = 1 << 20

Pattern = tuple[int, tuple[int, ...]]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` if there are more."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, rows = word_tokens(tokenizer).encode(batch.column("text"))
        out = []
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), rows[:-1], rows[1:]):
            own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
            for k, start in enumerate(range(0, len(own), capacity)):
                part = own[start:start + capacity]
                out.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
        columns = list(zip(*out)) or [()] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.mapInArrow(by_piece(cut, most=TEXT_BYTES), "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    return found if with_ids else found.drop("ids")


def _fullest(left: Counter, room: int) -> tuple[int, ...]:
    """The remaining pieces that together take the most of ``room``."""
    sums, steps, within = 1, [], (1 << room + 1) - 1  # bit n of sums: some pieces add up to n
    for length in sorted((x for x in left if x <= room and left[x] > 0), reverse=True):
        count, part = min(left[length], room // length), 1
        while count:
            times = min(part, count)
            steps.append((sums, times, length))
            sums |= sums << times * length & within
            count, part = count - times, 2 * part
        if sums >> room:
            break
    best, chosen = sums.bit_length() - 1, []
    for before, times, length in reversed(steps):
        if not before >> best & 1:
            chosen += [length] * times
            best -= length * times
    return tuple(chosen)


def reduced(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], Counter]:
    """The sequences that dominance fixes, and the number of pieces of each length that remain."""
    left, fixed = Counter({k: v for k, v in counts.items() if v > 0}), []
    for length in sorted(left, reverse=True):
        while left[length]:
            left[length] -= 1
            room = capacity - length
            partner = max((x for x in left if x <= room and left[x]), default=0)
            dominates = partner == room or sum(_fullest(left, room)) <= partner
            left[length] += 1
            if not dominates:
                break
            # The same choice holds for all pieces of this length, as long as there are partners.
            times = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            fixed.append((times, (length, partner) if partner else (length,)))
            for x in fixed[-1][1]:
                left[x] -= times
    return fixed, +left


def patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """(times, lengths) of sequences that together hold ``counts`` pieces of each length."""
    fixed, left = reduced(counts, capacity)
    size = lambda found: sum(times for times, _ in found)
    rest = _best_fit(left, capacity)
    if size(rest) > -(-sum(length * count for length, count in left.items()) // capacity):
        rest = min(rest, _filled(left, capacity), key=size)
    return fixed + rest


def _filled(left: Counter, capacity: int) -> list[Pattern]:
    """Sequences that each take the longest piece left and what fills the rest best."""
    left, found = Counter(left), []
    while left:
        longest = max(left)
        chosen = (longest, *_fullest(left - Counter([longest]), capacity - longest))
        times = min(left[length] // count for length, count in Counter(chosen).items())
        found.append((times, chosen))
        for length in chosen:
            left[length] -= times
        left = +left
    return found


def _best_fit(left: Counter, capacity: int) -> list[Pattern]:
    open_: dict[int, Counter] = {}  # by room: patterns and how often each is used
    rooms: list[int] = []

    def put(room: int, lengths: tuple[int, ...], times: int) -> None:
        if room not in open_:
            open_[room] = Counter()
            bisect.insort(rooms, room)
        open_[room][lengths] += times

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if count >= each:
                    put(capacity - each * length, (length,) * each, count // each)
                if count % each:
                    put(capacity - count % each * length, (length,) * (count % each), 1)
                break
            room = rooms[at]
            lengths, times = next(iter(open_[room].items()))
            moved = min(times, count)
            open_[room][lengths] -= moved
            open_[room] += Counter()
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            put(room - length, (*lengths, length), moved)
            count -= moved
    return [(times, lengths) for found in open_.values() for lengths, times in found.items()]


def _places(found: list[Pattern]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length: the first rank of each place in a pattern, the pattern's first sequence and the place's offset."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    ranks: Counter = Counter()
    sequence = 0
    for times, lengths in found:
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(x, np.int64).T) for length, x in places.items()}


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to a kept table of pieces (length, ...)."""
    spark = pieces.sparkSession
    # Pieces of one length are ranked in groups, so that a common length isn't one task's work.
    groups = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "dealt").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    places = spark.sparkContext.broadcast(_places(patterns(counts, capacity)))

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for one in np.unique(length):
                rows = np.flatnonzero(length == one)
                first, start, at = places.value[int(one)]
                own = np.searchsorted(first, rank[rows], "right") - 1
                sequence[rows], offset[rows] = start[own] + rank[rows] - first[own], at[own]
            keep = [c for c in batch.schema.names if c != "rank"]
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(sequence), pa.array(offset)], [*keep, "sequence_id", "offset"])

    order = Window.partitionBy("length", "dealt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("own", F.row_number().over(order)).join(sizes, ["length", "dealt"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("own") - 1).alias("rank"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Packs every row of ``docs`` (doc_id, text) and returns a row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset, and the token ids themselves if asked for.

    Only documents of more than ``capacity`` tokens are cut.  A null or empty text is one piece that holds ``end_id``.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    return packed(kept(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 4096 tokens.  The tokenizer's file is by default in $TOKENIZER_DIR."""
    return packed_sequences(table(spark, tables_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
