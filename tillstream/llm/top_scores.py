"""Exact best matches by inner product, with a uniform threshold found in three phases.

A vector's dimensions are cut into ``PARTS``; each part has a list of partial scores, and a match's score is the sum
over the lists.

1. Every list sends its best entries.  The k-th best full score among them is a safe cutoff for the query.
2. The cutoff is broadcast.  A match that reaches it has at least 1/``PARTS`` of it in one list, so the lists send
   exactly the entries that reach this share.
3. The remaining scores of those entries are resolved exactly, and the best k stay.

Queries are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstream.llm.tables import kept, table

PARTS = 4
#: Queries that are broadcast at a time, at most about.
BLOCK = 20_000
ROWS_AT_ONCE = 2048
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Whole numbers in rows of equal width; shorter vectors are filled up with zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.asarray(column.value_lengths())
    out = np.zeros((len(ends), width or int(max(ends, default=0))))
    rows = np.repeat(np.arange(len(ends)), ends)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(ends) - ends, ends)
    inside = at < out.shape[1]
    out[rows[inside], at[inside]] = flat[inside]
    return out


def _scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while all sums are whole numbers below 2**53, else in integers."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * max(x.shape[1], 1) < 2 ** 53:
        return x @ y.T
    return x.astype(np.int64) @ y.astype(np.int64).T


def _lists(queries, k: int, cutoffs=None):
    """Phase 1 without cutoffs: each list's best entries.  Phase 2 and 3 with them: all that reach the share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors = queries.value
        parts = np.array_split(np.arange(vectors.shape[1]), PARTS)
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), vectors.shape[1])
                for first in range(0, len(query_ids), ROWS_AT_ONCE):
                    some = slice(first, first + ROWS_AT_ONCE)
                    other = query_ids[some, None] != ids
                    lists = [_scores(vectors[some][:, part], rows[:, part]) for part in parts]
                    total = sum(lists)
                    wanted = np.zeros(other.shape, bool)
                    for partial in lists:
                        if cutoffs is not None:
                            wanted |= partial * PARTS >= cutoffs.value[some, None]
                        else:
                            best = np.argpartition(np.where(other, -partial, np.inf), min(k, len(ids)) - 1, axis=1)[:, :k]
                            np.put_along_axis(wanted, best, True, axis=1)
                    wanted &= other
                    if cutoffs is not None:
                        wanted &= total >= cutoffs.value[some, None]
                    i, j = np.nonzero(wanted)
                    yield pa.record_batch([pa.array(query_ids[some][i]), pa.array(ids[j]), pa.array(total[i, j].astype(np.int64))], ["query_id", "vec_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def best_matches(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """Returns query_id, rank, vec_id and score of the ``k`` best matches of every row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding; a component x counts as floor(``scale`` * x).  Ties go to the smaller
    vec_id.  Rows without an id or a vector, or with a null or non-finite component, take no part.  A row repeated with
    the same id and vector counts once; rows with a query's own id are no match for it.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    good = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.filter(good).selectExpr("cast(vec_id as long) vec_id", f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as double)) vector").distinct()
    rows = kept(rows, "vectors")
    queries = rows.filter(is_query)
    blocks = -(-queries.count() // BLOCK)
    found = []
    for block in range(blocks):
        chosen = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(chosen):
            continue
        column = chosen.column("vector").combine_chunks()
        ids, matrix = chosen.column("vec_id").to_numpy(), _matrix(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
        shared = spark.sparkContext.broadcast((ids, matrix))
        first = _best(rows.mapInArrow(_lists(shared, k), _FOUND).distinct(), k).filter(F.col("rank") == k).select("query_id", "score").toPandas()
        least = dict(zip(first["query_id"], first["score"]))
        # Without k matches so far there is no cutoff, and every row is sent.
        cutoffs = spark.sparkContext.broadcast(np.array([least.get(i, -np.inf) for i in ids.tolist()], float))
        found.append(kept(_best(rows.mapInArrow(_lists(shared, k, cutoffs), _FOUND).distinct(), k), "matches"))
    out = found[0] if found else _best(spark.createDataFrame([], _FOUND), k)
    for more in found[1:]:
        out = out.union(more)
    return out.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth of ``embeddings`` among all others."""
    return best_matches(table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
