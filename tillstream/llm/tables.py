"""Reading, keeping and passing on of tables for the training-data jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.words import PIECE_BYTES, pieces
from tillstream.session import join_path, work_folder, write_once

#: A side of a join with at most this many rows of a few numbers each may be broadcast (32 MB at most).
SMALL_ROWS = 1_000_000


#: Text that Spark hands a Python worker at a time, at most about.
BATCH_BYTES = 8 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Long texts make batches of a fixed number of rows large, so they are bounded by size as well."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _bound_batches(spark)
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back: it is computed once, and lost executors
    cost no more than the reading."""
    _bound_batches(df.sparkSession)
    path = work_folder(df.sparkSession, purpose)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Marks a kept table for broadcasting if it is small enough; beyond that Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def by_piece(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Callable:
    """A function for ``mapInArrow`` that hands ``work`` about ``most`` bytes of text at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column, most):
                yield work(piece)

    return run
