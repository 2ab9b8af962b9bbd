"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds a row per document version that comes (+1) or goes (-1): an insert is one row, a delete is
one row, and a revision is the old version's -1 and the new version's +1.  The signed counts of a batch are added to
the totals that the batch before it left, and the new totals appear at once.  Batches are committed in rising order of
their numbers, so a batch that comes again, after a failure or by mistake, is known by its number and changes nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.tables import by_piece
from tillstream.llm.tokens import word_tokens
from tillstream.sinks import files

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "characters", "tokens")
TOTALS = "source string, lang string, tokenizer string, documents long, characters long, tokens long"


def signed_counts(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """The sums of a batch's changes (source, lang, text, change) by source, language and tokenizer version.

    A null or empty text counts as a document without tokens; null sources and languages are groups of their own; a
    row whose change is null is left out.  Repeated rows count as often as they occur.
    """

    def count(piece: pa.RecordBatch) -> pa.RecordBatch:
        _, rows = word_tokens(tokenizer).encode(piece.column("text"))
        keep = ["source", "lang", "change", "characters"]
        return pa.record_batch([*(piece.column(c) for c in keep), pa.array(np.diff(rows))], [*keep, "tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = changes.filter("change is not null").select(
        F.col("source").cast("string"), F.col("lang").cast("string"), F.col("change").cast("long"), F.length(text).cast("long").alias("characters"), text.alias("text"))
    counts = rows.mapInArrow(by_piece(count), "source string, lang string, change long, characters long, tokens long")
    return counts.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(
        F.sum("change").alias("documents"), F.sum(F.col("change") * F.col("characters")).alias("characters"), F.sum(F.col("change") * F.col("tokens")).alias("tokens"))


def commit_batch(counts: DataFrame, store: str, batch: int) -> None:
    """Adds a batch's signed counts to the totals in ``store``, unless this or a later batch has been committed."""
    spark = counts.sparkSession
    newest = files.latest_version_path(spark, store)
    if newest and int(newest.rsplit("=", 1)[1]) >= batch:
        return
    both = totals(spark, store).unionByName(counts)
    summed = both.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES))
    files.write_version(summed.filter(" or ".join(f"{m} <> 0" for m in MEASURES)).coalesce(1), store, batch)  # a row per group


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals of every group that still has documents, characters or tokens; none before the first batch."""
    newest = files.latest_version_path(spark, store)
    return spark.read.schema(TOTALS).parquet(newest) if newest else spark.createDataFrame([], TOTALS)
