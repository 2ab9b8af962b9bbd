"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and returns a DataFrame, which is written
and read again before the next stage, so that a stage starts from a table and not from the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.decontamination import contaminated
from tillstream.llm.line_templates import without_recurring_lines
from tillstream.llm.packing import packed_sequences
from tillstream.llm.quality import quality_scores
from tillstream.llm.similarity_join import near_duplicates
from tillstream.llm.tables import kept, small_side, table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    scores = quality_scores(docs, table(spark, tables_dir, "labels"))
    return _without(docs, scores.filter("predicted = 0"))


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines whose template recurs across documents; every document stays."""
    return without_recurring_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and one of its repeated rows."""
    left = _without(docs, near_duplicates(docs).filter("component_id <> doc_id"))
    repeated = small_side(kept(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated"))
    same = left["doc_id"].eqNullSafe(repeated["doc_id"])
    return left.join(repeated, same, "left_anti").union(left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, contaminated(docs, table(spark, tables_dir, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 4096 tokens and returns their pieces with the token ids."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected; a document without an id can't be, and stays."""
    return docs.join(small_side(kept(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate join", one_of_each_group),
    ("benchmark decontamination", unseen_by_benchmarks),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
