"""Toxicity classifier: a linear model on character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.linear import counted, fitted, fold, labelled_texts, scored, weights_by_ftrl
from tillstream.llm.tables import table
from tillstream.llm.words import character_hashes

BUCKETS = 1 << 20
WIDTH = 5
#: Labelled documents to train on, at most.
MOST_LABELLED = 10_000
FOLDS, HELD_OUT = 4, 2


def toxicity_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed runs of five characters that a text holds, with the logarithm of how often each occurs."""
    at, times, ends = counted(*character_hashes(text, WIDTH), BUCKETS)
    return at.astype(np.int32), np.log1p(times).astype(np.float32), ends


def scaled_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Logistic-regression weights of features scaled by the log of how much likelier toxic texts hold them."""
    counts = np.ones((2, BUCKETS))
    for (at, _), label in zip(rows, labels):
        counts[int(label), at] += 1
    totals = np.array([(labels == 0).sum(), (labels == 1).sum()]) + 2.0
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    weights = weights_by_ftrl([(at, x * ratio[at]) for at, x in rows], labels, BUCKETS, epochs=8, rate=0.2, l2=1.0)
    return np.append(weights[:-1] * ratio, weights[-1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text): doc_id, held_out, score (higher: more toxic) and predicted.

    Learns from ``labels`` (doc_id, toxic), but never from the held-out quarter of the ids.  A null text counts as
    empty; a null id is held out.  Other columns are ignored.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(True))
    weights = fitted(labelled_texts(docs, labels.filter(~held_out), "toxic", MOST_LABELLED), toxicity_features, scaled_weights)
    return scored(docs, toxicity_features, weights, held_out, cutoff)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learnt from ``labels``."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
