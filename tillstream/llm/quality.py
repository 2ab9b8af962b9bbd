"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.llm.linear import counted, fitted, fold, labelled_texts, scored, weights_by_ftrl
from tillstream.llm.tables import table
from tillstream.llm.words import WORDS_AND_MARKS, mixed, word_hashes

BUCKETS = 1 << 18
#: Labelled documents to train on, at most.
MOST_LABELLED = 10_000
FOLDS = 5
_AGAIN = np.uint64(0x2545F4914F6CDD1D)


def quality_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed single words and pairs, where runs of marks count as words; values are shares of the text.

    A word that repeats the one before it, or the second to last, also counts as a repetition, whatever the word is.
    """
    words, rows = word_hashes(text, any_case=False, kinds=WORDS_AND_MARKS)
    earlier = [np.concatenate([np.zeros(k, np.uint64), words[:-k]])[:len(words)] for k in (1, 2)]
    pair = mixed(words * np.uint64(3) + earlier[0])
    again = np.where((words == earlier[0]) | (words == earlier[1]), _AGAIN, _AGAIN + np.uint64(1))
    hashes = np.stack([words, pair, again], 1).ravel()
    at, times, ends = counted(hashes, rows * 3, BUCKETS)
    return at, 10 * np.sqrt(times / np.repeat(np.maximum(np.diff(rows), 1), np.diff(ends))), ends


def quality_scores(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text): doc_id, held_out, score (higher: better text) and predicted.

    Learns from ``labels`` (doc_id, quality), but never from the held-out fifth of the ids.  A null text counts as
    empty and gets the score of a text without words; a null id is held out.  Other columns are ignored.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == 0, F.lit(True))
    texts = labelled_texts(docs, labels.filter(~held_out), "quality", MOST_LABELLED)
    weights = fitted(texts, quality_features, lambda rows, marks: weights_by_ftrl(rows, marks, BUCKETS))
    return scored(docs, quality_features, weights, held_out, cutoff)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
