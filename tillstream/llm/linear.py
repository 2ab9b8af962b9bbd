"""Linear text classifiers: labelled rows, training with follow-the-regularised-leader updates, and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillstream.llm.tables import by_piece
from tillstream.llm.words import pieces

#: Takes a column of texts; returns hashed features, their values, and each row's offset among them.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fold(doc_id: Column, folds: int) -> Column:
    """The part of ``folds`` that a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of their ids.

    Rows without an id or a label are left out.  The bound makes the labels small enough to broadcast.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def weights_by_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, epochs: int = 4,
                    rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.0, l2: float = 1e-4, seed: int = 7) -> np.ndarray:
    """Logistic-regression weights from per-coordinate follow-the-regularised-leader updates, one row at a time.

    ``rows`` holds (feature numbers, values).  The last weight is the intercept.
    """
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(seed)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((smoothing + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            at, x = np.append(at, size), np.append(x, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None))


def fitted(texts: DataFrame, features: Features, train: Callable[[list, np.ndarray], np.ndarray]) -> np.ndarray:
    """Trains in one task on a bounded table of (text, label) and returns the model's array of weights.

    Without labelled rows the weights are what ``train`` makes of none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for piece in pieces(batch, "text"):
                at, x, ends = features(piece.column("text"))
                rows += [(at[a:b].copy(), x[a:b].copy()) for a, b in zip(ends[:-1], ends[1:])]
                labels += piece.column("label").to_pylist()
        yield pa.record_batch([pa.array([train(rows, np.array(labels, float)).astype(np.float32).tobytes()], pa.binary())], ["weights"])

    # A fixed order of the rows makes the model the same on every run.
    found = texts.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(run, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else train([], np.zeros(0))


def scored(docs: DataFrame, features: Features, weights: np.ndarray, held_out: Column, cutoff: float) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row: one sparse dot product per text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(piece: pa.RecordBatch) -> pa.RecordBatch:
        w = shared.value
        at, x, ends = features(piece.column("text"))
        sums = np.concatenate([[0.0], np.cumsum(w[at] * x, dtype=np.float64)])
        score = 1 / (1 + np.exp(-np.clip(sums[ends[1:]] - sums[ends[:-1]] + w[-1], -30, 30)))
        return pa.record_batch([piece.column("doc_id"), piece.column("held_out"), pa.array(score), pa.array((score >= cutoff).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(by_piece(score), "doc_id long, held_out boolean, score double, predicted int")


def counted(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed features of every row, how often each occurs, and the rows' new offsets."""
    keys = np.repeat(np.arange(len(ends) - 1, dtype=np.int64) * size, np.diff(ends)) + (hashes % np.uint64(size)).astype(np.int64)
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    return keys[first] % size, times, np.searchsorted(keys[first], np.arange(len(ends), dtype=np.int64) * size)

