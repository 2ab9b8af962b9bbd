"""Hard negatives of vectors: rows of other labels that score a little less than a row of the same label.

Both searches are threshold joins.  A *window* asks for the best few rows of an anchor's own or of other labels with
scores in a range.  A threshold starts high and is lowered until its windows are full:

- Rows are indexed by dimension without the last ones, where the norms of what is left of both vectors prove that these
  dimensions add less than a small part of the threshold.
- Partial scores are accumulated over the index.  A pair whose partial score and remaining norms can't reach the
  threshold is dropped; the others are completed exactly.

Anchors are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillstream.llm.tables import kept
from tillstream.llm.vectors import matrix, whole_numbers

#: Anchors that are broadcast at a time, at most about.
BLOCK = 20_000
#: Rows whose scores suggest where thresholds start.  Results don't depend on them.
SAMPLE = 1024
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 2048, 512
#: The part of a threshold that dimensions outside the index may add.
OUTSIDE = 0.25
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _best(windows: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which entries are among the best ``most[window]`` of their window; ties go to smaller ids."""
    order = np.lexsort((ids, -scores, windows))
    sorted_windows = windows[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_windows, sorted_windows)
    return order[place < most[sorted_windows]]


def _join(shared):
    """Finds, for every window, the best rows of a partition that reach its threshold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        order = np.argsort(-np.square(anchors["vector"]).sum(0), kind="stable")
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        least = np.full(len(anchors["id"]), np.inf)
        np.minimum.at(least, windows["anchor"], windows["floor"])
        # Anchors with similar thresholds go together, since the lowest one decides what the index leaves out.
        asked = np.flatnonzero(least < np.inf)
        asked = asked[np.argsort(least[asked])]
        by_anchor = np.argsort(windows["anchor"], kind="stable")
        first, last = (np.searchsorted(windows["anchor"][by_anchor], np.arange(len(least)), side) for side in ("left", "right"))
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                y = matrix(batch.column("vector"), len(order))[:, order]
                for at in range(0, len(asked), ANCHORS_AT_ONCE):
                    some = asked[at:at + ANCHORS_AT_ONCE]
                    i, j, scores = _reaching(anchors["vector"][some][:, order], y, least[some])
                    i = some[i]
                    times = last[i] - first[i]
                    pair = np.repeat(np.arange(len(i)), times)
                    window = by_anchor[np.repeat(first[i] - np.cumsum(times) + times, times) + np.arange(len(pair))]
                    i, j, scores = i[pair], j[pair], scores[pair]
                    fits = (scores >= windows["floor"][window]) & (scores <= windows["high"][window]) & (anchors["id"][i] != ids[j])
                    fits &= (anchors["label"][i] == labels[j]) == windows["same"][window]
                    found = [np.concatenate([old, new]) for old, new in zip(found, (window[fits], ids[j[fits]], scores[fits]))]
                    best = _best(*found, windows["most"])
                    found = [column[best] for column in found]
        window, ids, scores = found
        columns = [anchors["id"][windows["anchor"][window]], windows["positive"][window], windows["score"][window], ids, scores.astype(np.int64)]
        yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return run


def _reaching(x: np.ndarray, y: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of rows of ``x`` and ``y`` whose inner product is at least ``least`` of x, with that product."""
    rest_x, rest_y = (np.sqrt(np.cumsum(np.square(m)[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9) for m in (x, y))
    covered = (rest_x * rest_y.max(0, initial=0) <= OUTSIDE * least[:, None]).all(0)
    indexed = x.shape[1] - int(covered.sum())
    partial = x[:, :indexed] @ y[:, :indexed].T
    if indexed == x.shape[1]:
        i, j = np.nonzero(partial >= least[:, None])
        return i, j, partial[i, j]
    i, j = np.nonzero(partial + rest_x[:, indexed, None] * rest_y[:, indexed] >= least[:, None])
    scores = partial[i, j] + np.einsum("ij,ij->i", x[i, indexed:], y[j, indexed:])
    reached = scores >= least[i]
    return i[reached], j[reached], scores[reached]


def _thresholds(anchors: dict, windows: dict, sample: dict, among: int, reach: int) -> np.ndarray:
    """Scores that about ``reach`` times as many rows should reach as each window lacks, judging by the sample."""
    out = np.full(len(windows["anchor"]), -np.inf)
    if not len(sample["id"]):
        return out
    for at in range(0, len(out), ANCHORS_AT_ONCE):
        some = slice(at, at + ANCHORS_AT_ONCE)
        i = windows["anchor"][some]
        scores = anchors["vector"][i] @ sample["vector"].T
        fits = ((anchors["label"][i, None] == sample["label"]) == windows["same"][some, None]) & (scores <= windows["high"][some, None])
        scores = -np.sort(-np.where(fits, scores, -np.inf), axis=1)
        place = np.ceil(windows["most"][some] * reach * len(sample["id"]) / among).astype(int)
        out[some] = np.where(place < scores.shape[1], scores[np.arange(len(i)), np.minimum(place, scores.shape[1] - 1)], -np.inf)
    return out


def _filled(rows: DataFrame, anchors: dict, windows: dict, sample: dict, among: int) -> DataFrame:
    """Ranks the best rows of every window (anchor, same, low, high, most), as many as it asks for if there are.

    All windows start with the same ``most``.
    """
    found, reach, all_of_it = rows.sparkSession.createDataFrame([], _FOUND), 4, int(windows["most"].max(initial=0))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    while len(windows["anchor"]):
        windows["floor"] = np.maximum(windows["low"], _thresholds(anchors, windows, sample, among, reach))
        shared = rows.sparkSession.sparkContext.broadcast((anchors, windows))
        new = kept(rows.mapInArrow(_join(shared), _FOUND).withColumn("rank", rank).filter(F.col("rank") <= all_of_it).drop("rank"), "window-rows")
        found = found.union(new)
        counts = {(a, p): n for a, p, n in new.groupBy("anchor_id", "positive_id").count().collect()}
        keys = zip(anchors["id"][windows["anchor"]].tolist(), windows["positive"].tolist())
        # A window that isn't full yet looks for what it lacks below the threshold.
        windows["most"] = windows["most"] - np.array([counts.get(key, 0) for key in keys], int)
        windows["high"] = np.minimum(windows["high"], windows["floor"] - 1)
        lacking = (windows["most"] > 0) & (windows["floor"] > windows["low"])
        windows, reach = {name: column[lacking] for name, column in windows.items()}, reach * 16
    return found.withColumn("rank", rank).filter(F.col("rank") <= all_of_it)


def _columns(rows: DataFrame, width: int | None = None) -> dict[str, np.ndarray]:
    table = rows.select("vec_id", "label", "vector").toArrow().combine_chunks()
    vectors = pa.concat_arrays(table["vector"].chunks) if len(table) else pa.array([], pa.list_(pa.float64()))
    return {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(), "vector": matrix(vectors, width)}


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Returns hard negatives for every pair of an anchor and one of its positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` selects anchors.  A component x counts as
    floor(``scale`` * x), and a score is an inner product (exact below 2**53).  Positives are the anchor's ``positives``
    best other rows with its label.  Negatives are the ``negatives`` best rows of other labels whose score is from
    ``low`` to ``high`` percent of the positive's.  Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    Ties go to the smaller vec_id.  Rows without an id, a label or a vector, or with a null or non-finite component,
    take no part.  A repeated row counts once, and rows with the anchor's own id never match it.  Pairs without a
    negative in range have no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = kept(whole_numbers(vectors.filter("label is not null"), scale, "cast(label as long) label"), "labelled-vectors")
    among, anchors = rows.count(), rows.filter(is_anchor)
    blocks = -(-anchors.count() // BLOCK)
    found = spark.createDataFrame([], f"{_FOUND}, rank int")
    for block in range(blocks):
        chosen = _columns(anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
        if not len(chosen["id"]):
            continue
        sample = _columns(rows.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(SAMPLE), chosen["vector"].shape[1])
        n = len(chosen["id"])
        every = {"anchor": np.arange(n), "positive": np.full(n, -1), "score": np.zeros(n, int), "same": np.ones(n, bool),
                 "low": np.full(n, -np.inf), "high": np.full(n, np.inf), "most": np.full(n, positives)}
        pairs = _filled(rows, chosen, every, sample, among).select("anchor_id", "vec_id", "score").toArrow()
        place = np.argsort(chosen["id"])
        score = pairs["score"].to_numpy()
        ranges = {"anchor": place[np.searchsorted(chosen["id"][place], pairs["anchor_id"].to_numpy())], "positive": pairs["vec_id"].to_numpy(),
                  "score": score, "same": np.zeros(len(score), bool), "low": np.ceil(low * score / 100), "high": np.floor(high * score / 100),
                  "most": np.full(len(score), negatives)}
        possible = ranges["low"] <= ranges["high"]
        found = found.union(_filled(rows, chosen, {name: column[possible] for name, column in ranges.items()}, sample, among))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
