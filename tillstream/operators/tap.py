"""Observing results as they flow to a sink, without changing them.

``tap`` attaches named metrics (row count and revenue) to a DataFrame with
``observe``; they are computed by the same job that writes the rows, so
printing what was written costs no extra pass.  Streaming queries report the
metrics in each progress event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, revenue_col: str = "total_revenue") -> tuple[DataFrame, Observation]:
    """Returns the unchanged rows and an ``Observation`` holding, once the rows
    are written, ``rows`` and ``revenue`` for ``name``."""
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if revenue_col in df.columns:
        metrics.append(F.sum(revenue_col).alias("revenue"))
    return df.observe(observation, *metrics), observation


def tap_stream(df: DataFrame, name: str, revenue_col: str = "total_revenue") -> DataFrame:
    """Streaming form: the metrics appear under ``observedMetrics[name]`` of
    every query progress report."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    if revenue_col in df.columns:
        metrics.append(F.sum(revenue_col).alias("revenue"))
    return df.observe(name, *metrics)
