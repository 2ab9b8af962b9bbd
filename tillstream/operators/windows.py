"""Windowed revenue: the generic keyed, windowed sum and the summary tables.

``windowed_revenue`` is the one aggregation behind every summary.  It groups by
an epoch-aligned bucket start and any key Columns, sums the exact 6-decimal
amounts and accepts further aggregate Columns as custom measures.  The hash
aggregate runs partially on the map side, so a hot key (one product can hold a
large share of all rows) is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_fields as J
from tillstream.functions import money, timefmt

# Labels of each summary table, in table order.
SUMMARY_LABELS: dict[str, tuple[str, ...]] = {
    "category_payment_summary": ("product_category", "payment_method"),
    "brand_summary": ("product_brand",),
    "category_hour_summary": ("product_category",),
}
SUMMARY_TABLES = tuple(SUMMARY_LABELS)
ALL_LABELS = ("product_category", "payment_method", "product_brand")
WINDOW_SECONDS = 5


def windowed_revenue(
    records: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    *,
    time_col: str | Column = "event_time",
    seconds: int = WINDOW_SECONDS,
    measures: Mapping[str, Column] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sums ``amount6`` per tumbling window and key.

    Returns ``window_start``, ``window_end``, the keys, ``raw_revenue`` (exact
    decimal sum) and the extra measures.  ``extra`` adds caller-defined columns
    computed from a result row; they replace columns of the same name.  Rows
    whose time is null fall in no window and are left out.
    """
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    key_cols = dict(keys) if isinstance(keys, Mapping) else {k: F.col(k) for k in keys}
    framed = records.withColumns({"window_start": timefmt.bucket_start(ts, seconds), **key_cols})
    framed = framed.filter(F.col("window_start").isNotNull())
    aggs = [money.exact_sum(F.col("amount6")).alias("raw_revenue")]
    aggs += [c.alias(name) for name, c in (measures or {}).items()]
    out = framed.groupBy("window_start", *key_cols).agg(*aggs)
    out = out.withColumn("window_end", timefmt.plus_seconds(F.col("window_start"), seconds))
    return out.withColumns(dict(extra)) if extra else out


def label_columns(labels: Sequence[str]) -> dict[str, Column]:
    return {name: J.label_or_unknown(F.col(name)) for name in labels}


def summary_candidates(records: DataFrame, table_name: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Groups of one summary table before its conform rules."""
    return windowed_revenue(records, label_columns(SUMMARY_LABELS[table_name]), seconds=seconds)


def conform_ok(labels: Sequence[str]) -> Column:
    ok = money.fits_summary_revenue(F.col("raw_revenue"))
    for name in labels:
        ok = ok & money.fits_label(F.col(name))
    return ok


def summary_rows(candidates: DataFrame, table_name: str, *, check_labels: bool = True) -> DataFrame:
    """Conformed rows of a summary table in its column order.

    Revenue must fit NUMERIC(15,2) and, when ``check_labels``, each label must
    fit VARCHAR(100); other groups are left out (see ``summary_reject_rows``).
    ``timestamp`` is the window start.
    """
    labels = SUMMARY_LABELS[table_name]
    ok = conform_ok(labels) if check_labels else money.fits_summary_revenue(F.col("raw_revenue"))
    kept = candidates.filter(ok)
    cols = [F.col(name) for name in labels]
    if table_name == "category_hour_summary":
        cols.append(timefmt.hour_text(F.col("window_start")).alias("hour_bucket"))
    cols += [
        money.summary_revenue(F.col("raw_revenue")).alias("total_revenue"),
        F.col("window_start"),
        F.col("window_end"),
        F.col("window_start").alias("timestamp"),
    ]
    return kept.select(*cols)


def summary_reject_rows(candidates: DataFrame, table_name: str) -> DataFrame:
    """Groups left out by the conform rules, with every reason that applies."""
    labels = SUMMARY_LABELS[table_name]
    too_long = F.lit(False)
    for name in labels:
        too_long = too_long | ~money.fits_label(F.col(name))
    reasons = F.filter(
        F.array(
            F.when(~money.fits_summary_revenue(F.col("raw_revenue")), F.lit("revenue_out_of_range")),
            F.when(too_long, F.lit("label_too_long")),
        ),
        lambda r: r.isNotNull(),
    )
    return (candidates.withColumn("reasons", reasons)
            .filter(F.size("reasons") > 0)
            .select(
                F.lit(table_name).alias("table_name"),
                "window_start",
                *[(F.col(n) if n in labels else F.lit(None).cast("string")).alias(n) for n in ALL_LABELS],
                F.col("raw_revenue").cast("decimal(38,6)").alias("raw_revenue"),
                "reasons",
            ))


def as_written(rows: DataFrame, table_name: str) -> DataFrame:
    """Masks every label as 'unknown' after grouping: what a job writes when it
    looks its labels up in the window result instead of the record."""
    return rows.withColumns({name: F.lit(J.UNKNOWN) for name in SUMMARY_LABELS[table_name]})


def fine_grain_candidates(records: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """One aggregate at (window, category, payment, brand); every summary
    table is an exact roll-up of it, so a backfill reads and shuffles once."""
    return windowed_revenue(records, label_columns(ALL_LABELS), seconds=seconds,
                            measures={"record_count": F.count(F.lit(1))})


def roll_up(fine: DataFrame, table_name: str, *measures: Column) -> DataFrame:
    """Rolls fine-grain sums up to one summary table's candidates, with further aggregate Columns if given."""
    labels = SUMMARY_LABELS[table_name]
    return (fine.groupBy("window_start", "window_end", *labels)
            .agg(money.exact_sum(F.col("raw_revenue")).alias("raw_revenue"), *measures))


UNION_COLUMNS = ("table_name", "product_category", "payment_method", "product_brand", "hour_bucket",
                 "total_revenue", "window_start", "window_end", "timestamp")


def to_union_layout(rows: DataFrame, table_name: str, columns: Sequence[str] = UNION_COLUMNS) -> DataFrame:
    """Puts one table's rows in the shared multi-table layout (nulls for absent columns)."""
    present = set(rows.columns)
    select = []
    for name in columns:
        if name == "table_name":
            select.append(F.lit(table_name).alias(name))
        elif name in present:
            select.append(F.col(name))
        else:
            kind = {"id": "bigint", "total_revenue": "decimal(15,2)", "window_start": "timestamp",
                    "window_end": "timestamp", "timestamp": "timestamp"}.get(name, "string")
            select.append(F.lit(None).cast(kind).alias(name))
    return rows.select(*select)
