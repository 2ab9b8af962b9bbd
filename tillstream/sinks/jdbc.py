"""Relational sink for the summary tables.

Each micro-batch (or backfill) is appended to a staging table and merged into
the target in one transaction, so a replayed batch replaces rows instead of
adding them.  The ``id`` serial column is left to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# MERGE statement per summary table: window bounds and labels are the key.
MERGE_SQL = {
    "category_payment_summary": (
        "MERGE INTO category_payment_summary t USING {staging} s "
        "ON t.window_start = s.window_start AND t.window_end = s.window_end "
        "AND t.product_category = s.product_category AND t.payment_method = s.payment_method "
        "WHEN MATCHED THEN UPDATE SET total_revenue = s.total_revenue, \"timestamp\" = s.\"timestamp\" "
        "WHEN NOT MATCHED THEN INSERT (product_category, payment_method, total_revenue, window_start, "
        "window_end, \"timestamp\") VALUES (s.product_category, s.payment_method, s.total_revenue, "
        "s.window_start, s.window_end, s.\"timestamp\")"),
    "brand_summary": (
        "MERGE INTO brand_summary t USING {staging} s "
        "ON t.window_start = s.window_start AND t.window_end = s.window_end "
        "AND t.product_brand = s.product_brand "
        "WHEN MATCHED THEN UPDATE SET total_revenue = s.total_revenue, \"timestamp\" = s.\"timestamp\" "
        "WHEN NOT MATCHED THEN INSERT (product_brand, total_revenue, window_start, window_end, \"timestamp\") "
        "VALUES (s.product_brand, s.total_revenue, s.window_start, s.window_end, s.\"timestamp\")"),
    "category_hour_summary": (
        "MERGE INTO category_hour_summary t USING {staging} s "
        "ON t.window_start = s.window_start AND t.window_end = s.window_end "
        "AND t.product_category = s.product_category "
        "WHEN MATCHED THEN UPDATE SET hour_bucket = s.hour_bucket, total_revenue = s.total_revenue, "
        "\"timestamp\" = s.\"timestamp\" "
        "WHEN NOT MATCHED THEN INSERT (product_category, hour_bucket, total_revenue, window_start, "
        "window_end, \"timestamp\") VALUES (s.product_category, s.hour_bucket, s.total_revenue, "
        "s.window_start, s.window_end, s.\"timestamp\")"),
}

TEXT_COLUMN_TYPES = {
    "category_payment_summary": "product_category VARCHAR(100), payment_method VARCHAR(100)",
    "brand_summary": "product_brand VARCHAR(100)",
    "category_hour_summary": "product_category VARCHAR(100), hour_bucket VARCHAR(50)",
}


def merge_into_table(rows: DataFrame, table_name: str, url: str, properties: dict[str, str],
                     batch_id: int = 0) -> None:
    """Stages ``rows`` and merges them into ``table_name`` in one transaction.

    Connection settings come from the caller (``url`` and ``properties`` with
    user, password and driver); nothing is read from the environment.
    """
    staging = f"{table_name}_staging_{int(batch_id)}"
    (rows.write.mode("overwrite")
     .option("createTableColumnTypes", TEXT_COLUMN_TYPES[table_name])
     .jdbc(url, staging, properties=properties))
    spark = rows.sparkSession
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(MERGE_SQL[table_name].format(staging=staging))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
