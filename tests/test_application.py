"""The chained streams and the revenue alerts, against plain versions of what they promise."""

import json
import os
import statistics
import threading
import time
from collections import defaultdict

import pytest

from conftest import tmp_folder
from rows import purchase, requests_df, topic_df
from tillstream.sources import streams
from tillstream.streaming import jobs


def log_part(spark, folder, number, rows):
    """Adds requests (number, second, body) to a log as one file."""
    made = tmp_folder()
    requests_df(spark, [(i, s, "POST", "/transaction", "application/json", body if isinstance(body, str) else json.dumps(body)) for i, s, body in rows]).coalesce(1).write.mode("overwrite").parquet(made)
    name = next(n for n in os.listdir(made) if n.endswith(".parquet"))
    os.rename(os.path.join(made, name), os.path.join(folder, f"{number}.parquet"))


# Made-up requests, some of them refused.
REQUESTS = [(i, i * 0.7, purchase(f"t{i}", brand="AB"[i % 2], amount=float(i)) if i % 7 else "{}") for i in range(60)]


@pytest.mark.parametrize("files_at_once", [1, None])
def test_revenue_alerts_equal_brute_force(spark, files_at_once):
    # Made-up revenue: quiet minutes with gaps, and a few peaks.
    revenue = {(c, m): (5 + (m * 7 + len(c)) % 11) * (9 if m in (35, 36, 70, 71, 100) else 1) for c in ("Books", "Toys") for m in range(110) if c == "Toys" or m % 3}
    tables_dir = tmp_folder()
    rows = sorted((m * 60 + 1, c, float(v)) for (c, m), v in revenue.items())
    records = [(0, i, s, purchase(category=c, amount=v)) for i, (s, c, v) in enumerate(rows)]
    for part in range(3):
        path = os.path.join(tables_dir, "topic_records.parquet", f"part={part}")
        topic_df(spark, records[part * 70:part * 70 + 70] if part < 2 else records[140:]).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + part, 1_000_000 + part))
    want, history = {}, defaultdict(dict)
    for (c, m), v in revenue.items():
        history[c][m] = v
    for c, minutes in history.items():
        for m, v in minutes.items():
            before = [minutes.get(k, 0) for k in range(m - 60, m)]
            if sum(k in minutes for k in range(m - 60, m)) >= 30 and m < 109 and v > statistics.fmean(before) + 3 * statistics.pstdev(before):
                want[c, m] = (statistics.fmean(before), statistics.pstdev(before))
    found = jobs.stream_revenue_alerts(spark, tables_dir, max_files_per_trigger=files_at_once).collect()
    got = {(r["product_category"], r["window_start"].hour * 60 + r["window_start"].minute): (r["baseline_mean"], r["baseline_stddev"]) for r in found}
    assert len(found) == len(got) == len(want) > 3
    assert all(got[k] == pytest.approx(want[k]) for k in want)
