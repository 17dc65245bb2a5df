"""Written files as a folder listing shows them, and churn scores of past dates."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from clickscrub.plans.job_queries import cleaned_output_files


def test_output_files_equal_a_folder_listing(spark, odd_tables, tmp_path):
    got = {
        (str(r.batch_date), r.event_type): (r.files, r.bytes)
        for r in cleaned_output_files(spark, odd_tables, str(tmp_path)).collect()
    }
    listed: dict[tuple[str, str], tuple[int, int]] = {}
    for file in Path(tmp_path).glob("cleaned_events_batch_*/event_type=*/part-*.parquet"):
        key = (file.parent.parent.name.rsplit("_", 1)[1], file.parent.name.split("=")[1])
        files, size = listed.get(key, (0, 0))
        listed[key] = (files + 1, size + file.stat().st_size)
    assert got == listed and got
