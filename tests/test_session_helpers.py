"""Session helpers: shared work folders, bounded local copies, S3 settings, batch dates."""

from __future__ import annotations

import datetime as dt

from clickscrub.session import bounded_local_copy, ensure_checkpoint_dir, s3a_settings, work_dir
from clickscrub.sources.csv_files import default_batch_date


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_bounded_local_copy_respects_the_row_limit(spark):
    small = spark.range(5)
    copy = bounded_local_copy(small, 5)
    assert copy is not None and sorted(r[0] for r in copy.collect()) == [0, 1, 2, 3, 4]
    assert bounded_local_copy(spark.range(6), 5) is None


def test_s3a_settings_name_the_filesystem_and_options():
    conf = s3a_settings("s3.example.test", path_style_access=True)
    assert conf["spark.hadoop.fs.s3a.impl"] == "org.apache.hadoop.fs.s3a.S3AFileSystem"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "s3.example.test"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.multiobjectdelete.enable"] == "false"


def test_default_batch_date_is_the_day_before_the_run():
    assert default_batch_date(dt.date(2025, 3, 1)) == dt.date(2025, 2, 28)
