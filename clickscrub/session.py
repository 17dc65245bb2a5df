"""Spark session settings and the shared work folder used for lineage cuts and staging."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Settings every job relies on: UTC timestamps, adaptive execution (runtime join
# strategy, partition coalescing and skew splitting) and Arrow for pandas hand-off.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "clickscrub",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach
    (HDFS, S3, ...).  Only a local-mode session without the setting gets a
    fresh private folder, so tests and laptop runs work out of the box.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="clickscrub-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def checkpoint_in_few_files(df: DataFrame) -> DataFrame:
    """Checkpoint one of many small tables between steps: an eighth of the shuffle partitions, or enough for all cores.

    Without its native library, Hadoop starts a process for each local file it makes.  For that moment the
    executor's memory counts twice, so thousands of tiny files can exceed the limit of its container.
    """
    spark = df.sparkSession
    files = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    return df.coalesce(files).checkpoint()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/clickscrub/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`work_dir` named, once its rows are no longer needed."""
    if "/clickscrub/" not in path:
        raise ValueError(f"not a work folder: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def bounded_local_copy(df, max_rows: int):
    """Collect a small summary table and return it as a local (broadcastable) frame.

    Returns ``None`` when the table has more than ``max_rows`` rows, so the
    caller can fall back to a shuffled join instead of broadcasting.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def broadcast_if_small(df, max_rows: int):
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df`` as it is."""
    local = bounded_local_copy(df, max_rows)
    return df if local is None else broadcast(local)


def s3a_settings(
    endpoint: str = "s3.amazonaws.com",
    *,
    credentials_provider: str = "com.amazonaws.auth.InstanceProfileCredentialsProvider",
    path_style_access: bool = False,
    ssl: bool = True,
    bulk_delete: bool = False,
) -> dict[str, str]:
    """Session settings for reading and writing ``s3a://`` paths with instance credentials.

    Pass the result as ``conf`` to :func:`build_session`; every path argument
    of the library then accepts ``s3a://bucket/...`` (the ``hadoop-aws`` jar
    must be on the classpath).
    """
    return {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider": credentials_provider,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style_access).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.multiobjectdelete.enable": str(bulk_delete).lower(),
    }
