"""Session settings the library relies on.

Parsing and key arithmetic assume ANSI mode and a UTC session zone: values are
wall-clock timestamps without a zone, and casting through a local zone would
shift times that fall into daylight-saving gaps.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Whole-stage code generation for a 66-column cleansing projection produces
    # one method beyond the JVM's 64 KB limit; operators wider than this run
    # with per-expression generated code instead, narrower plans keep fusing.
    "spark.sql.codegen.maxFields": "64",
    # The JVM only interprets methods beyond 8000 bytes.  Stages with such a
    # method, as the parsers of a few columns make it, also run per expression.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "kindling", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings; the web UI stays off.  Spark decides on shuffle partitions unless told."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster this must be a shared file system path named by
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh temporary folder, which is then registered as its checkpoint
    directory so later calls agree.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    folder = tempfile.mkdtemp(prefix="kindling-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
