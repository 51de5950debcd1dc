"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, ANSI casts, adaptive execution
# with skew splitting, and Arrow for the few Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ratefold",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Taken from ``ratefold.warehouse.dir`` when set, otherwise from
    ``spark.checkpoint.dir``; a job never falls back to a machine-local path.
    """
    explicit = spark.conf.get("ratefold.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            "set spark.checkpoint.dir (or ratefold.warehouse.dir) to a shared folder")
    return checkpoint.rstrip("/") + "/ratefold"
