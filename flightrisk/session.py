"""Session settings and the shared working folder.

Jobs that write intermediate tables or stream checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a
machine-local temporary folder, so a lost executor or a restarted driver
finds them again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast choice), UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "flightrisk", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    Fails when neither is set, rather than falling back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                           "(HDFS, S3 or another cluster-wide file system)")
    return path.rstrip("/")
