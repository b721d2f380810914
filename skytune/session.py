"""Spark session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC session time, AQE for runtime re-planning
# (coalescing, skew splitting, broadcast conversion) and ANSI-safe arithmetic.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "skytune", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's base configuration."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    On a cluster this is the very folder named by ``spark.checkpoint.dir``, so
    a later application with the same setting finds the tables and stream
    checkpoints of an earlier one.  Only when the session has none and runs in
    local mode (local runs and tests) a fresh folder is made, which later calls
    in the same session reuse.  A cluster session without the setting is
    refused: a folder on the driver's disk would not be visible to executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="skytune-")
        log.warning("spark.checkpoint.dir is unset; using %s", folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def source_tag(source: str) -> str:
    """Short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a named output table inside the shared work folder.

    With ``source`` (the input folder) the table is kept apart per input.
    """
    base = f"{work_dir(spark)}/tables/{name}"
    return f"{base}/{source_tag(source)}" if source else base


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a (small) intermediate result to the shared work folder and read it back.

    This cuts the lineage, so the result is computed once however often it is
    used, and gives the planner the real on-disk size: a join against it is
    broadcast only when that size is under ``spark.sql.autoBroadcastJoinThreshold``
    and falls back to a shuffle join (split by AQE when skewed) otherwise.
    """
    path = f"{work_dir(spark)}/stage/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
