"""Readers of the raw input tables, always with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytune.schemas import TABLES


def table_file(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<base_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_file(base_dir, name))


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob: a single file becomes a glob matching only it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None):
    """Read a folder (or single file) of a raw table as a file stream with its fixed schema.

    Files are taken in modification order, the order in which they landed.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_path(spark, path))
