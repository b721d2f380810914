"""Table writers: partition overwrite, idempotent append and versioned tables.

All paths are folders of Parquet files on the cluster's shared file system;
listing goes through Hadoop's FileSystem so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune.session import materialize

OPEN_FILES = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS"))


def _keep_schema(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Store the columns of a partitioned table beside it: without rows it has no file that would tell them."""
    if not exists(spark, f"{path}-schema"):
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}-schema")


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of the writers below back, also if no row was written yet."""
    schema = spark.read.parquet(f"{path}-schema").schema
    return spark.read.schema(schema).parquet(path) if _written(spark, path) else spark.createDataFrame([], schema)


def _written(spark: SparkSession, path: str) -> bool:
    """True once a partitioned table has a folder; replacing partitions leaves no mark of success there."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


@contextmanager
def _unsorted_writes(spark: SparkSession):
    """Let a task keep a file open for each partition it meets instead of sorting its rows by partition.

    Rows that are much wider or more than what they are made from, like the
    items of playlists, would spill in that sort.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], gathered: bool = False) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    Rows are brought together by partition first, so each gets few files;
    ``gathered`` rows are so already and are written where they are.
    """
    _keep_schema(df.sparkSession, df, path)
    rows = df if gathered else df.hint("rebalance", *partition_cols)
    with _unsorted_writes(df.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))


def append_new(spark: SparkSession, df: DataFrame, path: str, key: str, partition_col: str,
               one_row_per_key: bool = True, gathered: bool = False) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table.

    Only the table partitions that ``df`` touches are read for the check, so a
    replayed batch adds nothing and old partitions are never scanned.  With
    ``one_row_per_key=False`` a key may own several rows (all kept or all
    skipped together).  ``gathered`` rows are stored together by partition
    already: only the few keys that the table has are looked up, and the rows
    are written where they are.
    """
    fresh = df.dropDuplicates([key]) if one_row_per_key else df
    if _written(spark, path):
        parts = fresh.select(partition_col).distinct()
        seen = (read_written(spark, path).select(key, partition_col)
                .join(parts, partition_col, "left_semi").select(key))
        if gathered:
            seen = materialize(spark, seen.join(fresh.select(key), key, "left_semi").distinct(), "seen")
        fresh = fresh.join(seen, key, "left_anti")
    _keep_schema(spark, df, path)
    fresh = fresh if gathered else fresh.hint("rebalance", partition_col)
    with _unsorted_writes(fresh.sparkSession):
        fresh.write.mode("append").partitionBy(partition_col).parquet(path)


def replace_by_key(spark: SparkSession, rows: DataFrame, keys: DataFrame, path: str, key: str,
                   partition_col: str, gathered: bool = False) -> None:
    """Replace what the table has for ``keys`` (key, partition) by ``rows``; rows of other keys stay.

    Only the partitions of ``keys`` are read and written.  Each gets one row
    without a key as well, so that a partition which loses its last row is
    written, too; readers skip that row.  ``gathered`` rows lie together by
    partition already and are written where they are.
    """
    parts = keys.select(partition_col).distinct()
    merged = rows.unionByName(parts, allowMissingColumns=True)
    if _written(spark, path):
        # Found on the keys alone and stored, so that rows are moved only if very many of other keys stay.
        old, both = read_written(spark, path).where(F.col(key).isNotNull()), [key, partition_col]
        others = old.select(*both).join(parts, partition_col, "left_semi").distinct().join(
            keys.select(*both), both, "left_anti")
        merged = merged.unionByName(old.join(materialize(spark, others, "others"), both, "left_semi"))
    overwrite_partitions(merged, path, [partition_col], gathered)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of a versioned table's complete versions, in order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    written = versions(spark, path)
    if not written:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v{written[-1]:06d}")


def write_next_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and return it read back.

    Writing a new version folder (instead of overwriting in place) lets the
    new state be computed from the previous one, and a failed write never
    damages the committed version.
    """
    written = versions(spark, path)
    target = f"{path.rstrip('/')}/v{(written[-1] + 1) if written else 1:06d}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
