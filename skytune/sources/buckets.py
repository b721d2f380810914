"""Tables with one row per key that a stream keeps up to date.

Keys are spread over buckets.  A write makes a new version that holds only the
buckets it touched, and readers take each bucket from its newest version.  A
write that fails leaves no complete version, so the table stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune.sources import sinks

BUCKETS = 64
FULL_EVERY = 50             # a version with all buckets now and then keeps the search for the newest ones short


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """Number of the last version, and the newest folder of each bucket."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    versions, found = sinks.versions(spark, path), {}
    for version in reversed(versions):
        folder = hadoop_path(f"{path}/v{version:06d}")
        for status in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                found.setdefault(int(name.removeprefix("bucket=")), f"{folder}/{name}")
        if version % FULL_EVERY == 1:
            break
    return (versions[-1] if versions else 0), found


def read_keyed(spark: SparkSession, path: str, schema, only: list[int] | None = None) -> DataFrame:
    """All rows of a keyed table, or those of some buckets."""
    _, found = _newest(spark, path)
    folders = [folder for bucket, folder in sorted(found.items()) if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def keep_latest(spark: SparkSession, updates: DataFrame, path: str, key: str, order: list[str]) -> None:
    """Merge rows into a keyed table; of each key the row with the greatest ``order`` stays.

    Only the buckets of the updated keys are read and written.  Merging the
    same rows again changes nothing.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    last, _ = _newest(spark, path)
    touched = [r[0] for r in updates.select(bucket).distinct().collect()]      # at most one number per bucket
    if not touched:
        return
    full = (last + 1) % FULL_EVERY == 1
    rows = updates.unionByName(read_keyed(spark, path, updates.schema, None if full else touched))
    cols = [c for c in updates.columns if c != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("w")).select(key, "w.*")
    (newest.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{path}/v{last + 1:06d}"))
