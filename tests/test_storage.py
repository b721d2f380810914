"""Written tables: no rows, reruns, other requests' playlists, and a second Spark application."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytune.plans import catalog_jobs
from skytune.plans import playlist_jobs as pj
from skytune.schemas import TABLES
from skytune.sources import buckets, sinks
from skytune.sources.tables import read_table
from skytune.streaming import jobs as sj

ROOT = str(Path(__file__).resolve().parents[1])


def some_requests(spark, base_dir, where):
    return read_table(spark, base_dir, "requests").where(where)


@pytest.mark.parametrize(("job", "table", "first"), [
    (sj.stream_playlists, "requests", "action = 'reset'"),
    (sj.stream_generate_activity, "requests", "action = 'reset'"),
    (sj.stream_ingest_hourly_payloads, "hourly_payloads", "body IS NOT NULL AND length(body) > 1000"),
    (sj.stream_ingest_hourly_payloads, "hourly_payloads", "body IS NULL"),
])
def test_streams_start_with_a_batch_that_leaves_tables_empty(spark, sf001, tmp_path, job, table, first):
    folder = tmp_path / "feed"
    folder.mkdir()
    rows = read_table(spark, sf001, table)
    for name, part in (("a", rows.where(first)), ("b", rows.where(f"NOT coalesce({first}, false)"))):
        pq.write_table(part.toArrow(), folder / f"{name}.parquet")
        done = job(spark, sf001, source=str(folder), files_per_batch=1)
    assert done.count() > 0


def test_playlists_of_other_requests_stay_and_failed_ones_go(spark, sf01, tmp_path):
    def written(where):
        rows = pj.write_playlists(spark, base, requests=some_requests(spark, sf01, where))
        return {r.playlist_id for r in rows.select("playlist_id").distinct().collect()}

    base = str(tmp_path)
    for file in Path(sf01).iterdir():
        (tmp_path / file.name).symlink_to(file)
    even, odd = written("request_id % 2 = 0"), written("request_id % 2 = 1")
    assert even and even < odd
    assert written("true") == odd
    no_market = some_requests(spark, sf01, "true").withColumn("market", F.lit("??"))  # nothing is playable there
    assert pj.write_playlists(spark, base, requests=no_market).count() == 0
    assert pj.written_table(spark, base, "playlists_mood_table", "playlists").count() == 0


def test_empty_table_keeps_its_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.append_new(spark, spark.createDataFrame([], "id long, day string"), path, "id", "day")
    assert sinks.read_written(spark, path).columns == ["id", "day"]


def test_a_new_application_goes_on_where_the_last_one_stopped(sf001, tmp_path):
    script = """
import sys
sys.path.insert(0, sys.argv[1])
from skytune.session import build_session
from skytune.streaming import jobs
spark = build_session("local[2]", 4, extra={"spark.checkpoint.dir": sys.argv[2]})
rows = jobs.stream_dedupe_requests(spark, sys.argv[3], source=sys.argv[4])
print("ROWS", rows.count(), rows.select("request_id").distinct().count())
"""
    feed = tmp_path / "feed"
    feed.mkdir()
    table = pq.read_table(f"{sf001}/requests.parquet")
    counts = []
    for i, part in enumerate((table.slice(0, 700), table.slice(700))):
        for old in range(i):  # what was read already is gone; only the table written before still has it
            (feed / f"{old}.parquet").unlink()
        pq.write_table(part, feed / f"{i}.parquet")
        run = subprocess.run([sys.executable, "-c", script, ROOT, str(tmp_path / "shared"), sf001, str(feed)],
                             capture_output=True, text=True, check=True)
        counts.append([int(x) for x in run.stdout.split("ROWS")[1].split()])
    distinct = len(set(table["request_id"].to_pylist()))
    assert counts[0][0] < distinct and counts[1] == [distinct, distinct]


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    path, schema = str(tmp_path / "keyed"), "k long, t int, v string"

    def merge(*rows):
        buckets.keep_latest(spark, spark.createDataFrame(rows, schema), path, "k", ["t"])
        return {r.k: r.v for r in buckets.read_keyed(spark, path, schema).collect()}

    assert merge(*[(k, 1, "old") for k in range(300)]) == dict.fromkeys(range(300), "old")
    assert merge((7, 2, "new"), (7, 0, "late")) == dict.fromkeys(range(300), "old") | {7: "new"}
    assert len(list((tmp_path / "keyed/v000002").glob("bucket=*"))) == 1
    assert merge((7, 1, "late again"), (900, 1, "more"))[7] == "new"


def test_empty_request_table_gives_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], TABLES["requests"]).write.parquet(str(tmp_path / "requests.parquet"))
    assert catalog_jobs.ingest_requests(spark, str(tmp_path)).count() == 0


def test_gathered_rows_are_written_where_they_are(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(0, 600, 1, 3).selectExpr("id AS k", "id DIV 200 AS day", "'old' AS v")
    sinks.replace_by_key(spark, rows, rows, path, "k", "day", gathered=True)
    for day in (0, 1, 2):      # one file with the rows, and perhaps one with the row without a key
        assert len(list((tmp_path / f"t/day={day}").glob("*.parquet"))) <= 2
    some = rows.where("k < 300 AND k % 2 = 0")
    sinks.replace_by_key(spark, some.where("k > 9").withColumn("v", F.lit("new")), some, path, "k", "day", gathered=True)
    got = {r.k: r.v for r in sinks.read_written(spark, path).where("k IS NOT NULL").collect()}
    assert got == {k: "new" if k < 300 and k % 2 == 0 else "old" for k in range(600) if k > 9 or k % 2}
    more = spark.range(598, 603).selectExpr("id AS k", "id DIV 200 AS day", "'more' AS v")
    sinks.append_new(spark, more, path, "k", "day", gathered=True)
    got = sorted((r.k, r.v) for r in sinks.read_written(spark, path).where("k > 596").collect())
    assert got == [(597, "old"), (598, "old"), (599, "old"), (600, "more"), (601, "more"), (602, "more")]
