"""Structured Streaming jobs: land, profile and serve records as they arrive.

Every job reads its input table as a file stream with the table's fixed
schema, keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into Parquet tables with idempotent steps:

* keyed appends skip keys already present in the touched partitions, so a
  replayed micro-batch (after a failure or restart) adds nothing;
* per-key "latest" tables are merged by their ordering columns, so older
  records never overwrite newer ones; a batch writes new versions of the
  buckets that hold its keys and leaves the others alone.

Ranking windows do not run on streaming DataFrames, so the playlist service
runs the batch operators inside ``foreachBatch``; requests are independent,
which makes results independent of how the stream is cut into batches.
Static inputs of a serving stream (forecast hours, pools, owners) are built at
each start, written to the work folder and reused by every batch.

Each job returns its output table read back as a batch DataFrame after the
available input has been processed (``trigger(availableNow=True)``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune import rules as R
from skytune.operators import mood as M
from skytune.operators import playlists as P
from skytune.operators import state as ST
from skytune.operators import visits as V
from skytune.operators import weather as W
from skytune.session import materialize, source_tag, work_dir
from skytune.sources import buckets
from skytune.sources import catalog as CAT
from skytune.sources import forecasts as FC
from skytune.sources import requests as RQ
from skytune.sources import responses as RS
from skytune.sources import sinks
from skytune.schemas import TABLES
from skytune.sources.tables import read_table, stream_table, table_file


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a stream's checkpoint and output tables inside the shared work folder.

    One folder per input location: restarting on the same input resumes from
    its checkpoint, another input never mixes into its tables.
    """
    return f"{work_dir(spark)}/streams/{name}/{source_tag(source)}"


def run_stream(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append", persist: bool = True) -> None:
    """Process everything available now through ``handler(batch, batch_id)`` and stop.

    The batch is persisted while the handler runs, since the handler reads it
    more than once.  Without ``persist`` its files are read again instead, which
    is better for wide rows.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        if not persist:
            handler(batch, batch_id)
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(each).outputMode(output_mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _source(spark, base_dir, name, source, files_per_batch):
    return stream_table(spark, source or table_file(base_dir, name), name, files_per_batch)


# --- landing ----------------------------------------------------------------

def stream_dedupe_requests(spark: SparkSession, base_dir: str, source: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Land the request feed continuously, one row per request_id, partitioned by local_date."""
    out = stream_dir(spark, "dedupe_requests", source or base_dir)
    table = f"{out}/requests"

    def handle(batch, _):
        sinks.append_new(spark, RQ.clean_requests(batch), table, "request_id", "local_date")

    run_stream(_source(spark, base_dir, "requests", source, files_per_batch), handle, f"{out}/checkpoint")
    return sinks.read_written(spark, table).select(*RQ.REQUEST_COLUMNS)


def stream_mood_profiles(spark: SparkSession, base_dir: str, source: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Profile station readings as they arrive; copies of a reading give no second row."""
    out = stream_dir(spark, "mood_profiles", source or base_dir)
    table = f"{out}/profiles"
    cols = ["obs_id", "location_id", "local_ts", "mood", "valence", "energy", "tempo", "acousticness",
            "genres", "track_limit", "is_offline"]

    def handle(batch, _):
        prof = M.mood_profile(W.with_offline_default(W.distinct_observations(batch)))
        prof = prof.select(*cols, F.to_date("local_ts").alias("local_date"))
        sinks.append_new(spark, prof, table, "obs_id", "local_date")

    run_stream(_source(spark, base_dir, "observations", source, files_per_batch), handle, f"{out}/checkpoint")
    return sinks.read_written(spark, table).select(*cols)


def stream_ingest_hourly_payloads(spark: SparkSession, base_dir: str, source: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Parse hourly payloads as they land into slot rows; quarantine failed and corrupt ones."""
    out = stream_dir(spark, "ingest_hourly_payloads", source or base_dir)
    slots, quarantine = f"{out}/slots", f"{out}/quarantine"

    def handle(batch, _):
        parsed = FC.parse_hourly(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = parsed.filter(F.col("status") != "ok").select(
                "payload_id", "location_id", "issue_date", "fetched_at", "status", "body")
            sinks.append_new(spark, bad, quarantine, "payload_id", "issue_date")
            rows = FC.hourly_slots(parsed).select(*FC.HOURLY_COLUMNS)
            sinks.append_new(spark, rows, slots, "payload_id", "issue_date", one_row_per_key=False)
        finally:
            parsed.unpersist()

    run_stream(_source(spark, base_dir, "hourly_payloads", source, files_per_batch), handle,
               f"{out}/checkpoint")
    return sinks.read_written(spark, slots).select(*FC.HOURLY_COLUMNS)


# --- keyed latest-state tables ----------------------------------------------

def stream_latest_conditions(spark: SparkSession, base_dir: str, source: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Latest reading and mood per place: greatest (local_ts, received_at, obs_id) wins."""
    out = stream_dir(spark, "latest_conditions", source or base_dir)
    table = f"{out}/current"
    schema = "obs_id long, local_ts timestamp_ntz, received_at timestamp, temperature double, wind_speed double, " \
             "mood string, is_offline boolean, location_id long"

    def handle(batch, _):
        raw = batch.withColumn("t_raw", F.col("temperature")).withColumn("w_raw", F.col("wind_speed"))
        prof = M.mood_profile(W.with_offline_default(raw))
        rows = prof.select("location_id", "obs_id", "local_ts", "received_at",
                           F.col("t_raw").alias("temperature"), F.col("w_raw").alias("wind_speed"),
                           "mood", "is_offline")
        buckets.keep_latest(spark, rows, table, "location_id", ["local_ts", "received_at", "obs_id"])

    run_stream(_source(spark, base_dir, "observations", source, files_per_batch), handle, f"{out}/checkpoint")
    return buckets.read_keyed(spark, table, schema).select(
        "location_id", "obs_id", "local_ts", "temperature", "wind_speed", "mood", "is_offline")


def stream_catalog_merge(spark: SparkSession, base_dir: str, source: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Apply the catalog change feed continuously; removals are kept as tombstones."""
    out = stream_dir(spark, "catalog_merge", source or base_dir)
    table = f"{out}/state"

    def handle(batch, _):
        buckets.keep_latest(spark, CAT.merge_state(batch), table, "track_id", ["updated_at"])

    run_stream(_source(spark, base_dir, "track_catalog", source, files_per_batch), handle, f"{out}/checkpoint")
    current = CAT.current_catalog(buckets.read_keyed(spark, table, TABLES["track_catalog"]))
    return current.select("track_id", "uri", "title", "popularity", "markets", "updated_at")


def stream_user_dimension(spark: SparkSession, base_dir: str, source: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the owner dimension current: per session the latest lookup, failed or not."""
    out = stream_dir(spark, "user_dimension", source or base_dir)
    table = f"{out}/dimension"

    def handle(batch, _):
        rows = RS.read_users(batch).select("session_id", "fetched_at", "response_id", "owner_id",
                                           "display_name")
        buckets.keep_latest(spark, rows, table, "session_id", ["fetched_at", "response_id"])

    run_stream(_source(spark, base_dir, "user_responses", source, files_per_batch), handle,
               f"{out}/checkpoint")
    schema = "session_id long, fetched_at timestamp, response_id long, owner_id string, display_name string"
    return buckets.read_keyed(spark, table, schema).select("session_id", "owner_id", "display_name")


# --- activity counts --------------------------------------------------------

def stream_generate_activity(spark: SparkSession, base_dir: str, source: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Generate requests and distinct sessions per place and local hour, late arrivals included.

    The state is the table of distinct generate requests seen so far.  Each
    batch adds its new requests and recounts only the local dates it touched,
    replacing those partitions of the activity table; a replayed batch
    recounts the same dates and gives the same counts.
    """
    out = stream_dir(spark, "generate_activity", source or base_dir)
    seen, activity = f"{out}/seen", f"{out}/activity"

    def handle(batch, _):
        gen = (batch.filter(F.col("action") == "generate")
               .select("request_id", "session_id", "location_id",
                       F.date_trunc("hour", "local_ts").cast("timestamp_ntz").alias("window_start"),
                       F.to_date("local_ts").alias("local_date")))
        sinks.append_new(spark, gen, seen, "request_id", "local_date")
        dates = gen.select("local_date").distinct()
        touched = sinks.read_written(spark, seen).join(dates, "local_date", "left_semi")
        counts = touched.groupBy("local_date", "location_id", "window_start").agg(
            F.count(F.lit(1)).alias("generates"), F.count_distinct("session_id").alias("sessions"))
        sinks.overwrite_partitions(counts, activity, ["local_date"])

    run_stream(_source(spark, base_dir, "requests", source, files_per_batch), handle, f"{out}/checkpoint")
    return sinks.read_written(spark, activity).select("location_id", "window_start", "generates", "sessions")


VISIT_DELAY = "5 days"      # three days of late arrival, and places a day apart


def stream_session_visits(spark: SparkSession, base_dir: str, source: str | None = None,
                          files_per_batch: int | None = None, gap_seconds: int = V.GAP_SECONDS) -> DataFrame:
    """Visits of every session as its clicks arrive; late clicks extend and join visits.

    A streaming aggregation keeps the distinct clicks of each session and day
    until the watermark has passed that day.  A batch rewrites the visits of the
    sessions and days it touched; visits are joined across midnight on reading.
    """
    out = stream_dir(spark, "session_visits", source or base_dir)
    table = f"{out}/day_visits"
    clicks = _source(spark, base_dir, "requests", source, files_per_batch).withColumn(
        "clock", F.col("local_ts").cast("timestamp")).withWatermark("clock", VISIT_DELAY)
    days = clicks.groupBy("session_id", F.window("clock", "1 day")).agg(
        F.collect_set(F.struct("request_id", "local_ts", "action")).alias("clicks"))

    def handle(batch, _):
        visits = V.day_visits(batch.select("session_id", F.inline("clicks")), gap_seconds)
        touched = visits.select("session_id", "local_date").distinct()
        sinks.replace_by_key(spark, visits, touched, table, "session_id", "local_date")

    run_stream(days, handle, f"{out}/checkpoint", output_mode="update")
    return V.join_days(sinks.read_written(spark, table).where(F.col("session_id").isNotNull()), gap_seconds)


# --- serving ----------------------------------------------------------------

AWAITED_COLUMNS = ["request_id", "payload_id", "waited_seconds", "condition", "temperature", "wind_speed", "is_offline"]


def await_forecasts(spark: SparkSession, base_dir: str, requests: str | None = None, payloads: str | None = None,
                    files_per_batch: int | None = None, wait_seconds: int = 3600, input_ended: bool = True) -> DataFrame:
    """Answer generate requests with the forecast on hand, or wait a limited time for one to arrive.

    Forecasts are read first; the latest fetch among them is the clock.  A
    request gets its one answer when the clock has passed the moment that
    decides it: its arrival, the awaited fetch, or the end of the wait.  Until
    then it stands in a small table of open requests, written anew by each
    batch.  With ``input_ended`` the open ones are answered at the end.
    Payloads must land in the order in which they were fetched if the job is
    stopped and goes on later.  A join of two streams would hold back the last
    requests until more input comes, which is why answers are settled here.
    """
    out = stream_dir(spark, "await_forecasts", f"{requests or base_dir}|{payloads or base_dir}")
    readings_t, open_t, answers_t = f"{out}/readings", f"{out}/open", f"{out}/answers"

    def land(batch, _):
        sinks.append_new(spark, W.known_readings(batch), readings_t, "payload_id", "local_date", one_row_per_key=False)

    run_stream(_source(spark, base_dir, "hourly_payloads", payloads, files_per_batch), land, f"{out}/payloads")
    readings = sinks.read_written(spark, readings_t)
    clock = readings.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0

    def settle(asked: DataFrame, everything: bool = False) -> None:
        stored = sinks.read_latest_version(spark, open_t)
        todo = (asked if stored is None else asked.unionByName(stored)).distinct()
        near = readings.join(todo.select(F.to_date("local_ts").alias("local_date")).distinct(), "local_date", "left_semi")
        answers = materialize(spark, W.await_readings(todo, near, wait_seconds), "answers")
        decided_at = F.unix_micros("received_at") + (F.col("waited_seconds") * 1e6).cast("long")
        final = F.lit(everything) | (decided_at < clock)
        sinks.append_new(spark, answers.where(final).select(*AWAITED_COLUMNS, "local_date"), answers_t, "request_id",
                         "local_date")
        sinks.write_next_version(spark, answers.where(~final).select(*todo.columns), open_t)

    columns = ["request_id", "location_id", "local_ts", "received_at"]
    run_stream(_source(spark, base_dir, "requests", requests, files_per_batch),
               lambda batch, _: settle(W.generate_requests(batch).select(*columns)), f"{out}/requests")
    if input_ended:
        settle(sinks.read_latest_version(spark, open_t).limit(0), everything=True)
    return sinks.read_written(spark, answers_t).select(*AWAITED_COLUMNS)


STREAM_RESULT_COLUMNS = ["request_id", "session_id", "action", "status", "mood", "is_offline", "track_count",
                         "preview"]


def _serving_inputs(spark: SparkSession, base_dir: str):
    """Forecast hours, the Neutral pools of every catalog market and owners, built anew at each start."""
    catalog = CAT.merge_track_catalog(read_table(spark, base_dir, "track_catalog"))
    markets = catalog.select(F.explode(F.array_distinct("markets")).alias("market")).distinct()
    pools = markets.withColumn("pool_genres", F.array(*[F.lit(g) for g in R.MOOD_GENRES[R.NEUTRAL]]))
    return (materialize(spark, W.forecast_hours(read_table(spark, base_dir, "hourly_payloads")), "serving_hours"),
            materialize(spark, P.build_pool_table(pools, catalog), "serving_pools"),
            materialize(spark, RS.user_dimension(read_table(spark, base_dir, "user_responses")), "serving_owners"))


def serve_requests(batch: DataFrame, hours: DataFrame, pools: DataFrame, owners: DataFrame) -> DataFrame:
    """Results of a batch of requests: generate results and reset rows, one per request_id, together by local date."""
    gen = W.generate_requests(batch)
    prof = M.resolve_mood_genres(M.mood_profile(W.conditions_from_hours(gen, hours)), out="pool_genres")
    res = P.serve_profiled(prof, pools, owners, arrange=lambda judged: judged.hint("rebalance", "local_date"))
    generated = res.select(*STREAM_RESULT_COLUMNS, "local_ts", "local_date", "description", "condition",
                           "owner_id", "sample")
    resets = (batch.filter(F.col("action") == "reset").distinct()
              .withColumn("local_date", F.to_date("local_ts")).hint("rebalance", "local_date"))
    null = {c: generated.schema[c].dataType for c in generated.columns}
    reset_rows = resets.select(
        *[F.col(c) if c in ("request_id", "session_id", "action", "local_ts", "local_date")
          else F.lit(None).cast(null[c]).alias(c) for c in generated.columns])
    return generated.unionByName(reset_rows)


def stream_playlists(spark: SparkSession, base_dir: str, source: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Serve generate and reset requests from the request stream.

    Per batch: requests already in the results table are skipped; playlists
    and items of new created results are appended first and the results last,
    so a batch replayed after a failure completes the missing writes without
    doubling any.
    """
    out = stream_dir(spark, "playlists", source or base_dir)
    results_t, headers_t, items_t = f"{out}/results", f"{out}/playlists", f"{out}/playlist_items"
    hours, pools, owners = _serving_inputs(spark, base_dir)

    def handle(batch, _):
        todo = batch.filter(F.col("action").isin("generate", "reset")).dropDuplicates(["request_id"])
        todo = todo.withColumn("local_date", F.to_date("local_ts"))
        if sinks.exists(spark, results_t):
            dates = todo.select("local_date").distinct()
            done = sinks.read_written(spark, results_t).select("request_id", "local_date").join(
                dates, "local_date", "left_semi")
            todo = todo.join(done.select("request_id"), "request_id", "left_anti")
        # Stored, as samples are too wide to be kept in memory or moved again; a request has one row there.
        res = materialize(spark, serve_requests(todo.drop("local_date"), hours, pools, owners), "served")
        for rows, table, key in ((P.playlist_header(res, extra=["local_date"]), headers_t, "playlist_id"),
                                 (P.playlist_items(res), items_t, "playlist_id"),
                                 (res.drop("sample"), results_t, "request_id")):
            sinks.append_new(spark, rows, table, key, "local_date", one_row_per_key=False, gathered=True)

    run_stream(_source(spark, base_dir, "requests", source, files_per_batch), handle, f"{out}/checkpoint")
    return sinks.read_written(spark, results_t).select(*STREAM_RESULT_COLUMNS)


def stream_session_state(spark: SparkSession, base_dir: str, source: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per-session latest weather, mood and preview over the stream of playlist results.

    The results table written by ``stream_playlists`` is itself read as a
    stream.  Of each session the newest result in (local_ts, request_id) order
    stays; a batch rewrites only the buckets of the sessions it has.
    """
    stream_playlists(spark, base_dir, source, files_per_batch)
    out = stream_dir(spark, "session_state", source or base_dir)
    results_path = f"{stream_dir(spark, 'playlists', source or base_dir)}/results"
    schema = sinks.read_written(spark, results_path).schema
    results = spark.readStream.schema(schema).parquet(results_path)
    created = F.col("status") == R.STATUS_CREATED
    events = results.select("session_id", F.col("request_id").alias("last_request_id"), "local_ts",
                            F.col("description").alias("weather_description"), F.when(created, F.col("mood")).alias("mood"),
                            F.when(created, F.col("preview")).alias("preview"))
    table = f"{out}/state"
    run_stream(events, lambda batch, _: buckets.keep_latest(spark, batch, table, "session_id",
                                                            ["local_ts", "last_request_id"]), f"{out}/checkpoint",
               persist=False)
    return buckets.read_keyed(spark, table, events.schema).select(*ST.STATE_COLUMNS)
