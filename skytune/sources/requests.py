"""Request feed: landing redelivered and late clicks as one clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

REQUEST_COLUMNS = ["request_id", "session_id", "location_id", "local_ts", "received_at", "action",
                   "market", "client", "local_date"]


def clean_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (copies are whole-row copies), plus ``local_date``."""
    return (requests.distinct()
                    .withColumn("local_date", F.to_date("local_ts"))
                    .select(*REQUEST_COLUMNS))
