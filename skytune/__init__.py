"""skytune: weather-driven playlist analytics on Apache Spark.

The package turns landed weather-service responses, station readings, a
music-catalog change feed and a stream of user clicks into mood profiles,
candidate pools, seeded playlists, previews and reports.  Every step is a
function from DataFrames to a DataFrame, so whole tables are processed by
Spark in one lazy plan.

Sub-packages:

* ``sources``   - fixed-schema readers for the raw tables and landed JSON
                  responses, ingestion/validation jobs and writers.
* ``functions`` - column expressions (condition codes, text labels,
                  preview codec) reused by the operators.
* ``operators`` - weather, mood, candidate, playlist and state operators.
* ``plans``     - named end-to-end jobs of ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and serve jobs.
"""

__all__ = ["session"]
