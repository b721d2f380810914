"""Fixed schemas of the raw tables and of the landed JSON bodies.

Nothing is ever inferred: tables are read with these schemas and JSON bodies
are parsed with ``from_json`` against the body schemas below.  Value arrays
of the forecast bodies are kept as raw JSON text per key (``map<string,
string>``), which lets the readers tell a missing key from a JSON ``null``
and parse each array only once.
"""

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, NTZ, DT, B = T.TimestampType(), T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES = {
    "locations": _struct(("location_id", L), ("name", S), ("country", S), ("latitude", D),
                         ("longitude", D), ("timezone", S), ("elevation_m", D)),
    "observations": _struct(("obs_id", L), ("location_id", L), ("local_ts", NTZ), ("hour", I),
                            ("weather_code", I), ("temperature", D), ("wind_speed", D),
                            ("received_at", TS)),
    "hourly_payloads": _struct(("payload_id", L), ("location_id", L), ("issue_date", DT),
                               ("fetched_at", TS), ("body", S)),
    "daily_payloads": _struct(("payload_id", L), ("location_id", L), ("issue_date", DT),
                              ("fetched_at", TS), ("body", S)),
    "requests": _struct(("request_id", L), ("session_id", L), ("location_id", L), ("local_ts", NTZ),
                        ("received_at", TS), ("action", S), ("market", S), ("client", S)),
    "track_catalog": _struct(("track_id", L), ("uri", S), ("title", S), ("artists", T.ArrayType(S)),
                             ("images", T.ArrayType(S)), ("genres", T.ArrayType(S)),
                             ("markets", T.ArrayType(S)), ("popularity", I), ("valence", D),
                             ("energy", D), ("tempo", D), ("acousticness", D), ("duration_ms", I),
                             ("updated_at", TS), ("removed", B)),
    "search_responses": _struct(("response_id", L), ("query", S), ("market", S), ("fetched_at", TS),
                                ("body", S)),
    "track_responses": _struct(("response_id", L), ("fetched_at", TS), ("body", S)),
    "user_responses": _struct(("response_id", L), ("session_id", L), ("fetched_at", TS), ("body", S)),
}

# Forecast bodies: the section object ("hourly" / "daily") as key -> raw JSON text.
HOURLY_BODY = "struct<hourly: map<string, string>>"
DAILY_BODY = "struct<daily: map<string, string>>"

# Search responses: ordered items; a JSON null item stays a null element.
SEARCH_BODY = "struct<tracks: struct<items: array<struct<uri: string>>>>"

# Track-detail responses: a null entry stays a null element.
TRACKS_BODY = ("struct<tracks: array<struct<uri: string, name: string, "
               "artists: array<struct<name: string>>, "
               "album: struct<images: array<struct<url: string>>>>>>")

# Profile lookups: top-level key -> raw text, so a missing display_name key
# differs from an explicit JSON null.
USER_BODY = "map<string, string>"
