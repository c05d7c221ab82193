"""Declared schemas of the raw inputs and of the star and serving tables.

Inputs keep the sources' own field names and types: a song catalog (one JSON
record per song file) and an app activity log (JSON lines and CSV files).
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()
WHOLE = DecimalType(18, 0)

# The 18 fields of one activity event, in the log's own order and spelling.
EVENT_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
]
EVENT_SCHEMA = StructType([StructField(n, t) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# The CSV log: the same fields without userAgent, every field as text.
CSV_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userId"]
CSV_SCHEMA = StructType([StructField(n, S) for n in CSV_FIELDS])

# One song record of the catalog.
SONG_FIELDS = [
    ("song_id", S), ("title", S), ("artist_id", S), ("artist_name", S),
    ("artist_location", S), ("artist_latitude", D), ("artist_longitude", D),
    ("duration", D), ("year", I), ("num_songs", I),
]
SONG_SCHEMA = StructType([StructField(n, t) for n, t in SONG_FIELDS])

# Input tables as delivered: the fields plus the file each row came from.
INPUT_SCHEMAS = {
    "song_records": StructType([StructField("source_file", S), StructField("line_no", I)]
                               + SONG_SCHEMA.fields),
    "listen_events": StructType([StructField("source_file", S)] + EVENT_SCHEMA.fields),
    "event_csv_rows": StructType([StructField("source_file", S), StructField("line_no", I)]
                                 + CSV_SCHEMA.fields),
    "log_lines": StructType([StructField("source_file", S), StructField("line_no", I),
                             StructField("line", S)]),
    "event_json_paths": StructType([StructField("position", I), StructField("json_path", S),
                                    StructField("staging_column", S)]),
}

# Arrival order of events: file names sort in delivery order, then event time.
EVENT_ARRIVAL = ["source_file", "ts", "sessionId", "itemInSession"]
# Arrival order of catalog records and CSV lines.
RECORD_ARRIVAL = ["source_file", "line_no"]

# Staging tables of the warehouse load, column names lower case.
STAGING_EVENTS = StructType([
    StructField("artist", S), StructField("auth", S), StructField("firstname", S),
    StructField("gender", S), StructField("iteminsession", I), StructField("lastname", S),
    StructField("length", D), StructField("level", S), StructField("location", S),
    StructField("method", S), StructField("page", S), StructField("registration", D),
    StructField("sessionid", I), StructField("song", S), StructField("status", I),
    StructField("ts", L), StructField("useragent", S), StructField("userid", I),
])
STAGING_SONGS = StructType([
    StructField("num_songs", I), StructField("artist_id", S), StructField("artist_name", S),
    StructField("artist_latitude", D), StructField("artist_longitude", D),
    StructField("artist_location", S), StructField("song_id", S), StructField("title", S),
    StructField("duration", D), StructField("year", I),
])


def struct(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


# Star tables of the scheduled (hourly) run.
HOURLY_SONGPLAYS = struct(("songplay_id", S), ("start_time", T), ("user_id", I), ("level", S),
                          ("song_id", S), ("artist_id", S), ("session_id", I),
                          ("location", S), ("user_agent", S))
HOURLY_USERS = struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S),
                      ("level", S))
HOURLY_SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                      ("duration", WHOLE))
HOURLY_ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", WHOLE),
                        ("longitude", WHOLE))
HOURLY_TIME = struct(("start_time", T), ("hour", I), ("day", I), ("week", I), ("month", S),
                     ("year", I), ("weekday", S))

# Lake datasets.
LAKE_SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                    ("duration", D))
LAKE_ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D),
                      ("longitude", D))
LAKE_USERS = struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S),
                    ("level", S))
LAKE_TIME = struct(("start_time", T), ("hour", I), ("day", I), ("week", I), ("month", I),
                   ("year", I), ("weekday", I))
LAKE_SONGPLAYS = struct(("songplay_id", L), ("start_time", T), ("user_id", S), ("level", S),
                        ("song_id", S), ("artist_id", S), ("session_id", I),
                        ("location", S), ("user_agent", S), ("year", I), ("month", I))

# Serving tables: partition key, then clustering key, then values.
SONG_IN_SESSION = struct(("session_id", I), ("item_in_session", I), ("artist", S),
                         ("song", S), ("length", D))
SONG_IN_USER_AND_SESSION = struct(("user_id", I), ("session_id", I), ("item_in_session", I),
                                  ("artist", S), ("song", S), ("first_name", S),
                                  ("last_name", S))
USER_BY_SONG = struct(("song", S), ("user_id", I), ("first_name", S), ("last_name", S))

