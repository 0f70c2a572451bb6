"""Table specifications of the warehouse: column types, keys, limits and layout.

The staging tables are flat typed copies of the raw records; the star schema is
one fact (``songplay``) and four dimensions.  Column order matters because the
loads and inserts are positional.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STAGING_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.FloatType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

STAGING_SONGS = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.FloatType()),
        T.StructField("artist_longitude", T.FloatType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.FloatType()),
        T.StructField("year", T.StringType()),
    ]
)

SONGPLAY = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TIME = T.StructType(
    [
        T.StructField("start_time", T.LongType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

# Character limits of the staging string columns: 1024 everywhere, except the
# browser agent, which may hold up to 65535 characters.
DEFAULT_STRING_LIMIT = 1024
USER_AGENT_LIMIT = 65535

# Page value that marks a song play in the activity log.
PLAY_PAGE = "NextSong"

# The order of the fact's columns that fixes its surrogate key.
SONGPLAY_ID_ORDER = (
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, declared key and the checks on writes."""

    name: str
    schema: T.StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    cluster_by: str | None = None
    sort_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _string_limits(schema: T.StructType, overrides: dict[str, int]) -> dict[str, int]:
    return {
        f.name: overrides.get(f.name, DEFAULT_STRING_LIMIT)
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }


TABLES: dict[str, TableSpec] = {
    "staging_events": TableSpec(
        "staging_events",
        STAGING_EVENTS,
        max_lengths=_string_limits(STAGING_EVENTS, {"userAgent": USER_AGENT_LIMIT}),
        cluster_by="song",
        sort_by="page",
    ),
    "staging_songs": TableSpec(
        "staging_songs",
        STAGING_SONGS,
        max_lengths=_string_limits(STAGING_SONGS, {}),
        cluster_by="title",
    ),
    "songplay": TableSpec(
        "songplay",
        SONGPLAY,
        key="songplay_id",
        required=("start_time", "user_id", "song_id", "artist_id"),
        cluster_by="user_id",
        sort_by="location",
    ),
    "users": TableSpec("users", USERS, key="user_id", cluster_by="user_id"),
    "songs": TableSpec("songs", SONGS, key="song_id", cluster_by="song_id"),
    "artists": TableSpec("artists", ARTISTS, key="artist_id"),
    "time": TableSpec("time", TIME, key="start_time"),
}

STAR_TABLES = ("songplay", "users", "songs", "artists", "time")
WAREHOUSE_TABLES = ("staging_events", "staging_songs") + STAR_TABLES
