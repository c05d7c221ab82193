"""Equi-joins of plays with the song catalog.

No join of plays with the catalog carries a broadcast hint.  Spark decides at run time: with
adaptive execution a side whose measured shuffle output is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast, and any larger
side stays a sort-merge join, so the broadcast is always behind a measured size.
Hit songs make a few join keys hot; adaptive skew handling splits those
partitions of the play side and replicates the matching catalog rows.  That goes
by the size of what is joined, so a join whose hit songs give far more rows than they
have themselves (``join_title``) splits them by the number of pairs.  The
catalog side is always narrowed to the join keys and the columns kept, and,
where only one match is wanted, reduced to one row per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_PER_SHARE = 5_000_000  # a few seconds of one task


def equi_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[Column, Column]],
              how: str = "inner") -> DataFrame:
    """Join on equalities of expression pairs (left expression, right expression).

    Plain ``=``: a null key never matches.
    """
    cond = None
    for lc, rc in pairs:
        c = lc == rc
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def find_song(songs: DataFrame, artists: DataFrame, title: str, artist_name: str,
              duration: float) -> DataFrame:
    """Song id and artist id of every song with this title, artist name and duration.

    Compared exactly: case, spaces, Unicode and every decimal matter.
    """
    s = songs.where((F.col("title") == F.lit(title)) & (F.col("duration") == F.lit(duration)))
    a = artists.where(F.col("name") == F.lit(artist_name)).select("artist_id")
    return s.join(a, "artist_id").select("song_id", "artist_id")


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per (title, artist name, duration) with one matching (song_id, artist_id).

    Reduced with ``min_by`` so both ids come from the same songs row; this is a
    partial aggregate, so repeated catalog keys collapse before the shuffle.
    """
    joined = (songs.select("song_id", "title", "artist_id", "duration")
              .join(artists.select("artist_id", F.col("name").alias("artist_name")),
                    "artist_id"))
    return (joined.groupBy("title", "artist_name", "duration")
            .agg(F.min_by(F.struct("song_id", "artist_id"),
                          F.struct("song_id", "artist_id")).alias("m"))
            .select("title", "artist_name", "duration",
                    F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id")))


def lookup_first_match(plays: DataFrame, lookup: DataFrame, song: str = "song",
                       artist: str = "artist", length: str = "length") -> DataFrame:
    """Attach at most one (song_id, artist_id) to every play; the row count never changes.

    ``lookup`` holds one row per (title, artist_name, duration), as
    ``song_lookup`` builds it, so a left join cannot fan out.
    """
    lk = lookup.select(F.col("title").alias("_lk_title"),
                       F.col("artist_name").alias("_lk_artist"),
                       F.col("duration").alias("_lk_duration"), "song_id", "artist_id")
    out = equi_join(plays, lk, [(F.col(song), F.col("_lk_title")),
                                (F.col(artist), F.col("_lk_artist")),
                                (F.col(length), F.col("_lk_duration"))], "left")
    return out.drop("_lk_title", "_lk_artist", "_lk_duration")


def join_title_artist(plays: DataFrame, records: DataFrame, song: str = "song",
                      artist: str = "artist", keep: Sequence[str] = ("song_id", "artist_id",
                                                                     "duration")) -> DataFrame:
    """Inner join of plays with catalog records on title and artist name.

    Repeats on either side multiply; plays with a null song or artist never match.
    """
    rec = records.select(F.col("title").alias("_r_title"),
                         F.col("artist_name").alias("_r_artist"), *keep)
    out = equi_join(plays, rec, [(F.col(song), F.col("_r_title")),
                                 (F.col(artist), F.col("_r_artist"))], "inner")
    return out.drop("_r_title", "_r_artist")


def _shared_titles(plays: DataFrame, songs: DataFrame, song: str) -> DataFrame | None:
    """(_title, _shares) of the titles with more than ``PAIRS_PER_SHARE`` pairs; none where there are none."""
    times = plays.groupBy(F.col(song).alias("_title")).agg(F.count(F.lit(1)).alias("_plays"))
    pairs = songs.groupBy(F.col("_s_title").alias("_title")).agg(F.count(F.lit(1)).alias("_songs")).join(
        times, "_title").select("_title", F.ceil(F.col("_plays") * F.col("_songs") / PAIRS_PER_SHARE).alias("_shares"))
    hot = pairs.where("_shares > 1").collect()  # at most one row for each PAIRS_PER_SHARE rows of the result
    return plays.sparkSession.createDataFrame(hot, pairs.schema) if hot else None


def join_title(plays: DataFrame, songs: DataFrame, song: str = "song",
               keep: Sequence[str] = ("song_id", "artist_id", "duration")) -> DataFrame:
    """Inner join of plays with the songs dimension on title alone.

    Songs of other artists with the same title also match, so common titles fan out.
    The plays of a title with very many pairs are dealt into shares, which different
    tasks join with all songs of that title.  To find such titles, plays and songs are
    counted when this is called.
    """
    s = songs.select(F.col("title").alias("_s_title"), *keep)
    hot = _shared_titles(plays, s, song)
    if hot is None:
        return equi_join(plays, s, [(F.col(song), F.col("_s_title"))], "inner").drop("_s_title")
    hot = F.broadcast(hot)
    share = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in plays.columns]), F.col("_shares"))
    dealt = plays.join(hot, F.col(song) == F.col("_title"), "left").withColumn(
        "_share", F.coalesce(share, F.lit(0))).drop("_title", "_shares")
    copied = s.join(hot, F.col("_s_title") == F.col("_title"), "left").withColumn(
        "_s_share", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_shares", F.lit(1)) - 1))).drop("_title", "_shares")
    return equi_join(dealt, copied, [(F.col(song), F.col("_s_title")), (F.col("_share"), F.col("_s_share"))],
                     "inner").drop("_s_title", "_share", "_s_share")


def whole_seconds(value: Column | str) -> Column:
    """A duration truncated toward zero to whole seconds (as the bulk loader stores it)."""
    from starmart.functions.casts import cast_whole_decimal
    return cast_whole_decimal(value)


def join_left_three_keys(plays: DataFrame, records: DataFrame, song: str = "song",
                         artist: str = "artist", length: str = "length",
                         keep: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Left join of plays with catalog records on title, artist name and whole-second
    duration; repeated records fan out, an unmatched play keeps one row with nulls.

    The record's truncated duration is returned as ``duration``, decimal(18,0).
    """
    rec = records.select(F.col("title").alias("_r_title"),
                         F.col("artist_name").alias("_r_artist"), *keep,
                         whole_seconds("duration").alias("duration"))
    out = equi_join(plays, rec, [(F.col(song), F.col("_r_title")),
                                 (F.col(artist), F.col("_r_artist")),
                                 (whole_seconds(length), F.col("duration"))], "left")
    return out.drop("_r_title", "_r_artist")
