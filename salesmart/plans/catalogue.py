"""Catalogue jobs: what is never sold, never referenced, and what playlists hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unsold_tracks(dim_track: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Track-dimension rows whose TrackId no invoice line carries.

    Sold ids are reduced to distinct keys first (a hit track's many lines
    collapse map-side), then an anti join keeps the unsold tracks.
    """
    sold = invoice_line.select("TrackId").where(F.col("TrackId").isNotNull()).distinct()
    return dim_track.join(sold, "TrackId", "left_anti").select(
        "TrackId", "Name", "Album", "Artist", "UnitPrice"
    )


def artists_without_albums(artist: DataFrame, album: DataFrame) -> DataFrame:
    """Artist rows that no album refers to (NULL album references match nothing)."""
    used = album.select("ArtistId").where(F.col("ArtistId").isNotNull()).distinct()
    return artist.join(used, "ArtistId", "left_anti").select("ArtistId", "Name")


def playlist_summary(playlist: DataFrame, playlist_track: DataFrame, track: DataFrame) -> DataFrame:
    """Per playlist: entries, distinct tracks, known tracks and their playing time.

    Entries are counted per playlist with a partial aggregate; the distinct
    (playlist, track) pairs are matched to distinct track ids, so a popular
    track's many entries reach the join once per playlist.
    """
    entries = playlist_track.groupBy("PlaylistId").agg(F.count(F.lit(1)).alias("Entries"))
    pairs = playlist_track.where(F.col("TrackId").isNotNull()).select(
        "PlaylistId", "TrackId"
    ).distinct()
    known = track.where(F.col("TrackId").isNotNull()).groupBy("TrackId").agg(
        F.sum("Milliseconds").alias("ms"), F.count(F.lit(1)).alias("rows")
    )
    matched = pairs.join(known, "TrackId", "left")
    per_pl = matched.groupBy("PlaylistId").agg(
        F.count(F.lit(1)).alias("Tracks"),
        F.count("rows").alias("KnownTracks"),
        F.sum("ms").alias("TotalMilliseconds"),
    )
    df = playlist.select("PlaylistId", "Name").join(entries, "PlaylistId", "left").join(
        per_pl, "PlaylistId", "left"
    )
    return df.select(
        "PlaylistId",
        "Name",
        F.coalesce("Entries", F.lit(0)).cast("bigint").alias("Entries"),
        F.coalesce("Tracks", F.lit(0)).cast("bigint").alias("Tracks"),
        F.coalesce("KnownTracks", F.lit(0)).cast("bigint").alias("KnownTracks"),
        F.col("TotalMilliseconds").cast("bigint").alias("TotalMilliseconds"),
    )
