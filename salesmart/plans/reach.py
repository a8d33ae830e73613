"""Rank artists by how strongly they lead customers on to other artists."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import hot_lookup
from salesmart.plans.storage import drop_tables, store_table
from salesmart.session import kept, shared_dir, shuffle_partitions

FOLLOWED = 0.85
ALLOWED_ERROR = 1e-4


def discoveries(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, album: DataFrame) -> DataFrame:
    """(CustomerId, ArtistId, since): when each customer first bought from each artist."""
    albums = album.where("AlbumId IS NOT NULL AND ArtistId IS NOT NULL").select("AlbumId", "ArtistId").distinct()
    artists = track.where("TrackId IS NOT NULL").select("TrackId", "AlbumId").join(albums, "AlbumId").select("TrackId", "ArtistId").distinct()
    lines = invoice_line.where("InvoiceId IS NOT NULL AND TrackId IS NOT NULL").select("InvoiceId", "TrackId")
    dated = invoice.where("InvoiceId IS NOT NULL AND CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL")
    bought = hot_lookup(lines, artists, "TrackId").select("InvoiceId", "ArtistId").distinct()
    bought = bought.join(dated.select("InvoiceId", "CustomerId", "InvoiceDate"), "InvoiceId")
    return bought.groupBy("CustomerId", "ArtistId").agg(F.min("InvoiceDate").alias("since"))


def artist_reach(found: DataFrame, allowed_error: float = ALLOWED_ERROR) -> DataFrame:
    """(ArtistId, Reach): the share of an endless walk over artists that each one gets.

    From an artist the walk goes to one of its customers and on to an artist whom
    this customer discovered earlier; with chance 0.15, or where there is none, it
    starts anew anywhere.  All artists are equally likely starts, so an artist's share is
    proportional to the visits that walks from every artist pay it before they start
    anew.  These visits are added up step by step.

    Once a step changes all artists' visits by factors between ``low`` and ``high``,
    all later steps do too, which bounds what they add: the loop ends when the bounds
    agree to ``allowed_error`` of every value.  Customers' artists are summed in order
    of discovery, never paired, so a customer of many artists costs no more than their number.
    """
    spark, database, name = found.sparkSession, "salesmart_reach", f"links_{uuid.uuid4().hex}"
    earlier = F.rank().over(Window.partitionBy("CustomerId").orderBy("since")) - 1
    ranked = found.select("CustomerId", "ArtistId", earlier.alias("earlier"))
    # Bucketed by customer, the links stay where they are in every step.
    links = store_table(spark, ranked, database, name, f"{shared_dir(spark)}/salesmart/{database}", bucket_by="CustomerId", buckets=shuffle_partitions(spark))
    share = F.when(F.col("earlier") > 0, FOLLOWED / (F.col("fans") * F.col("earlier"))).otherwise(0.0)
    later = Window.partitionBy("CustomerId").orderBy(F.desc("earlier")).rangeBetween(Window.unboundedPreceding, -1)

    fans = links.groupBy("ArtistId").agg(F.count(F.lit(1)).alias("fans"))
    state = kept(fans.select("ArtistId", "fans", F.lit(1.0).alias("visits"), F.lit(1.0).alias("last")), "artist-visits")
    while True:
        sent = links.join(state, "ArtistId").select("CustomerId", "ArtistId", "earlier", (F.col("last") * share).alias("sent"))
        come = sent.withColumn("come", F.sum("sent").over(later)).groupBy("ArtistId").agg(F.coalesce(F.sum("come"), F.lit(0.0)).alias("next"))
        state = kept(state.join(come, "ArtistId"), "artist-visits")
        change = F.when(F.col("last") > 0, F.col("next") / F.col("last"))
        low, high, weight = state.agg(F.min(change), F.max(change), F.max(F.col("last") / F.col("visits"))).first()
        if high is None or high < 1:
            least, most = (0.0, 0.0) if high is None else (low / (1 - low), high / (1 - high))
            if (most - least) / 2 * (weight or 0.0) <= allowed_error:
                break
        state = state.select("ArtistId", "fans", (F.col("visits") + F.col("next")).alias("visits"), F.col("next").alias("last"))
    drop_tables(spark, database, [name])
    visits = state.select("ArtistId", (F.col("visits") + F.col("last") * ((least + most) / 2)).alias("visits"))
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("ArtistId", (F.col("visits") / F.lit(total)).alias("Reach"))
