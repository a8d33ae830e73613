"""Revenue reports over the star schema.

A sale's revenue is its quantity times the price on the sale, summed as an
exact decimal.  Reports group by label text (album title, artist name, ...),
so namesakes merge and a NULL label is one group.

Plan shape for scale
--------------------
Reports by track labels first sum the sales per ``TrackId`` (and year, where
they need it).  The partial aggregate runs before the shuffle, so a hit
track holding a large share of all lines collapses to one row per map task;
the join to the track dimension is then track-sized, not sales-sized.
Per-group rankings use ``row_number``/``rank`` with a rank filter, which Spark
plans with a partial window-group limit before the shuffle, so no group's rows
are gathered whole into one task.  Top-k reports end in ``orderBy(...).limit(k)``,
planned as a take-ordered without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.revenue import REVENUE_TYPE, line_revenue, ratio
from salesmart.operators.joins import hot_lookup
from salesmart.operators.ranking import rank_within, top_k
from salesmart.plans.star import StarModel

# --------------------------------------------------------------------------
# building blocks


def _sum_rev(col: str = "Revenue") -> F.Column:
    return F.sum(col).cast(REVENUE_TYPE)


def track_totals(sales: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Per (TrackId, *keys): Revenue, Units and SaleRows of the given sales rows."""
    return sales.groupBy("TrackId", *keys).agg(
        F.sum(line_revenue()).alias("Revenue"),
        F.sum("Quantity").alias("Units"),
        F.count(F.lit(1)).alias("SaleRows"),
    )


def labelled_totals(
    m: StarModel, sales: DataFrame, labels: list[str], keys: list[str] | tuple = ()
) -> DataFrame:
    """Track totals inner-joined to the track dimension's label columns.

    The join drops sales with a NULL or unknown TrackId, as the reports'
    inner join to the track dimension does; a TrackId held by k dimension
    rows counts k times.
    """
    totals = track_totals(sales, keys)
    dim = m.dim_track.select("TrackId", *labels)
    return totals.join(dim, "TrackId", "inner")


def revenue_by(
    m: StarModel, labels: dict[str, str], sales: DataFrame | None = None,
    keys: dict[str, str] | None = None,
) -> DataFrame:
    """TotalRevenue per label group: labels maps output name -> dim_track column,
    keys maps output name -> sales column (e.g. a calendar attribute)."""
    keys = keys or {}
    sales = m.fact_sales if sales is None else sales
    t = labelled_totals(m, sales, sorted(set(labels.values())), list(keys.values()))
    group = [F.col(src).alias(out) for out, src in {**keys, **labels}.items()]
    return t.groupBy(*group).agg(_sum_rev().alias("TotalRevenue"))


def _dated(m: StarModel) -> DataFrame:
    return m.dated_sales


def _album_months(m: StarModel, month: str) -> DataFrame:
    """TotalRevenue per (Year, ``month`` column, AlbumName).

    Most tracks sell about once a month, so sums per track and month are nearly as
    many as the sales: the sales meet their album title first and are summed once.
    Best sellers are looked up in place, so no task holds all sales of one track.
    """
    titles = m.dim_track.select("TrackId", F.col("Album").alias("AlbumName"))
    sales = _dated(m).select("TrackId", "Year", month, "Quantity", "UnitPrice")
    return hot_lookup(sales, titles, "TrackId", m.fact_sales.select("TrackId")).groupBy("Year", month, "AlbumName").agg(
        F.sum(line_revenue()).cast(REVENUE_TYPE).alias("TotalRevenue")
    )


# --------------------------------------------------------------------------
# the five dashboard reports


def top_albums(m: StarModel, k: int = 10) -> DataFrame:
    """The k album titles with the most revenue."""
    df = revenue_by(m, {"AlbumName": "Album"})
    return top_k(df, "TotalRevenue", k, tie_keys=["AlbumName"])


def top_artist_tracks(m: StarModel, k: int = 10) -> DataFrame:
    """The k (artist name, track name) pairs with the most revenue overall."""
    df = revenue_by(m, {"ArtistName": "Artist", "TrackName": "Name"})
    return top_k(df, "TotalRevenue", k, tie_keys=["ArtistName", "TrackName"])


def top_artists(m: StarModel, k: int = 10) -> DataFrame:
    """The k artist names with the most revenue; the NULL artist competes too."""
    df = revenue_by(m, {"ArtistName": "Artist"})
    return top_k(df, "TotalRevenue", k, tie_keys=["ArtistName"])


def album_track_revenue(m: StarModel) -> DataFrame:
    """Revenue of every sold track name within every album title."""
    df = revenue_by(m, {"AlbumName": "Album", "TrackName": "Name"})
    return df.select("AlbumName", "TrackName", "TotalRevenue").orderBy(
        F.asc_nulls_last("AlbumName"), F.desc_nulls_last("TotalRevenue"),
        F.asc_nulls_last("TrackName"),
    )


def monthly_album_revenue(m: StarModel) -> DataFrame:
    """Revenue per (Year, month name, album title); months sort by name as text."""
    df = _album_months(m, "MonthString")
    return df.select("Year", "MonthString", "AlbumName", "TotalRevenue").orderBy(
        F.asc_nulls_last("Year"), F.asc_nulls_last("MonthString"),
        F.desc_nulls_last("TotalRevenue"), F.asc_nulls_last("AlbumName"),
    )


# --------------------------------------------------------------------------
# per-group rankings


def top_tracks_per_artist(m: StarModel, k: int = 3) -> DataFrame:
    """The k highest-earning track names of each artist name (ties by name)."""
    df = revenue_by(m, {"ArtistName": "Artist", "TrackName": "Name"})
    ranked = rank_within(
        df, ["ArtistName"], [F.desc_nulls_last("TotalRevenue"), F.asc_nulls_last("TrackName")],
        k, "row_number",
    )
    return ranked.select("ArtistName", "TrackName", "TotalRevenue", "Rank")


def best_tracks_per_album(m: StarModel) -> DataFrame:
    """The top-earning track name(s) of each album title, ties kept."""
    df = revenue_by(m, {"AlbumName": "Album", "TrackName": "Name"}).where(
        F.col("TotalRevenue").isNotNull()
    )
    ranked = rank_within(df, ["AlbumName"], [F.desc("TotalRevenue")], 1, "rank")
    return ranked.select("AlbumName", "TrackName", "TotalRevenue")


def top_albums_per_month(m: StarModel, k: int = 3) -> DataFrame:
    """The k highest-earning album titles of each calendar month."""
    df = _album_months(m, "Month")
    ranked = rank_within(
        df, ["Year", "Month"],
        [F.desc_nulls_last("TotalRevenue"), F.asc_nulls_last("AlbumName")], k, "row_number",
    )
    return ranked.select("Year", "Month", "AlbumName", "TotalRevenue", "Rank")


# --------------------------------------------------------------------------
# trends over time


def _calendar_totals(m: StarModel, keys: list[str], where=None) -> DataFrame:
    sales = _dated(m)
    if where is not None:
        sales = sales.where(where)
    return sales.groupBy(*keys).agg(
        F.sum(line_revenue()).cast(REVENUE_TYPE).alias("TotalRevenue"),
        F.count(F.lit(1)).alias("SaleRows"),
    )


def revenue_trend_monthly(m: StarModel) -> DataFrame:
    """Total revenue per calendar (Year, Month) in calendar order; no track join."""
    df = _calendar_totals(m, ["Year", "Month"])
    return df.select("Year", "Month", "TotalRevenue").orderBy(
        F.asc_nulls_last("Year"), F.asc_nulls_last("Month")
    )


def revenue_trend_yearly(m: StarModel) -> DataFrame:
    """Total revenue per calendar year in order; no track join."""
    df = _calendar_totals(m, ["Year"])
    return df.select("Year", "TotalRevenue").orderBy(F.asc_nulls_last("Year"))


def revenue_trend_by_album(m: StarModel) -> DataFrame:
    """Revenue per album title per calendar month, in calendar order."""
    df = _album_months(m, "Month")
    return df.select("Year", "Month", "AlbumName", "TotalRevenue").orderBy(
        F.asc_nulls_last("Year"), F.asc_nulls_last("Month"),
        F.desc_nulls_last("TotalRevenue"), F.asc_nulls_last("AlbumName"),
    )


def revenue_by_weekday(m: StarModel) -> DataFrame:
    """Revenue and sale rows per weekday (Sunday = 1)."""
    df = _calendar_totals(m, ["DayOfWeek", "DayOfWeekString"])
    return df.select("DayOfWeek", "DayOfWeekString", "TotalRevenue", "SaleRows").orderBy(
        F.asc_nulls_last("DayOfWeek")
    )


def revenue_by_quarter(m: StarModel) -> DataFrame:
    """Revenue per calendar year and quarter."""
    df = _calendar_totals(m, ["Year", "Quarter"])
    return df.select("Year", "Quarter", "TotalRevenue").orderBy(
        F.asc_nulls_last("Year"), F.asc_nulls_last("Quarter")
    )


def weekly_revenue(m: StarModel) -> DataFrame:
    """Revenue and sale rows per (calendar Year, ISO Week) as the date dimension has them."""
    df = _calendar_totals(m, ["Year", "Week"])
    return df.select("Year", "Week", "TotalRevenue", "SaleRows").orderBy(
        F.asc_nulls_last("Year"), F.asc_nulls_last("Week")
    )


def revenue_rollup_calendar(m: StarModel) -> DataFrame:
    """Revenue by month with quarter, year and grand-total subtotals in one result."""
    sales = _dated(m).where(F.col("Timestamp").isNotNull())
    # Sum per month first (a partial aggregate over the sales), then roll the
    # small monthly result up, instead of expanding every sale four ways.
    monthly = sales.groupBy("Year", "Quarter", "Month").agg(
        F.sum(line_revenue()).alias("Revenue")
    )
    df = monthly.rollup("Year", "Quarter", "Month").agg(
        _sum_rev().alias("TotalRevenue"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "month")
        .when(F.col("gid") == 1, "quarter")
        .when(F.col("gid") == 3, "year")
        .otherwise("all")
    )
    return df.select(
        level.alias("Level"), "Year", "Quarter", "Month", "TotalRevenue"
    ).orderBy(F.asc_nulls_last("Year"), F.asc_nulls_last("Quarter"), F.asc_nulls_last("Month"))


def daily_revenue(m: StarModel) -> DataFrame:
    """Revenue and invoices per calendar day (wall clock)."""
    sales = _dated(m).where(F.col("Timestamp").isNotNull())
    per_invoice = sales.groupBy(
        F.to_date("Timestamp").alias("SaleDate"), "idDate_dim"
    ).agg(F.sum(line_revenue()).alias("Revenue"))
    df = per_invoice.groupBy("SaleDate").agg(
        F.count(F.lit(1)).alias("Invoices"), _sum_rev().alias("TotalRevenue")
    )
    return df.orderBy("SaleDate")


def genre_year_pivot(m: StarModel, years: list[int] | None = None) -> DataFrame:
    """Genre by year revenue table: one row per genre, one column ``y{year}`` per year.

    ``years`` defaults to 2015-2024, widened to the data's span of years.
    """
    sales = _dated(m).where(F.col("Timestamp").isNotNull())
    df = revenue_by(m, {"Genre": "Genre"}, sales=sales, keys={"Year": "Year"})
    if years is None:
        span = m.dim_date.where(F.col("Timestamp").isNotNull()).agg(F.min("Year"), F.max("Year")).first()
        lo = 2015 if span[0] is None else min(2015, span[0])
        hi = 2024 if span[1] is None else max(2024, span[1])
        years = list(range(lo, hi + 1))
    wide = df.groupBy("Genre").pivot("Year", years).agg(F.first("TotalRevenue"))
    return wide.select(
        "Genre", *[F.col(str(y)).cast(REVENUE_TYPE).alias(f"y{y}") for y in years]
    )


def _monthly_known(m: StarModel) -> DataFrame:
    return revenue_trend_monthly(m).where(F.col("Year").isNotNull() & F.col("Month").isNotNull())


def monthly_revenue_growth(m: StarModel) -> DataFrame:
    """Month-over-month change against the previous calendar month (gaps give NULL)."""
    cur = _monthly_known(m).withColumn("idx", F.col("Year") * 12 + F.col("Month") - 1)
    prev = cur.select((F.col("idx") + 1).alias("idx"), F.col("TotalRevenue").alias("PrevRevenue"))
    df = cur.join(prev, "idx", "left")
    growth = ratio(F.col("TotalRevenue") - F.col("PrevRevenue"), F.col("PrevRevenue"))
    return df.select(
        "Year", "Month", "TotalRevenue", "PrevRevenue", growth.alias("Growth")
    ).orderBy("Year", "Month")


def cumulative_revenue_by_year(m: StarModel) -> DataFrame:
    """Year-to-date revenue at the end of each month with sales."""
    w = Window.partitionBy("Year").orderBy("Month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = _monthly_known(m)
    return df.select(
        "Year", "Month", "TotalRevenue",
        F.sum("TotalRevenue").over(w).cast(REVENUE_TYPE).alias("YearToDate"),
    ).orderBy("Year", "Month")


# --------------------------------------------------------------------------
# mixes and shares


def _label_totals(m: StarModel, label_col: str, out: str) -> DataFrame:
    t = labelled_totals(m, m.fact_sales, [label_col])
    return t.groupBy(F.col(label_col).alias(out)).agg(
        _sum_rev().alias("TotalRevenue"),
        F.coalesce(F.sum("Units"), F.lit(0)).cast("bigint").alias("Units"),
        F.sum("SaleRows").cast("bigint").alias("SaleRows"),
    )


def revenue_by_genre(m: StarModel) -> DataFrame:
    """Revenue, units and sale rows per genre name."""
    return _label_totals(m, "Genre", "Genre").orderBy(F.desc_nulls_last("TotalRevenue"))


def revenue_by_media_type(m: StarModel) -> DataFrame:
    """Revenue, units and sale rows per media type name (audio against video)."""
    return _label_totals(m, "MediaType", "MediaType").orderBy(F.desc_nulls_last("TotalRevenue"))


def artist_album_revenue_share(m: StarModel) -> DataFrame:
    """Each album title's share of its artist name's revenue."""
    df = revenue_by(m, {"ArtistName": "Artist", "AlbumName": "Album"})
    artist = df.groupBy("ArtistName").agg(_sum_rev("TotalRevenue").alias("ArtistRevenue"))
    joined = df.join(artist, df["ArtistName"].eqNullSafe(artist["ArtistName"]), "inner").drop(
        artist["ArtistName"]
    )
    return joined.select(
        "ArtistName", "AlbumName", "TotalRevenue", "ArtistRevenue",
        ratio(F.col("TotalRevenue"), F.col("ArtistRevenue")).alias("Share"),
    )


def genre_mix_by_country(m: StarModel) -> DataFrame:
    """Revenue per (billing country, genre name) and the genre's share of the country."""
    sales = m.sales_with(m.dim_invoice.select("InvoiceId", "BillingCountry"), "InvoiceId")
    df = revenue_by(m, {"Genre": "Genre"}, sales=sales, keys={"BillingCountry": "BillingCountry"})
    country = df.groupBy("BillingCountry").agg(_sum_rev("TotalRevenue").alias("CountryRevenue"))
    joined = df.join(
        country, df["BillingCountry"].eqNullSafe(country["BillingCountry"]), "inner"
    ).drop(country["BillingCountry"])
    return joined.select(
        "BillingCountry", "Genre", "TotalRevenue",
        ratio(F.col("TotalRevenue"), F.col("CountryRevenue")).alias("Share"),
    )


def distinct_customers_per_album(m: StarModel) -> DataFrame:
    """Distinct customers (reach) and revenue per album title."""
    pairs = labelled_totals(m, m.fact_sales, ["Album"], ["Customer_CustomerId"])
    per_cust = pairs.groupBy("Album", "Customer_CustomerId").agg(F.sum("Revenue").alias("Revenue"))
    df = per_cust.groupBy(F.col("Album").alias("AlbumName")).agg(
        F.count("Customer_CustomerId").alias("Customers"), _sum_rev().alias("TotalRevenue")
    )
    return df


def revenue_by_billing_country(m: StarModel) -> DataFrame:
    """Invoices, revenue and average revenue per invoice for each billing country."""
    sales = m.sales_with(m.dim_invoice.select("InvoiceId", "BillingCountry"), "InvoiceId")
    per_invoice = sales.groupBy("BillingCountry", "Date_dim_idDate_dim").agg(
        F.sum(line_revenue()).alias("Revenue")
    )
    df = per_invoice.groupBy("BillingCountry").agg(
        F.count(F.lit(1)).alias("Invoices"), _sum_rev().alias("TotalRevenue")
    )
    return df.select(
        "BillingCountry", "Invoices", "TotalRevenue",
        (F.col("TotalRevenue").cast("double") / F.col("Invoices")).alias("AvgRevenuePerInvoice"),
    ).orderBy(F.desc_nulls_last("TotalRevenue"))


# --------------------------------------------------------------------------
# customers and staff


def revenue_by_support_rep(m: StarModel) -> DataFrame:
    """Revenue, customers served and invoices per support employee."""
    per = m.fact_sales.groupBy(
        "Employee_EmployeeId", "Customer_CustomerId", "Date_dim_idDate_dim"
    ).agg(F.sum(line_revenue()).alias("Revenue"))
    df = per.groupBy(F.col("Employee_EmployeeId").alias("EmployeeId")).agg(
        _sum_rev().alias("TotalRevenue"),
        F.countDistinct("Customer_CustomerId").alias("Customers"),
        F.countDistinct("Date_dim_idDate_dim").alias("Invoices"),
    )
    return df.orderBy(F.desc_nulls_last("TotalRevenue"))


def top_customers(m: StarModel, k: int = 10) -> DataFrame:
    """The k customers who brought the most revenue."""
    sales = m.fact_sales.where(F.col("Customer_CustomerId").isNotNull())
    per_invoice = sales.groupBy("Customer_CustomerId", "Date_dim_idDate_dim").agg(
        F.sum(line_revenue()).alias("Revenue")
    )
    df = per_invoice.groupBy(F.col("Customer_CustomerId").alias("CustomerId")).agg(
        _sum_rev().alias("TotalRevenue"),
        F.count("Date_dim_idDate_dim").alias("Invoices"),
    )
    return top_k(df, "TotalRevenue", k, tie_keys=["CustomerId"])


def customer_lifetime_summary(m: StarModel) -> DataFrame:
    """Per customer: invoices, sale rows, revenue, first and last purchase."""
    sales = m.sales_with(m.dim_date.select("idDate_dim", "Timestamp"), "idDate_dim", how="left")
    sales = sales.where(F.col("Customer_CustomerId").isNotNull())
    per_invoice = sales.groupBy("Customer_CustomerId", "Date_dim_idDate_dim").agg(
        F.sum(line_revenue()).alias("Revenue"),
        F.count(F.lit(1)).alias("Rows"),
        F.min("Timestamp").alias("First"),
        F.max("Timestamp").alias("Last"),
    )
    return per_invoice.groupBy(F.col("Customer_CustomerId").alias("CustomerId")).agg(
        F.count("Date_dim_idDate_dim").alias("Invoices"),
        F.sum("Rows").cast("bigint").alias("SaleRows"),
        _sum_rev().alias("TotalRevenue"),
        F.min("First").alias("FirstPurchase"),
        F.max("Last").alias("LastPurchase"),
    )


def customer_cohort_retention(m: StarModel) -> DataFrame:
    """Customers by first-purchase month, counted in each later month they buy."""
    sales = _dated(m).where(
        F.col("Customer_CustomerId").isNotNull() & F.col("Timestamp").isNotNull()
    )
    months = sales.select(
        F.col("Customer_CustomerId").alias("c"),
        (F.col("Year") * 12 + F.col("Month") - 1).alias("mi"),
    ).distinct()
    # A customer's distinct purchase months are few (one row per calendar
    # month), so the first month comes from a window over them rather than
    # from an aggregate joined back.
    first = F.min("mi").over(Window.partitionBy("c"))
    df = months.withColumn("cohort", first).groupBy(
        "cohort", (F.col("mi") - F.col("cohort")).alias("since")
    )
    out = df.agg(F.count(F.lit(1)).alias("Customers"))
    return out.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("CohortYear"),
        (F.col("cohort") % 12 + 1).cast("int").alias("CohortMonth"),
        F.col("since").cast("int").alias("MonthsSince"),
        "Customers",
    ).orderBy("CohortYear", "CohortMonth", "MonthsSince")


# --------------------------------------------------------------------------
# composers

# Separators between the names in a track's Composer text: comma or ampersand.
COMPOSER_SEPARATORS = r"\s*[,&]\s*"


def revenue_by_composer(m: StarModel) -> DataFrame:
    """Revenue and tracks sold per composer name.

    A track's Composer text lists one or more names separated by commas or
    ampersands; each named composer is credited with the whole revenue of the
    tracks they wrote or co-wrote.  Names are trimmed and compared exactly;
    tracks without a composer are left out.  Sales are summed per track first,
    so only track-sized rows are split into names.
    """
    t = labelled_totals(m, m.fact_sales, ["Composer"])
    names = t.where(F.col("Composer").isNotNull()).select(
        "TrackId", "Revenue",
        F.explode(F.split(F.trim("Composer"), COMPOSER_SEPARATORS)).alias("name"),
    ).where(F.col("name") != "")
    per_track = names.distinct()
    return per_track.groupBy(F.col("name").alias("Composer")).agg(
        F.countDistinct("TrackId").alias("Tracks"), _sum_rev().alias("TotalRevenue")
    ).orderBy(F.desc_nulls_last("TotalRevenue"), F.asc("Composer"))


# --------------------------------------------------------------------------
# playlists


def playlist_revenue(m: StarModel) -> DataFrame:
    """Revenue earned by the tracks each playlist features.

    Per playlist row: SoldTracks = its distinct tracks with at least one sale,
    TotalRevenue = the summed sales revenue of its distinct tracks (NULL when
    none sold).  Sales are summed per track first; a track that sits in many
    playlists is then joined as one row per playlist entry pair, never as its
    individual sales.
    """
    sold = track_totals(m.fact_sales.where(F.col("TrackId").isNotNull())).select(
        "TrackId", "Revenue"
    )
    pairs = m.tables["playlist_track"].where(F.col("TrackId").isNotNull()).select(
        "PlaylistId", "TrackId"
    ).distinct()
    per = pairs.join(sold, "TrackId", "inner").groupBy("PlaylistId").agg(
        F.count(F.lit(1)).alias("SoldTracks"), _sum_rev().alias("TotalRevenue")
    )
    out = m.tables["playlist"].select("PlaylistId", "Name").join(per, "PlaylistId", "left")
    return out.select(
        "PlaylistId", "Name",
        F.coalesce("SoldTracks", F.lit(0)).cast("bigint").alias("SoldTracks"),
        "TotalRevenue",
    ).orderBy(F.desc_nulls_last("TotalRevenue"), "PlaylistId")
