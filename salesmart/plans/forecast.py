"""Revenue trends and forecasts from monthly revenue series.

Straight-line fits use ordinary least squares expressed as aggregates:
slope = covar_pop(t, y) / var_pop(t) and intercept = avg(y) - slope * avg(t).
Spark computes these with numerically stable one-pass merges, so one fit per
series runs as a plain grouped aggregate, however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_MONTHS = 12


def _month_index(year: str = "Year", month: str = "Month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def _fit(series: DataFrame, keys: list[str], t: str, y: str) -> DataFrame:
    """Per series: n, slope b and intercept a of y = a + b * t."""
    slope = F.covar_pop(t, y) / F.var_pop(t)
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count(F.lit(1)) >= 2, slope).alias("b"),
        F.avg(t).alias("t_mean"),
        F.avg(y).alias("y_mean"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
    ).withColumn("a", F.col("y_mean") - F.col("b") * F.col("t_mean"))


def _future_months(fits: DataFrame, horizon: int) -> DataFrame:
    return fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "mi", F.col("t_max") + F.col("step")
    )


def monthly_revenue_forecast(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Next ``horizon`` months of revenue from the linear trend of monthly revenue.

    ``monthly`` has (Year, Month, TotalRevenue).  t counts months from the
    earliest month; fewer than two training months give no rows.
    """
    train = monthly.where(
        F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("TotalRevenue").isNotNull()
    ).select(_month_index().alias("mi"), F.col("TotalRevenue").cast("double").alias("y"))
    fit = _fit(train, [], "mi", "y").where(F.col("n") >= 2)
    future = _future_months(fit, horizon)
    return future.select(
        F.floor(F.col("mi") / 12).cast("int").alias("Year"),
        (F.col("mi") % 12 + 1).cast("int").alias("Month"),
        (F.col("a") + F.col("b") * F.col("mi")).alias("ForecastRevenue"),
    ).orderBy("Year", "Month")


def album_revenue_trend(monthly_by_album: DataFrame) -> DataFrame:
    """Per album title: months with revenue and the OLS slope of revenue per month."""
    train = monthly_by_album.where(
        F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("TotalRevenue").isNotNull()
    ).select(
        "AlbumName",
        (F.col("Year") * 12 + F.col("Month")).cast("double").alias("m"),
        F.col("TotalRevenue").cast("double").alias("y"),
    )
    fit = _fit(train, ["AlbumName"], "m", "y")
    return fit.select(
        "AlbumName", F.col("n").cast("bigint").alias("Months"), F.col("b").alias("Slope")
    )


def seasonal_revenue_forecast(
    monthly_by_album: DataFrame, monthly: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast monthly revenue per album title and in total, trend plus season.

    ``monthly`` holds the revenue of all sales, those of unknown tracks included.
    Each series (every album title, and the total) is fitted
    with a straight line over its months with revenue; the mean residual of
    each calendar month (January ... December) is its seasonal effect, 0 for
    months never seen.  The forecast for each of the ``horizon`` months after
    the series' last month is trend + seasonal effect.  Output: Series
    ('album' or 'total'), AlbumName (NULL for the total), Year, Month,
    ForecastRevenue, TrainingMonths.
    """
    known = F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("TotalRevenue").isNotNull()
    albums = monthly_by_album.where(known).select(
        F.lit("album").alias("Series"), "AlbumName", _month_index().alias("mi"),
        F.col("TotalRevenue").cast("double").alias("y"),
    )
    total = monthly.where(known).select(
        F.lit("total").alias("Series"), F.lit(None).cast("string").alias("AlbumName"),
        _month_index().alias("mi"), F.col("TotalRevenue").cast("double").alias("y"),
    )
    series = albums.unionByName(total)
    keys = ["Series", "AlbumName"]
    fit = _fit(series, keys, "mi", "y").withColumn("b", F.coalesce("b", F.lit(0.0))).withColumn(
        "a", F.col("y_mean") - F.col("b") * F.col("t_mean")
    )
    f = fit.select(F.col("Series").alias("f_series"), F.col("AlbumName").alias("f_album"), "a", "b")
    resid = series.join(
        f, (series["Series"] == f["f_series"]) & series["AlbumName"].eqNullSafe(f["f_album"])
    ).select(
        "Series", "AlbumName", (F.col("mi") % 12).alias("moy"),
        (F.col("y") - (F.col("a") + F.col("b") * F.col("mi"))).alias("r"),
    )
    season = resid.groupBy(*keys, "moy").agg(F.avg("r").alias("s")).select(
        F.col("Series").alias("s_series"), F.col("AlbumName").alias("s_album"),
        F.col("moy").alias("s_moy"), "s",
    )
    future = _future_months(fit, horizon).withColumn("moy", F.col("mi") % 12)
    joined = future.join(
        season,
        (future["Series"] == season["s_series"])
        & future["AlbumName"].eqNullSafe(season["s_album"])
        & (future["moy"] == season["s_moy"]),
        "left",
    )
    return joined.select(
        "Series",
        "AlbumName",
        F.floor(F.col("mi") / 12).cast("int").alias("Year"),
        (F.col("mi") % 12 + 1).cast("int").alias("Month"),
        (F.col("a") + F.col("b") * F.col("mi") + F.coalesce(F.col("s"), F.lit(0.0))).alias(
            "ForecastRevenue"
        ),
        F.col("n").cast("bigint").alias("TrainingMonths"),
    )
