"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
store's exported tables (one ``{table}.parquet`` per source table) and returns
its result as a DataFrame.

Jobs that store tables write them under the session's shared folder
(``spark.checkpoint.dir``) in a database named after the input folder; see
:func:`salesmart.session.workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import approx, baskets, catalogue, customers, forecast, levels, names, prices, quality, reach, reports, staff, storage
from salesmart.plans.mart import stored_star
from salesmart.plans.staging import build_star
from salesmart.schemas import TABLES
from salesmart.plans.star import StarModel
from salesmart.session import workspace
from salesmart.sources.tables import read_table, read_tables


def _model(spark: SparkSession, root: str) -> StarModel:
    """The star the reports read: stored once per input folder (see plans.mart)."""
    return stored_star(spark, root)


def _fresh(spark: SparkSession, root: str) -> StarModel:
    """A star built lazily from the source tables, for the jobs that build it."""
    return StarModel.read(spark, root)


def _store(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    database, location = workspace(spark, "star", root)
    return storage.store_table(spark, df, database, name, location)


# ---- star schema: build and store ---------------------------------------


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension: distinct employees without the manager reference; stored."""
    return _store(spark, root, "dim_employee", _fresh(spark, root).dim_employee)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: distinct customers without the support rep; stored."""
    return _store(spark, root, "dim_customer", _fresh(spark, root).dim_customer)


def dim_track(spark: SparkSession, root: str) -> DataFrame:
    """Track dimension with album, artist, media type and genre labels; stored."""
    return _store(spark, root, "dim_track", _fresh(spark, root).dim_track)


def dim_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Invoice dimension: distinct invoice headers without the customer; stored."""
    return _store(spark, root, "dim_invoice", _fresh(spark, root).dim_invoice)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: calendar attributes per invoice, keyed by invoice id; stored."""
    return _store(spark, root, "dim_date", _fresh(spark, root).dim_date)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: lines with invoice, customer and support employee keys; stored."""
    return _store(spark, root, "fact_sales", _fresh(spark, root).fact_sales)


def star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the six star tables from the tables as staging, then drop staging.

    The source files are registered as staging tables (dropping them later
    removes only the catalog entries).  Returns (table_name, row_count).
    """
    staging_db, staging_location = workspace(spark, "stage", root)
    star_db, star_location = workspace(spark, "starbuild", root)
    for name in TABLES:
        storage.register_external(
            spark, staging_db, staging_location, name, f"{root.rstrip('/')}/{name}.parquet",
            TABLES[name].schema,
        )
    return build_star(spark, staging_db, star_db, star_location)


# ---- dashboard reports -----------------------------------------------------


def top_albums(spark: SparkSession, root: str) -> DataFrame:
    """The ten album titles with the most revenue."""
    return reports.top_albums(_model(spark, root))


def top_artist_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten (artist, track name) pairs with the most revenue overall."""
    return reports.top_artist_tracks(_model(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The ten artist names with the most revenue."""
    return reports.top_artists(_model(spark, root))


def album_track_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every sold track name within every album title."""
    return reports.album_track_revenue(_model(spark, root))


def monthly_album_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per year, month name and album title."""
    return reports.monthly_album_revenue(_model(spark, root))


def top_tracks_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-earning track names of each artist name."""
    return reports.top_tracks_per_artist(_model(spark, root))


def best_tracks_per_album(spark: SparkSession, root: str) -> DataFrame:
    """The top-earning track name(s) of each album title, ties kept."""
    return reports.best_tracks_per_album(_model(spark, root))


def top_albums_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-earning album titles of each calendar month."""
    return reports.top_albums_per_month(_model(spark, root))


def revenue_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month in calendar order."""
    return reports.revenue_trend_monthly(_model(spark, root))


def revenue_trend_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar year in order."""
    return reports.revenue_trend_yearly(_model(spark, root))


def revenue_trend_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per album title per calendar month."""
    return reports.revenue_trend_by_album(_model(spark, root))


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day of the week."""
    return reports.revenue_by_weekday(_model(spark, root))


def revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar year and quarter."""
    return reports.revenue_by_quarter(_model(spark, root))


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar year and ISO week."""
    return reports.weekly_revenue(_model(spark, root))


def revenue_rollup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month with quarter, year and grand-total subtotals."""
    return reports.revenue_rollup_calendar(_model(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and invoices per calendar day."""
    return reports.daily_revenue(_model(spark, root))


def genre_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Genre by year revenue table."""
    return reports.genre_year_pivot(_model(spark, root))


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change."""
    return reports.monthly_revenue_growth(_model(spark, root))


def cumulative_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date revenue at the end of each month with sales."""
    return reports.cumulative_revenue_by_year(_model(spark, root))


def revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and sale rows per genre name."""
    return reports.revenue_by_genre(_model(spark, root))


def revenue_by_media_type(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and sale rows per media type name."""
    return reports.revenue_by_media_type(_model(spark, root))


def artist_album_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each album title's share of its artist name's revenue."""
    return reports.artist_album_revenue_share(_model(spark, root))


def genre_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per billing country and genre, with the genre's share of the country."""
    return reports.genre_mix_by_country(_model(spark, root))


def distinct_customers_per_album(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and revenue per album title."""
    return reports.distinct_customers_per_album(_model(spark, root))


def revenue_by_billing_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, revenue and average revenue per invoice per billing country."""
    return reports.revenue_by_billing_country(_model(spark, root))


def revenue_by_support_rep(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, customers and invoices per support employee."""
    return reports.revenue_by_support_rep(_model(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers who brought the most revenue."""
    return reports.top_customers(_model(spark, root))


def revenue_by_composer(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and tracks sold per composer name (co-writers each credited)."""
    return reports.revenue_by_composer(_model(spark, root))


def playlist_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue earned by the distinct tracks each playlist features."""
    return reports.playlist_revenue(_model(spark, root))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: invoices, lines, revenue, first and last purchase."""
    return reports.customer_lifetime_summary(_model(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by first-purchase month, counted in each later buying month."""
    return reports.customer_cohort_retention(_model(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: scores from 1 to 5 for recency, frequency and revenue."""
    return customers.customer_rfm_scores(reports.customer_lifetime_summary(_model(spark, root)))


def customer_purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's buying spells, separated by pauses of over 90 days."""
    return customers.customer_purchase_sessions(read_table(spark, root, "invoice"))


def albums_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of albums sold on one invoice, with its lift over chance."""
    return baskets.albums_bought_together(*read_tables(spark, root, ("invoice_line", "track")).values())


def album_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten albums for every customer, learned from what sells together."""
    return baskets.album_recommendations(*read_tables(spark, root, ("invoice_line", "invoice", "track")).values())


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each artist leads customers on to other artists, as shares of 1."""
    tables = read_tables(spark, root, ("invoice_line", "invoice", "track", "album"))
    return reach.artist_reach(reach.discoveries(*tables.values()))


def album_revenue_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The months in which an album's monthly revenue moved to a lastingly other level."""
    model = _model(spark, root)
    return levels.album_revenue_breaks(reports.revenue_trend_monthly(model), reports.revenue_trend_by_album(model))


def track_price_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each track's price history, with what it sold at each price."""
    return prices.track_price_periods(*read_tables(spark, root, ("invoice_line", "invoice")).values())


# ---- catalogue ---------------------------------------------------------------


def unsold_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks that no invoice line has sold."""
    m = _fresh(spark, root)
    return catalogue.unsold_tracks(m.dim_track, m.tables["invoice_line"])


def artists_without_albums(spark: SparkSession, root: str) -> DataFrame:
    """Artists that no album refers to."""
    t = read_tables(spark, root, ["artist", "album"])
    return catalogue.artists_without_albums(t["artist"], t["album"])


def playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: entries, distinct tracks, known tracks, total playing time."""
    t = read_tables(spark, root, ["playlist", "playlist_track", "track"])
    return catalogue.playlist_summary(t["playlist"], t["playlist_track"], t["track"])


# ---- data quality ----------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the declared NOT NULL columns."""
    return quality.check_not_null(read_tables(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values held by more than one row."""
    return quality.check_primary_key(read_tables(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references per declared relation."""
    return quality.check_foreign_key(read_tables(spark, root))


def check_column_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared length, per column."""
    return quality.check_column_bounds(read_tables(spark, root))


def invoice_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose billed total differs from the sum of their lines."""
    return quality.invoice_total_reconciliation(
        read_table(spark, root, "invoice"), read_table(spark, root, "invoice_line")
    )


def duplicate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice line ids delivered more than once."""
    return quality.duplicate_invoice_lines(read_table(spark, root, "invoice_line"))


def customer_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids stored more than once and how their versions differ."""
    return quality.customer_key_conflicts(read_table(spark, root, "store_customer"))


def orphan_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines without invoice, track or measure; clean lines stored apart.

    The checked lines are written once, split into a clean and a quarantine
    folder by whether they have a problem; each folder is its own table.
    """
    t = read_tables(spark, root, ["invoice_line", "invoice", "track"])
    checked = quality.line_problems(t["invoice_line"], t["invoice"], t["track"])
    lane = F.when(F.size("problems") > 0, "quarantine").otherwise("clean")
    database, location = workspace(spark, "quality", root)
    line_cols = [c for c in checked.columns if c != "problems"]
    storage.store_lanes(
        spark, checked.withColumn("lane", lane), "lane",
        {
            "invoice_line_clean": ("clean", line_cols),
            "invoice_line_quarantine": ("quarantine", line_cols + ["problems"]),
        },
        database, location, "invoice_line_checked",
    )
    return spark.table(f"`{database}`.`invoice_line_quarantine`")


def clean_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with blank text and NULL tokens turned into real NULLs."""
    return quality.clean_missing_values(read_table(spark, root, "store_customer"))


def late_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices dated over a day before an earlier-issued invoice."""
    return quality.late_invoices(read_table(spark, root, "invoice"))


def catalogue_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist, album and track names that are probably one name written differently."""
    return names.catalogue_name_variants(read_tables(spark, root, tuple(names.KINDS)))


def album_title_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Album titles shared by several album ids."""
    return quality.album_title_namesakes(read_table(spark, root, "album"))


# ---- management tree ---------------------------------------------------------


def employee_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's depth below the top manager, and that manager."""
    return staff.employee_reporting_chain(read_table(spark, root, "employee"))


def manager_team_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue handled by each employee and everyone reporting up to them."""
    m = _model(spark, root)
    return staff.manager_team_revenue(m.tables["employee"], m.fact_sales)


# ---- approximate aggregates --------------------------------------------------


def approx_distinct_customers_per_album(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per album title, from mergeable sketches."""
    m = _model(spark, root)
    return approx.approx_distinct_customers_per_album(m.fact_sales, m.dim_track)


def approx_invoice_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of invoice totals."""
    return approx.approx_invoice_total_quantiles(read_table(spark, root, "invoice"))


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter tracks by units sold, with bounded counting error."""
    return approx.approx_top_tracks(read_table(spark, root, "invoice_line"))


# ---- trends and forecasts ----------------------------------------------------


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next twelve months of revenue from the straight-line monthly trend."""
    return forecast.monthly_revenue_forecast(reports.revenue_trend_monthly(_model(spark, root)))


def album_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per album title, the slope of its monthly revenue."""
    return forecast.album_revenue_trend(reports.revenue_trend_by_album(_model(spark, root)))


def seasonal_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Album and total monthly revenue forecast with trend and seasonality."""
    m = _model(spark, root)
    return forecast.seasonal_revenue_forecast(
        reports.revenue_trend_by_album(m), reports.revenue_trend_monthly(m)
    )
