"""Build the star schema: five dimensions around the sales fact.

Dimensions are whole-row ``DISTINCT`` projections of one source table each,
except the track dimension, which pre-joins album title, artist name, media
type name and genre name onto every track.  The sales fact resolves each
invoice line to its invoice, the invoice's customer and that customer's
support employee through left matches, without deduplication.

Plan shape for scale
--------------------
The fact's three left hops are regrouped as ``lines ⟕ (invoice ⟕ customer ⟕
employee)``.  Left joins whose conditions reference only the preceding table
associate this way, so the result is the same row bag, but the customer and
employee hops now run over invoice-sized data and the largest table, the
lines, takes part in exactly one shuffle join.  Reports that need the invoice
date fold the date dimension into that same invoice-side chain, so dated
sales also cost one lines-sized join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import calendar_columns
from salesmart.operators.joins import left_lookup
from salesmart.sources.tables import TableReader

EMPLOYEE_DIM_COLUMNS = [
    "EmployeeId", "LastName", "FirstName", "Title", "BirthDate", "HireDate", "Address",
    "City", "State", "Country", "PostalCode", "Phone", "Fax", "Email",
]
CUSTOMER_DIM_COLUMNS = [
    "CustomerId", "FirstName", "LastName", "Company", "Address", "City", "State",
    "Country", "PostalCode", "Phone", "Fax", "Email",
]
TRACK_COLUMNS = [
    "TrackId", "Name", "AlbumId", "MediaTypeId", "GenreId", "Composer", "Milliseconds",
    "Bytes", "UnitPrice",
]
TRACK_DIM_COLUMNS = TRACK_COLUMNS + ["Album", "Artist", "MediaType", "Genre"]
INVOICE_DIM_COLUMNS = [
    "InvoiceId", "InvoiceDate", "BillingAddress", "BillingCity", "BillingState",
    "BillingCountry", "BillingPostalCode", "Total",
]
DATE_DIM_COLUMNS = [
    "idDate_dim", "Timestamp", "Day", "DayOfWeek", "DayOfWeekString", "Month",
    "MonthString", "Year", "Week", "Quarter",
]
FACT_COLUMNS = [
    "InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity",
    "Employee_EmployeeId", "Customer_CustomerId", "Date_dim_idDate_dim",
]
LINE_COLUMNS = ["InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity"]


def dim_employee(employee: DataFrame) -> DataFrame:
    """Distinct employee rows without the manager reference."""
    return employee.select(*EMPLOYEE_DIM_COLUMNS).distinct()


def dim_customer(customer: DataFrame) -> DataFrame:
    """Distinct customer rows without the support representative."""
    return customer.select(*CUSTOMER_DIM_COLUMNS).distinct()


def dim_invoice(invoice: DataFrame) -> DataFrame:
    """Distinct invoice headers with billing address and billed total."""
    return invoice.select(*INVOICE_DIM_COLUMNS).distinct()


def dim_date(invoice: DataFrame) -> DataFrame:
    """One row per distinct (InvoiceId, InvoiceDate) with calendar attributes.

    The key is the invoice id, so two invoices on one day give two rows.  The
    distinct runs on the two source columns before the attributes are derived.
    """
    base = invoice.select(
        F.col("InvoiceId").alias("idDate_dim"), F.col("InvoiceDate").alias("Timestamp")
    ).distinct()
    return base.select("idDate_dim", "Timestamp", *calendar_columns(F.col("Timestamp")))


def dim_track(
    track: DataFrame,
    album: DataFrame,
    artist: DataFrame,
    media_type: DataFrame,
    genre: DataFrame,
) -> DataFrame:
    """Every track with its album title, album artist, media type and genre names.

    Unmatched or NULL ids give NULL labels; a lookup id held by k rows gives
    k rows; the result is distinct over all thirteen columns.
    """
    album_labels = left_lookup(
        album.select("AlbumId", "Title", "ArtistId"),
        artist.select("ArtistId", "Name"),
        "ArtistId",
        "ArtistId",
        {"Artist": "Name"},
    )
    # Media types and genres are short fixed lists: Spark broadcasts them from
    # their measured size, so NULL ids need no separate routing here.
    t = left_lookup(
        track.select(*TRACK_COLUMNS), media_type.select("MediaTypeId", "Name"), "MediaTypeId", "MediaTypeId",
        {"MediaType": "Name"}, split_null_keys=False,
    )
    t = left_lookup(
        t, genre.select("GenreId", "Name"), "GenreId", "GenreId", {"Genre": "Name"},
        split_null_keys=False,
    )
    t = left_lookup(t, album_labels, "AlbumId", "AlbumId", {"Album": "Title", "Artist": "Artist"}, dealt_by="dealt")
    # Equal rows were dealt alike, so they are already in one place.
    return t.select(*TRACK_DIM_COLUMNS, "dealt").distinct().drop("dealt")


def invoice_chain(invoice: DataFrame, customer: DataFrame, employee: DataFrame) -> DataFrame:
    """Per invoice row: its matched customer and that customer's support employee.

    Returns (InvoiceId, Customer_CustomerId, Employee_EmployeeId), one row per
    (invoice row, matching customer row, matching employee row), with NULLs
    where a hop has no match.
    """
    cust = left_lookup(
        customer.select("CustomerId", "SupportRepId"),
        employee.select("EmployeeId"),
        "SupportRepId",
        "EmployeeId",
        {"Employee_EmployeeId": "EmployeeId"},
    )
    inv = left_lookup(
        invoice.select("InvoiceId", "CustomerId"),
        cust,
        "CustomerId",
        "CustomerId",
        {"Customer_CustomerId": "CustomerId", "Employee_EmployeeId": "Employee_EmployeeId"},
    )
    return inv.select("InvoiceId", "Customer_CustomerId", "Employee_EmployeeId")


def fact_from_chain(invoice_line: DataFrame, chain: DataFrame) -> DataFrame:
    """Sales fact rows: each line left-matched to the invoice chain on InvoiceId."""
    f = left_lookup(
        invoice_line.select(*LINE_COLUMNS),
        chain,
        "InvoiceId",
        "InvoiceId",
        {
            "Date_dim_idDate_dim": "InvoiceId",
            "Customer_CustomerId": "Customer_CustomerId",
            "Employee_EmployeeId": "Employee_EmployeeId",
        },
    )
    return f.select(*FACT_COLUMNS)


def fact_sales(
    invoice_line: DataFrame,
    invoice: DataFrame,
    customer: DataFrame,
    employee: DataFrame,
) -> DataFrame:
    """Each invoice line with its invoice, customer and support employee keys."""
    return fact_from_chain(invoice_line, invoice_chain(invoice, customer, employee))


def sales_with_invoice_side(
    invoice_line: DataFrame,
    chain: DataFrame,
    right: DataFrame,
    right_key: str,
    how: str = "inner",
) -> DataFrame:
    """Sales fact rows joined to an invoice-keyed table on the fact's invoice key.

    Equal to ``fact_sales ⋈ right`` (or ``⟕`` for ``how="left"``) on
    Date_dim_idDate_dim = right.right_key, computed as lines ⋈ (chain ⋈ right)
    so the lines are shuffled once.  Returns the eight fact columns plus the
    columns of ``right``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    r = right
    if right_key in LINE_COLUMNS or right_key in FACT_COLUMNS:
        r = right.withColumnRenamed(right_key, "__right_key")
        right_key = "__right_key"
    c = chain.withColumnRenamed("InvoiceId", "Date_dim_idDate_dim")
    side = c.join(r, c["Date_dim_idDate_dim"] == r[right_key], how)
    if right_key == "__right_key":
        side = side.drop("__right_key")
    lines = invoice_line.select(*LINE_COLUMNS)
    if how == "inner":
        lines = lines.where(F.col("InvoiceId").isNotNull())
        return lines.join(side, lines["InvoiceId"] == side["Date_dim_idDate_dim"], "inner")
    carried = {col: col for col in side.columns}
    return left_lookup(lines, side, "InvoiceId", "Date_dim_idDate_dim", carried)


@dataclass
class StarModel:
    """The source tables and the star built from them, each built lazily once.

    Every attribute is a lazy DataFrame; nothing runs until a report acts on
    it.  ``tables`` maps source table names to DataFrames.
    """

    tables: dict[str, DataFrame]
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    stored: bool = False
    bucket_key: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "StarModel":
        return cls(TableReader(spark, root))

    @classmethod
    def from_stored(cls, frames: dict[str, DataFrame], bucket_key: str | None = None) -> "StarModel":
        """A model over already stored star tables (fact_sales, dim_track, dim_date, ...).

        Reports then scan the stored tables; invoice-keyed joins go straight
        from the fact to the dimension.  ``bucket_key`` names a fact column
        equal to the invoice key where that is set (and spread otherwise) on
        which the fact is bucketed like its invoice-keyed dimensions.
        """
        return cls({}, dict(frames), stored=True, bucket_key=bucket_key)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def fact_sales(self) -> DataFrame:
        return self._get(
            "fact_sales",
            lambda: fact_from_chain(self.tables["invoice_line"], self.invoice_chain),
        )

    @property
    def dim_track(self) -> DataFrame:
        t = self.tables
        return self._get(
            "dim_track",
            lambda: dim_track(t["track"], t["album"], t["artist"], t["media_type"], t["genre"]),
        )

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.tables["invoice"]))

    @property
    def dim_invoice(self) -> DataFrame:
        return self._get("dim_invoice", lambda: dim_invoice(self.tables["invoice"]))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer(self.tables["store_customer"]))

    @property
    def dim_employee(self) -> DataFrame:
        return self._get("dim_employee", lambda: dim_employee(self.tables["employee"]))

    @property
    def invoice_chain(self) -> DataFrame:
        t = self.tables
        return self._get(
            "invoice_chain",
            lambda: invoice_chain(t["invoice"], t["store_customer"], t["employee"]),
        )

    @property
    def dated_sales(self) -> DataFrame:
        """fact_sales ⋈ dim_date on the invoice key (lines without a date row drop)."""
        if self.stored:
            return self._get("dated_sales", lambda: self.sales_with(self.dim_date, "idDate_dim"))
        return self._get(
            "dated_sales",
            lambda: sales_with_invoice_side(
                self.tables["invoice_line"], self.invoice_chain, self.dim_date, "idDate_dim"
            ),
        )

    def sales_with(self, right: DataFrame, right_key: str, how: str = "inner") -> DataFrame:
        """fact_sales joined to an invoice-keyed table (see sales_with_invoice_side)."""
        if self.stored:
            f = self.fact_sales
            carried = {c: c for c in right.columns if c not in f.columns}
            if self.bucket_key is not None:
                r = right.select(F.col(right_key).alias("__right_key"), *carried)
                cond = (f[self.bucket_key] == r["__right_key"]) & f["Date_dim_idDate_dim"].isNotNull()
                return f.join(r, cond, how).drop("__right_key")
            if how == "left":
                return left_lookup(f, right, "Date_dim_idDate_dim", right_key, carried)
            r = right.select(F.col(right_key).alias("__right_key"), *carried)
            keyed = f.where(F.col("Date_dim_idDate_dim").isNotNull())
            out = keyed.join(r, keyed["Date_dim_idDate_dim"] == r["__right_key"], how)
            return out.drop("__right_key")
        return sales_with_invoice_side(
            self.tables["invoice_line"], self.invoice_chain, right, right_key, how
        )
