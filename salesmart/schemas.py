"""Declared shape of the music store's eleven source tables.

Each table has a fixed column list with Spark types, the declared maximum
length of its text columns, its primary key, and the policy its CSV load
follows (``strict`` fails the whole load on a bad row, ``skip`` sets bad rows
aside).  The foreign-key relations between the tables are listed in
``RELATIONS``.  Everything else in the library is driven by these specs, so a
change to the source schema is made here once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """One source table: its name, the CSV export's file name, columns, key."""

    name: str
    file_name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    load_policy: str = "strict"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, True) for c in self.columns]
        )

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _t(name: str, n: int) -> Column:
    return Column(name, TEXT, n)


def _l(name: str) -> Column:
    return Column(name, LONG)


# Source tables in load order; file names are the export's lower-case names.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("artist", "artist.csv", (_l("ArtistId"), _t("Name", 120)), ("ArtistId",)),
        TableSpec(
            "album",
            "album.csv",
            (_l("AlbumId"), _t("Title", 160), _l("ArtistId")),
            ("AlbumId",),
        ),
        TableSpec("genre", "genre.csv", (_l("GenreId"), _t("Name", 120)), ("GenreId",)),
        TableSpec(
            "media_type",
            "mediatype.csv",
            (_l("MediaTypeId"), _t("Name", 120)),
            ("MediaTypeId",),
        ),
        TableSpec(
            "track",
            "track.csv",
            (
                _l("TrackId"),
                _t("Name", 200),
                _l("AlbumId"),
                _l("MediaTypeId"),
                _l("GenreId"),
                _t("Composer", 220),
                _l("Milliseconds"),
                _l("Bytes"),
                Column("UnitPrice", MONEY),
            ),
            ("TrackId",),
        ),
        TableSpec(
            "playlist", "playlist.csv", (_l("PlaylistId"), _t("Name", 120)), ("PlaylistId",)
        ),
        TableSpec(
            "playlist_track",
            "playlisttrack.csv",
            (_l("PlaylistId"), _l("TrackId")),
            ("PlaylistId", "TrackId"),
        ),
        TableSpec(
            "employee",
            "employee.csv",
            (
                _l("EmployeeId"),
                _t("LastName", 20),
                _t("FirstName", 20),
                _t("Title", 30),
                _l("ReportsTo"),
                Column("BirthDate", TS),
                Column("HireDate", TS),
                _t("Address", 70),
                _t("City", 40),
                _t("State", 40),
                _t("Country", 40),
                _t("PostalCode", 10),
                _t("Phone", 24),
                _t("Fax", 24),
                _t("Email", 60),
            ),
            ("EmployeeId",),
            load_policy="skip",
        ),
        TableSpec(
            "store_customer",
            "customer.csv",
            (
                _l("CustomerId"),
                _t("FirstName", 40),
                _t("LastName", 40),
                _t("Company", 80),
                _t("Address", 70),
                _t("City", 40),
                _t("State", 40),
                _t("Country", 40),
                _t("PostalCode", 10),
                _t("Phone", 24),
                _t("Fax", 24),
                _t("Email", 60),
                _l("SupportRepId"),
            ),
            ("CustomerId",),
        ),
        TableSpec(
            "invoice",
            "invoice.csv",
            (
                _l("InvoiceId"),
                _l("CustomerId"),
                Column("InvoiceDate", TS),
                _t("BillingAddress", 70),
                _t("BillingCity", 40),
                _t("BillingState", 40),
                _t("BillingCountry", 40),
                _t("BillingPostalCode", 10),
                Column("Total", MONEY),
            ),
            ("InvoiceId",),
        ),
        TableSpec(
            "invoice_line",
            "invoiceline.csv",
            (
                _l("InvoiceLineId"),
                _l("InvoiceId"),
                _l("TrackId"),
                Column("UnitPrice", MONEY),
                _l("Quantity"),
            ),
            ("InvoiceLineId",),
        ),
    ]
}


@dataclass(frozen=True)
class Relation:
    """A declared foreign key: child column refers to the parent's key."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The eleven declared foreign keys, the employee-manager self reference included.
RELATIONS: tuple[Relation, ...] = (
    Relation("album", "ArtistId", "artist", "ArtistId"),
    Relation("track", "AlbumId", "album", "AlbumId"),
    Relation("track", "MediaTypeId", "media_type", "MediaTypeId"),
    Relation("track", "GenreId", "genre", "GenreId"),
    Relation("playlist_track", "PlaylistId", "playlist", "PlaylistId"),
    Relation("playlist_track", "TrackId", "track", "TrackId"),
    Relation("employee", "ReportsTo", "employee", "EmployeeId"),
    Relation("store_customer", "SupportRepId", "employee", "EmployeeId"),
    Relation("invoice", "CustomerId", "store_customer", "CustomerId"),
    Relation("invoice_line", "InvoiceId", "invoice", "InvoiceId"),
    Relation("invoice_line", "TrackId", "track", "TrackId"),
)


def not_null_columns() -> list[tuple[str, str]]:
    """The declared NOT NULL columns: every primary-key column."""
    return [(t.name, k) for t in TABLES.values() for k in t.key]
