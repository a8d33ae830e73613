"""Data-quality jobs: the source's declared constraints, checked at scale.

Parquet tables do not enforce primary keys, foreign keys, NOT NULL or text
lengths, so each declaration becomes a distributed check that reports and
never filters.  All checks are driven by :mod:`salesmart.schemas`.

Each table is scanned once per check with one aggregate computing every
column's count; per-table results are unioned into one small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.revenue import REVENUE_TYPE, line_revenue
from salesmart.functions.text import MISSING_TOKENS, null_if_missing
from salesmart.operators.joins import left_lookup
from salesmart.operators.running import prior_max_by_key
from salesmart.schemas import RELATIONS, TABLES

# Places over which the lines of one track are dealt when they are matched.
TRACK_SHARES = 32


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(agg_row: DataFrame, table: str, pairs: list[tuple[str, str]]):
    """Turn a one-row aggregate with one column per check into rows."""
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(alias).cast("bigint").alias("violations"),
        )
        for col, alias in pairs
    ]
    return agg_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared NOT NULL (primary-key) column; zeros included."""
    out = []
    for spec in TABLES.values():
        aliases = [(k, f"c{i}") for i, k in enumerate(spec.key)]
        agg = tables[spec.name].agg(
            *[F.count_if(F.col(k).isNull()).alias(a) for k, a in aliases]
        )
        out.append(_unpivot_counts(agg, spec.name, aliases))
    return _union(out)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL primary-key value held by two or more rows, with its copy count."""
    out = []
    for spec in TABLES.values():
        df = tables[spec.name]
        keys = list(spec.key)
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        dup = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        dup = dup.where(F.col("copies") > 1)
        key_text = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
        out.append(
            dup.select(
                F.lit(spec.name).alias("table_name"),
                key_text.alias("key_value"),
                F.col("copies").cast("bigint").alias("copies"),
            )
        )
    return _union(out)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan references per declared relation (NULL references are not orphans).

    Each table is read once and names its keys for every relation it takes part in, as
    a reference or as a parent.  One aggregation per relation and key then tells
    references without a parent; a key that many rows name collapses before it.
    """
    named = []
    for spec in TABLES.values():
        keys = [
            F.struct(F.lit(i).alias("relation"), F.col(column).cast("bigint").alias("k"), F.lit(n).cast("bigint").alias("references"))
            for i, rel in enumerate(RELATIONS)
            for table, column, n in ((rel.child_table, rel.child_column, 1), (rel.parent_table, rel.parent_column, 0))
            if table == spec.name
        ]
        if keys:
            named.append(tables[spec.name].select(F.explode(F.array(*keys)).alias("r")).select("r.*"))
    found = _union(named).where(F.col("k").isNotNull()).groupBy("relation", "k")
    found = found.agg(F.sum("references").alias("n"), F.min("references").alias("least"))
    orphans = found.where("least > 0").groupBy("relation").agg(F.sum("n").alias("orphans"))
    declared = [
        F.struct(
            F.lit(i).alias("relation"),
            F.lit(rel.child_table).alias("child_table"),
            F.lit(rel.child_column).alias("child_column"),
            F.lit(rel.parent_table).alias("parent_table"),
        )
        for i, rel in enumerate(RELATIONS)
    ]
    relations = orphans.sparkSession.range(1).select(F.explode(F.array(*declared)).alias("r")).select("r.*")
    return relations.join(orphans, "relation", "left").select(
        "child_table", "child_column", "parent_table", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans")
    )


def check_column_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer (in characters) than their declared length, per column."""
    out = []
    for spec in TABLES.values():
        cols = spec.text_columns
        if not cols:
            continue
        aliases = [(c.name, f"c{i}") for i, c in enumerate(cols)]
        agg = tables[spec.name].agg(
            *[
                F.count_if(F.char_length(F.col(c.name)) > c.max_length).alias(a)
                for c, (_, a) in zip(cols, aliases)
            ]
        )
        rows = [
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.max_length).cast("int").alias("max_length"),
                F.col(a).cast("bigint").alias("violations"),
            )
            for c, (_, a) in zip(cols, aliases)
        ]
        out.append(agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return _union(out)


def invoice_total_reconciliation(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices whose billed Total differs from the sum of their (distinct) lines.

    The whole-row distinct runs as a partial aggregate before its shuffle, so
    even a very large group of identical copies collapses map-side.
    """
    lines = invoice_line.where(F.col("InvoiceId").isNotNull()).distinct()
    sums = lines.groupBy("InvoiceId").agg(
        F.sum(line_revenue()).cast(REVENUE_TYPE).alias("LinesTotal")
    )
    inv = invoice.distinct().select("InvoiceId", "Total")
    df = left_lookup(inv, sums, "InvoiceId", "InvoiceId", {"LinesTotal": "LinesTotal"})
    bad = F.col("Total").isNull() | F.col("LinesTotal").isNull() | (
        F.col("Total") != F.col("LinesTotal")
    )
    return df.where(bad).select(
        "InvoiceId", "Total", "LinesTotal",
        (F.col("Total") - F.col("LinesTotal")).cast(REVENUE_TYPE).alias("Difference"),
    )


def duplicate_invoice_lines(invoice_line: DataFrame) -> DataFrame:
    """Line ids delivered more than once, and whether all copies are identical.

    One aggregation per id: all copies are equal exactly when the smallest and
    the largest row (compared as structs, NULLs equal) coincide.
    """
    others = [c for c in invoice_line.columns if c != "InvoiceLineId"]
    row = F.struct(*others)
    per_id = invoice_line.where(F.col("InvoiceLineId").isNotNull()).groupBy("InvoiceLineId").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    return per_id.where(F.col("copies") > 1).select(
        "InvoiceLineId", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def customer_key_conflicts(customer: DataFrame) -> DataFrame:
    """Customer ids stored more than once: copies, distinct versions, changed columns.

    Rows are first collapsed to distinct versions with a count; a column
    disagrees within an id when its min and max differ or when some but not
    all versions hold NULL, which needs no per-id collection of values.
    """
    cols = customer.columns
    # Counting versions first collapses exact copies map-side, however many.
    versions = customer.where(F.col("CustomerId").isNotNull()).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("__n")
    )
    aggs = [F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count(c).alias(f"__cnt_{c}")]
    per_id = versions.groupBy("CustomerId").agg(*aggs).where(F.col("copies") > 1)
    changed = [
        F.when(
            ~F.col(f"__min_{c}").eqNullSafe(F.col(f"__max_{c}"))
            | ((F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in cols
    ]
    return per_id.select(
        "CustomerId", "copies", "versions",
        F.array_sort(F.filter(F.array(*changed), lambda x: x.isNotNull())).alias(
            "changed_columns"
        ),
    )


def line_problems(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame) -> DataFrame:
    """Each invoice line (repeats kept) with the sorted list of its problem codes.

    Known invoice ids are reduced to distinct keys before the match, so each line
    meets at most one row.  One track can hold a large share of all lines: the lines'
    distinct track ids are checked first, and only the unknown ones are matched to the
    lines, each id dealt over ``TRACK_SHARES`` places.
    """
    inv_ids = invoice.select(F.col("InvoiceId").alias("k")).where(F.col("k").isNotNull()).distinct()
    named = invoice_line.select(F.col("TrackId").alias("k")).where(F.col("k").isNotNull()).distinct()
    unknown = named.join(track.select(F.col("TrackId").alias("k")), "k", "left_anti").select(
        F.col("k").alias("__track"),
        F.explode(F.sequence(F.lit(0), F.lit(TRACK_SHARES - 1))).alias("__share"),
    )
    inv_ids = inv_ids.withColumn("v", F.lit(True))
    cols = ["InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity"]
    df = left_lookup(invoice_line.select(*cols), inv_ids, "InvoiceId", "k", {"__inv": "v"})
    share = F.pmod(F.xxhash64("InvoiceLineId", "InvoiceId"), F.lit(TRACK_SHARES))
    df = df.join(
        unknown, (F.col("TrackId") == F.col("__track")) & (share == F.col("__share")), "left"
    )
    codes = F.array(
        F.when(F.col("InvoiceId").isNull(), F.lit("no_invoice_id")),
        F.when(F.col("InvoiceId").isNotNull() & F.col("__inv").isNull(), F.lit("unknown_invoice")),
        F.when(F.col("TrackId").isNull(), F.lit("no_track_id")),
        F.when(F.col("__track").isNotNull(), F.lit("unknown_track")),
        F.when(F.col("Quantity").isNull(), F.lit("no_quantity")),
        F.when(F.col("UnitPrice").isNull(), F.lit("no_price")),
    )
    problems = F.array_sort(F.filter(codes, lambda x: x.isNotNull()))
    return df.select(*cols, problems.alias("problems"))


def split_clean_and_quarantine(lines_with_problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines without the problems column, lines with at least one problem)."""
    clean = lines_with_problems.where(F.size("problems") == 0).drop("problems")
    quarantine = lines_with_problems.where(F.size("problems") > 0)
    return clean, quarantine


def late_invoices(invoice: DataFrame, tolerance_seconds: int = 86_400) -> DataFrame:
    """Invoices dated more than ``tolerance_seconds`` before the latest earlier-id invoice."""
    inv = invoice.where(F.col("InvoiceDate").isNotNull()).select("InvoiceId", "InvoiceDate")
    inv = inv.where(F.col("InvoiceId").isNotNull()).distinct()
    per_id = inv.groupBy("InvoiceId").agg(F.max("InvoiceDate").alias("d"))
    prior = prior_max_by_key(per_id, "InvoiceId", "d", "PriorMax")
    df = inv.join(prior.select("InvoiceId", "PriorMax"), "InvoiceId")
    lag = F.timestamp_diff("SECOND", F.col("InvoiceDate"), F.col("PriorMax"))
    late = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("PriorMax")) > (
        tolerance_seconds * 1_000_000
    )
    return df.where(late).select(
        "InvoiceId", "InvoiceDate", "PriorMax", lag.cast("bigint").alias("LagSeconds")
    )


def album_title_namesakes(album: DataFrame) -> DataFrame:
    """Album titles held by two or more distinct album ids."""
    df = album.where(F.col("Title").isNotNull()).groupBy("Title").agg(
        F.countDistinct("AlbumId").alias("Albums"), F.countDistinct("ArtistId").alias("Artists")
    )
    return df.where(F.col("Albums") >= 2)


def clean_missing_values(df: DataFrame, spec_name: str = "store_customer", tokens=MISSING_TOKENS) -> DataFrame:
    """Turn blank text and missing-value tokens into real NULLs in every text column.

    Row count, column names, types and order are unchanged; values that are
    neither blank nor a token keep their spaces and case.  Idempotent.
    """
    text = {c.name for c in TABLES[spec_name].text_columns}
    return df.select(
        *[null_if_missing(F.col(c), tokens).alias(c) if c in text else F.col(c) for c in df.columns]
    )
