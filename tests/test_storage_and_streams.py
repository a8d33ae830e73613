"""Stored tables survive reruns and restarts; merges and streams are exactly-once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import storage
from salesmart.plans.staging import STAR_TABLES, build_star
from salesmart.plans.star import StarModel, fact_sales
from salesmart.plans.storage import drop_tables, register_external, table_exists
from salesmart.plans.upsert import merge_by_key, store_keyed
from salesmart.schemas import TABLES
from salesmart.sources.tables import read_table

from tablesupport import bag, data_dir


def _stage(spark, folder, db, location):
    for name in TABLES:
        register_external(spark, db, location, name, f"{folder}/{name}.parquet")


def test_star_build_rerun_and_restart(spark, scratch):
    folder = data_dir("odd")
    _stage(spark, folder, "t_stage", f"{scratch}/stage")
    first = {r[0]: r[1] for r in build_star(spark, "t_stage", "t_star", f"{scratch}/star").collect()}
    assert not any(table_exists(spark, "t_stage", n) for n in TABLES)
    snapshot = {n: bag(spark.table(f"t_star.{n}").collect()) for n in STAR_TABLES}
    m = StarModel.read(spark, folder)
    assert first["fact_sales"] == m.fact_sales.count()
    # A stop part-way through dropping staging: the rerun only finishes the drops.
    _stage(spark, folder, "t_stage", f"{scratch}/stage")
    drop_tables(spark, "t_stage", ["artist", "album"])
    again = {r[0]: r[1] for r in build_star(spark, "t_stage", "t_star", f"{scratch}/star").collect()}
    assert again == first
    # A full rerun from complete staging rebuilds identical tables.
    _stage(spark, folder, "t_stage", f"{scratch}/stage")
    build_star(spark, "t_stage", "t_star", f"{scratch}/star")
    assert {n: bag(spark.table(f"t_star.{n}").collect()) for n in STAR_TABLES} == snapshot


def test_a_stop_between_writing_and_naming_leaves_no_other_table(spark, scratch, monkeypatch):
    _stage(spark, data_dir("odd"), "u_stage", f"{scratch}/stage")
    named, inner = [], storage.name_files

    def stopping(spark, database, name, *rest):
        named.append(name)
        if len(named) > 2:
            raise RuntimeError("stopped for the test")
        return inner(spark, database, name, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(storage, "name_files", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            build_star(spark, "u_stage", "u_star", f"{scratch}/star", parallel=1)
    assert {t.name for t in spark.catalog.listTables("u_star")} == set(named[:2])
    counts = {r[0]: r[1] for r in build_star(spark, "u_stage", "u_star", f"{scratch}/star").collect()}
    assert {t.name for t in spark.catalog.listTables("u_star")} == set(STAR_TABLES) == set(counts)

    # Stopped again while the star is stored anew: readers still find all six.
    _stage(spark, data_dir("odd"), "u_stage", f"{scratch}/stage")
    named.clear()
    with monkeypatch.context() as patched:
        patched.setattr(storage, "name_files", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            build_star(spark, "u_stage", "u_star", f"{scratch}/star", parallel=1)
    assert {n: spark.table(f"u_star.{n}").count() for n in STAR_TABLES} == counts


def test_upsert_merges_by_line_id(spark, scratch):
    t = StarModel.read(spark, data_dir("odd")).tables
    facts = lambda lines: fact_sales(lines, t["invoice"], t["store_customer"], t["employee"])
    batch1 = facts(t["invoice_line"].where(F.col("InvoiceLineId") % 2 == 0))
    batch2 = facts(t["invoice_line"])
    store_keyed(spark, batch1, "t_upsert", "fact", scratch)
    once = merge_by_key(spark, batch2, "t_upsert", "fact", scratch)
    first = bag(once.collect())
    distinct_ids = t["invoice_line"].select("InvoiceLineId").distinct().count()
    assert once.count() == distinct_ids
    assert once.select("InvoiceLineId").distinct().count() == distinct_ids
    again = merge_by_key(spark, batch1, "t_upsert", "fact", scratch)
    assert bag(again.collect()) == first


def _feed(spark, folder, df, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_stored_star_rebuilds_when_sources_change(spark, scratch):
    from salesmart import jobs

    src = data_dir("sf0.001")
    for name in TABLES:
        read_table(spark, src, name).write.parquet(f"{scratch}/{name}.parquet")
    before = {r["Year"]: r["TotalRevenue"] for r in jobs.revenue_trend_yearly(spark, scratch).collect()}
    again = {r["Year"]: r["TotalRevenue"] for r in jobs.revenue_trend_yearly(spark, scratch).collect()}
    assert again == before
    # A new delivery of lines: one more copy of every line of the first invoice.
    lines = read_table(spark, scratch, "invoice_line")
    first = lines.where(F.col("InvoiceId") == lines.agg(F.min("InvoiceId")).first()[0])
    added = first.collect()
    first.write.mode("append").parquet(f"{scratch}/invoice_line.parquet")
    after = {r["Year"]: r["TotalRevenue"] for r in jobs.revenue_trend_yearly(spark, scratch).collect()}
    assert after != before
    assert sum(after.values()) - sum(before.values()) == sum(
        (r["Quantity"] * r["UnitPrice"]) for r in added if r["Quantity"] is not None and r["UnitPrice"] is not None
    )


def test_stored_fact_spreads_lines_without_invoice_over_buckets(spark):
    from salesmart.plans.mart import DATE_BUCKET, stored_star

    m = stored_star(spark, data_dir("odd"))
    orphans = m.fact_sales.where(F.col("Date_dim_idDate_dim").isNull())
    assert orphans.count() > 20
    files = orphans.select(F.input_file_name().alias("f")).distinct().count()
    assert files > 1
    keyed = m.fact_sales.where(F.col("Date_dim_idDate_dim").isNotNull())
    assert keyed.where(F.col(DATE_BUCKET) != F.col("Date_dim_idDate_dim")).count() == 0


def test_a_report_stores_only_the_tables_it_reads(spark, scratch):
    from salesmart.plans.mart import stored_star

    for name in TABLES:
        read_table(spark, data_dir("odd"), name).write.parquet(f"{scratch}/{name}.parquet")
    model = stored_star(spark, scratch)
    found = bag(model.dated_sales.select("InvoiceLineId", "Year").collect())
    database = next(d.name for d in spark.catalog.listDatabases() if scratch.rpartition("-")[2].lower() in d.name)
    assert {t.name for t in spark.catalog.listTables(database)} == {"fact_sales", "dim_date"}
    assert found == bag(StarModel.read(spark, scratch).dated_sales.select("InvoiceLineId", "Year").collect())


def test_readers_keep_their_star_while_a_new_one_is_stored(spark, scratch):
    from salesmart.plans.mart import stored_star

    for name in TABLES:
        read_table(spark, data_dir("odd"), name).write.parquet(f"{scratch}/{name}.parquet")
    old = stored_star(spark, scratch).fact_sales
    before = bag(old.collect())
    read_table(spark, scratch, "invoice_line").limit(5).write.mode("append").parquet(
        f"{scratch}/invoice_line.parquet")
    assert stored_star(spark, scratch).fact_sales.count() == sum(before.values()) + 5
    assert bag(old.collect()) == before


def test_a_table_can_be_stored_from_itself(spark, scratch):
    from salesmart.plans.storage import store_table

    store_table(spark, spark.range(5), "t_versions", "numbers", scratch)
    old = spark.table("t_versions.numbers")
    store_table(spark, old.where("id > 2"), "t_versions", "numbers", scratch)
    assert old.count() == 5 and spark.table("t_versions.numbers").count() == 2


def test_larger_input_gets_more_buckets(spark):
    from salesmart.plans.mart import bucket_count

    assert bucket_count(spark, 1000) == 8
    assert bucket_count(spark, 10 * 2**30) == 1280
    assert bucket_count(spark, 10**17) == 100_000


def test_shuffles_start_with_more_partitions_for_larger_tables(spark):
    from salesmart.session import spread_shuffles

    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    try:
        spread_shuffles(spark, 1000)
        assert spark.conf.get(setting, None) is None
        spread_shuffles(spark, 2**30)
        spread_shuffles(spark, 1000)
        assert spark.conf.get(setting) == "128"
    finally:
        spark.conf.unset(setting)


def test_shuffled_rows_of_ids_are_joined_to_small_tasks_only(spark):
    from salesmart.session import ADVISED, spread_shuffles

    before = spark.conf.get(ADVISED, None)
    try:
        spark.conf.unset(ADVISED)
        spread_shuffles(spark, 1000)
        assert spark.conf.get(ADVISED) == "16MB"
        spark.conf.set(ADVISED, "5MB")
        spread_shuffles(spark, 1000)
        assert spark.conf.get(ADVISED) == "5MB"
    finally:
        spark.conf.unset(ADVISED)
        if before:
            spark.conf.set(ADVISED, before)
