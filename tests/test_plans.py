"""Physical plans stay JVM-side, avoid Cartesian products, and push work down."""

from __future__ import annotations

import pytest

from salesmart import jobs

from tablesupport import data_dir

REPORTS = ["top_albums", "top_artists", "top_artist_tracks", "album_track_revenue",
           "monthly_album_revenue", "top_tracks_per_artist", "revenue_by_genre",
           "customer_lifetime_summary", "genre_mix_by_country"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


@pytest.mark.parametrize("name", ["top_albums", "top_artists", "top_artist_tracks"])
def test_top_k_without_global_sort(spark, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_rank_filter_limits_before_shuffle(spark):
    plan = _plan(jobs.top_tracks_per_artist(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_track_totals_aggregate_before_track_join(spark):
    df = jobs.top_albums(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # the per-track partial sum sits below the join to the track dimension
    assert plan.index("Join Inner") < plan.rindex("Aggregate [TrackId")


def test_recommended_settings_leave_broadcasts_to_runtime_sizes(spark):
    from salesmart.plans.star import StarModel
    from salesmart.session import RECOMMENDED_CONF, apply_recommended_conf

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    apply_recommended_conf(spark)
    try:
        fact = StarModel.read(spark, data_dir("sf0.001")).fact_sales
        initial = fact._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" not in initial
        assert "SortMergeJoin" in initial
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
