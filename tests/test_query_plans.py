"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tallyline.queries.catalog import QUERIES


def get_final_plan(spark, name, data_dir, capsys):
    """Run the query and return its executed plan, without the initial plans replaced by AQE."""
    result = QUERIES[name](spark, data_dir)
    result.collect()
    result.explain("formatted")
    plan = capsys.readouterr().out
    return re.sub(r"\+- == Initial Plan ==.*?\n\n", "\n", plan, flags=re.DOTALL)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("ads_daily_stats", "date event ad_id campaign_union_id"),
        ("ads_top_ctr", "event ad_id"),
        ("ads_ctr_summary_all", "event ad_id"),
        ("ads_ctr_summary_valid", "event ad_id"),
        ("ads_ctr_by_video", "event ad_id has_video"),
        ("ads_ctr_quantile", "date event ad_id"),
        ("ads_spike_attribution", "date event ad_id"),
        ("ads_daily_revenue", "date event ad_cost_type ad_cost"),
        ("ads_first_event_click", "time event ad_id"),
        ("ads_excess_click_patterns", "event platform ad_id ad_cost_type has_video"),
        (
            "ads_excess_clicks_by_attribute",
            "event ad_id campaign_union_id ad_cost target_audience_count",
        ),
        ("ads_heavy_hitters_approx", "date ad_id"),
        ("trips_describe", "trip_miles trip_total"),
        ("trips_top_taxis", "taxi_id"),
        ("trips_by_hour", "trip_start_timestamp"),
    ],
)
def test_query_uses_single_pruned_scan_and_stays_in_jvm(
    spark, sample_dir, capsys, name, columns
):
    plan = get_final_plan(spark, name, sample_dir, capsys)
    assert len(re.findall(r"Scan parquet +\(\d+\)", plan)) == 1
    assert (
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
        == columns.split()
    )
    assert not re.search(
        r"Python|Cartesian|NestedLoop|collect_list|collect_set|\bpercentile\(", plan
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("ads_ctr_quantile", "EqualTo(date,2019-04-04)"),
        ("ads_spike_attribution", "In(date, [2019-04-04,2019-04-05])"),
        ("trips_mean_cash_total", "EqualTo(payment_type,Cash)"),
        ("ads_top_ad_days", "TakeOrderedAndProject"),
        ("trips_longest", "TakeOrderedAndProject"),
    ],
)
def test_filters_are_pushed_down_and_top_n_avoids_full_sort(
    spark, sample_dir, capsys, name, step
):
    assert step in get_final_plan(spark, name, sample_dir, capsys)
