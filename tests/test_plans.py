"""Physical plans have the shape the jobs are designed for."""

import pytest

from prepkit.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(queries.filter_active_users(spark, sf_small))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan
    assert "Exchange" not in plan


def test_grouping_aggregates_partially_before_the_shuffle(spark, sf_small):
    plan = _plan(queries.customer_totals(spark, sf_small))
    exchange = plan.index("Exchange")
    assert "partial_count" in plan[exchange:] and "partial_sum" in plan[exchange:]
    assert "ReadSchema: struct<user_id:string,purchase_amount:bigint>" in plan


def test_station_catalogue_is_broadcast(spark, sf_small):
    plan = _plan(queries.station_coordinate_drift(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dedupe_projects_before_the_shuffle(spark, sf_small):
    plan = _plan(queries.hourly_departures(spark, sf_small))
    assert "ReadSchema: struct<trip_id:bigint,starttime:string,start_station_id:bigint>" in plan
    assert "SortAggregate" not in plan


def test_words_are_split_without_a_function_call_for_each_word(spark, sf_small):
    for query in (queries.tokenize_punct, queries.word_count_by_file, queries.bigram_counts):
        assert "lambdafunction(NOT" not in _plan(query(spark, sf_small))


def test_top_k_is_not_a_global_sort(spark, sf_small):
    plan = _plan(queries.top_n_words(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", [
    "tokenize_punct", "word_count_by_file", "bigram_counts", "trip_distance", "station_daily_net_flow",
    "station_status_flatten", "api_fetch_failures", "customer_spend_rank", "late_purchase_arrivals",
])
def test_no_python_rows_in_the_plan(spark, sf_small, name):
    plan = _plan(getattr(queries, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
