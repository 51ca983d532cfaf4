"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql.functions import col, expr

from moodmix.operators import search as search_operators
from moodmix.operators import weather as weather_operators
from moodmix.operators.joins import join_lookup, materialize_for_joins
from moodmix.plans import forecasts, loading, search, weather
from moodmix.plans.weather_sql import CURRENT_CONDITIONS
from moodmix.scratch import materialize
from moodmix.sources.inputs import READINGS, REQUESTS, SEARCH_PAYLOADS
from moodmix.sources.responses import SEARCH_BODY_SCHEMA, read_search_hits
from moodmix.sources.store import Store
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
    with_settings,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_profile_hours_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        weather_operators.profile_hours(READINGS.read(spark, sample_dir))
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("data", ["awkward_dir", "larger_dir"])
def test_rankings_apply_window_group_limit_before_shuffle(request, spark, data):
    for job in (weather.latest_readings, search.top_hits_per_genre):
        plan = get_physical_plan(job(spark, request.getfixturevalue(data)))
        assert plan.count("Exchange") == 1
        pre_shuffle_plan = plan.partition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_filters_and_projections_are_pushed_down_and_bodies_parsed_once(
    spark, larger_dir
):
    plan = get_physical_plan(
        forecasts.hourly_forecast_for_date(spark, larger_dir), "formatted"
    )
    assert "EqualTo(kind,hourly)" in plan and "request_id" not in plan
    assert plan.count("StructField(temperature_2m,ArrayType(Double") == 1
    # The only other parse of these fields is a fallback for bodies that don't match the first schema.
    (fallback_parse,) = (
        line for line in plan.splitlines() if "(temperature_2m,ArrayType(String" in line
    )
    assert (
        plan.count("StructField(temperature_2m") == 2
        and "if (((isnull(bare" in fallback_parse
    )
    assert "visibility" not in get_physical_plan(
        weather.daily_summary(spark, larger_dir), "formatted"
    )


def test_current_weather_parses_only_required_fields_without_lambdas(
    spark, awkward_dir
):
    plan = get_physical_plan(weather.current_weather(spark, awkward_dir), "formatted")
    assert "StructField(temperature_2m" in plan and "StructField(time," not in plan
    assert "lambdafunction" not in plan


def test_loading_parses_bodies_once_and_skips_processed_payloads(
    spark, awkward_dir, output_dir
):
    hits_df = loading.load_search_hits(spark, awkward_dir, output_dir)
    store = Store(spark, output_dir)
    payloads_df = SEARCH_PAYLOADS.read(spark, awkward_dir)
    valid_df, rejected_df = loading.parse_new_payloads(
        store, loading.SEARCH_HITS, payloads_df, SEARCH_BODY_SCHEMA
    )
    assert "from_json" not in get_physical_plan(
        read_search_hits(valid_df)
    ) + get_physical_plan(rejected_df)
    assert rejected_df.isEmpty() and valid_df.join(hits_df, "payload_id").isEmpty()


def test_top_up_uris_match_candidates_without_window_function(spark, awkward_dir):
    hits_df = read_search_hits(SEARCH_PAYLOADS.read_distinct(spark, awkward_dir))
    uris_df = search_operators.top_up_uris(hits_df)
    assert "Window" not in get_physical_plan(uris_df)
    assert_same_rows(
        uris_df, search_operators.top_up_candidates(hits_df).select(*uris_df.columns)
    )


def test_only_underfilled_pools_are_widened(spark, awkward_dir, monkeypatch):
    def spy_on_widen(pools_df, *args, widen=search_operators._widen):
        widened.extend(collect_sorted_tuples(pools_df))
        return widen(pools_df, *args)

    widened = []
    monkeypatch.setattr(search_operators, "_widen", spy_on_widen)
    pools = search.widen_underfilled_pools(spark, awkward_dir).collect()
    underfilled = sorted(
        pool[:2] for pool in pools if pool.n_rounds or not pool.is_filled
    )
    assert widened == underfilled and 0 < len(underfilled) < len(pools)


def test_join_lookup_enables_skew_join_for_hot_key(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id div 2 AS key")).count()
    skew_conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with with_settings(spark, skew_conf):
        plain_join_df = skewed_df.join(lookup_df, "key", "left")
        skew_join_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert set(plain_join_df.collect()) == set(skew_join_df.collect())
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_join_df)


def test_materialized_table_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100)
    with with_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "Broadcast" in get_physical_plan(
            join_lookup(df, materialize_for_joins(df), ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            join_lookup(df, materialize_for_joins(df, max_bytes=100), ["id"])
        )


def test_current_conditions_match_sql_when_requests_exceed_broadcast_limit(
    spark, awkward_dir
):
    requests_df = REQUESTS.read(spark, awkward_dir)
    readings_df = READINGS.read(spark, awkward_dir)
    expected = run_sql(CURRENT_CONDITIONS, awkward_dir)
    with with_settings(spark, NO_AUTO_BROADCAST_CONF):
        conditions_df = weather_operators.join_current_conditions(
            requests_df, readings_df, max_broadcast_requests=0
        )
        assert "Broadcast" not in get_physical_plan(conditions_df)
        assert_same_rows(conditions_df.select(*expected.column_names), expected)


def test_checkpoint_can_be_joined_to_its_source_with_aqe_disabled(spark):
    source_df = spark.range(3).withColumn("key", col("id"))
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            join_lookup(
                source_df, materialize(source_df.groupBy("id").count()), ["id"]
            ).count()
            == 3
        )
