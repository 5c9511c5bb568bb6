"""Standalone operator jobs agree with the models and suites that compose them."""

import os

import pytest

from ridelake.jobs import operators as ops
from ridelake.jobs import layers, quality
from ridelake.jobs.common import models


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_check_operators_agree_with_raw_suite(spark, odd):
    suite = {(r.table_name, r.check_name, r.column_name): r.failures
             for r in quality.raw_check_suite(spark, odd).collect()}
    unique = {r.table_name: 0 for r in ops.check_unique(spark, odd).select("table_name").collect()}
    for r in ops.check_unique(spark, odd).groupBy("table_name").count().collect():
        unique[r.table_name] = r["count"]
    for (table, check, _), failures in suite.items():
        if check == "unique":
            assert unique.get(table, 0) == failures
    accepted = {(r.table_name, r.column_name): r["count"]
                for r in ops.check_accepted_values(spark, odd).groupBy("table_name", "column_name").count().collect()}
    for (table, check, column), failures in suite.items():
        if check == "accepted_values":
            assert accepted.get((table, column), 0) == failures
    rel = {(r.table_name, r.column_name): r["count"]
           for r in ops.check_relationships(spark, odd).groupBy("table_name", "column_name").count().collect()}
    for (table, check, column), failures in suite.items():
        if check == "relationships":
            assert rel.get((table, column), 0) == failures


def test_aggregate_operators_agree_with_models(spark, sf001):
    graph = models(spark, sf001)
    rollup = graph.int_payments
    assert _bag(ops.agg_count_if(spark, sf001)) == _bag(
        rollup.select("trip_id", "successful_payments", "failed_payments"))
    assert _bag(ops.agg_conditional_sum(spark, sf001)) == _bag(rollup.select("trip_id", "net_revenue"))
    assert _bag(ops.agg_multiplicity_flag(spark, sf001)) == _bag(
        rollup.select("trip_id", "duplicate_payment_flag"))
    metrics = graph.int_driver_metrics.where("driver_lifetime_trips > 0")
    avg = {r.driver_id: r.avg_trip_value for r in ops.agg_avg(spark, sf001).collect()}
    for r in metrics.collect():
        assert avg[r.driver_id] == r.avg_trip_value
    assert _bag(ops.dedup_keep_first_job(spark, sf001)) == _bag(graph.stg_trips)
    assert _bag(ops.top_k(spark, sf001)) == _bag(layers.top_drivers_by_revenue(spark, sf001))


def test_check_not_null_rows_match_suite(spark, odd):
    suite = {r.column_name: r.failures for r in quality.staging_check_suite(spark, odd).collect()
             if r.table_name == "stg_trips" and r.check_name == "not_null"}
    got = {r.column_name: r["count"] for r in ops.check_not_null(spark, odd).groupBy("column_name").count().collect()}
    for column, failures in suite.items():
        assert got.get(column, 0) == failures


OPERATOR_QUERIES = {
    "agg_count": ops.agg_count, "agg_sum": ops.agg_sum, "agg_min_max": ops.agg_min_max,
    "agg_count_distinct": ops.agg_count_distinct, "agg_count_if": ops.agg_count_if,
    "agg_conditional_sum": ops.agg_conditional_sum, "agg_multiplicity_flag": ops.agg_multiplicity_flag,
    "decimal_subtract": ops.decimal_subtract, "calculate_net_revenue": ops.calculate_net_revenue,
    "timestamp_diff_minutes": ops.timestamp_diff_minutes, "yn_flag": ops.yn_flag_job,
    "format_timestamp": ops.format_timestamp, "valid_key_filter": ops.valid_key_filter_job,
    "typed_projection": ops.typed_projection_job, "group_by": ops.group_by,
    "fact_dim_join": ops.fact_dim_join, "filtered_left_join": ops.filtered_left_join,
    "conjunctive_filter": ops.conjunctive_filter, "check_not_null": ops.check_not_null,
    "check_unique": ops.check_unique, "check_accepted_values": ops.check_accepted_values,
    "check_relationships": ops.check_relationships, "check_suite": ops.check_suite,
}
