"""Plan shapes that matter at scale: no Python evaluation, one JSON parse, pushed filters,
pruned scans, broadcast dimension joins, aggregates instead of windows over raw rows."""

import os

import pytest

from aerotrace.plans import facts, network, routes, snapshots
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_landing_scan_is_pruned_and_filtered(spark, folder):
    plan = plan_of(facts.flight_arrival_delays(spark, folder))
    assert "PushedFilters: [IsNotNull(flight_id)" in plan
    assert "current_location" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Window" not in plan


def test_report_reads_one_column(spark, folder):
    plan = plan_of(facts.delay_status_distribution(spark, folder))
    assert "ReadSchema: struct<delayed_status:string>" in plan


def test_airports_are_broadcast(spark, folder):
    plan = plan_of(routes.route_plans(spark, folder))
    assert plan.count("BroadcastHashJoin") == 2


def test_latest_state_is_an_aggregate(spark, folder):
    plan = plan_of(snapshots.latest_state_as_of(spark, folder))
    assert "Window" not in plan and "Aggregate" in plan


def test_observed_flights_are_exchanged_before_they_meet_the_polls(spark, folder):
    """Pairs of flights and polls outnumber both by far: every task makes its share, and none is sorted or sent on."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(routes.flight_position_estimates(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_NUM" in plan


def test_texts_of_a_flight_are_written_before_it_meets_the_polls(spark, folder):
    plan = routes.flight_snapshots(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("Generate explode", 1)
    assert " GMT" in before and " GMT" not in after


def test_positions_of_flights_are_never_exchanged_to_find_close_ones(spark, folder):
    plan = plan_of(routes.close_approach_pairs(spark, folder))
    assert "flight_schedule" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(_hour" in plan


def test_log_is_exchanged_once_for_the_states_at_polls(spark, folder):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(snapshots.position_at_instants_from_log(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
