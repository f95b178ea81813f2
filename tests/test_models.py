"""Predictive jobs checked on held-out data."""

import math
import os

import pytest
from pyspark.sql import functions as F

from aerotrace.functions.times import minutes_between, ntz_literal
from aerotrace.operators import landings, models
from aerotrace.plans import models as jobs
from aerotrace.plans.sqltext import iso_ts
from tests.conftest import data_root, register_views


def test_delay_classifier_beats_or_matches_majority_on_held_out_facts(spark):
    facts = spark.read.parquet(os.path.join(data_root(), "sf0.1", "flight_facts.parquet")).where(
        F.col("delayed_status").isin("on_time", "slightly_delayed", "too_late"))
    bucket = F.pmod(F.xxhash64("flight_id", "actual_landed_time"), F.lit(5))
    train, test = facts.where(bucket != 0), facts.where(bucket == 0)
    model = models.train_delay_classifier(train)
    scored = models.predict_delay_class(model, test)
    acc = scored.select(F.avg((F.col("predicted_status") == F.col("delayed_status")).cast("double"))).first()[0]
    majority = train.groupBy("delayed_status").count().orderBy(F.desc("count")).first()["delayed_status"]
    base = test.select(F.avg((F.col("delayed_status") == majority).cast("double"))).first()[0]
    assert acc >= base - 0.01


def _first_landings(spark, path):
    """First landings that come after the instant of the predictions."""
    return landings.arrival_delays(spark.read.parquet(f"{path}/snapshot_log.parquet")).where(
        F.col("actual_landed_time") > ntz_literal(jobs.AS_OF)).select("flight_id", "actual_landed_time", "scheduled_arrival_time", "delayed_status")


def test_delay_predictions_beat_the_shares_of_past_classes(spark):
    path = os.path.join(data_root(), "sf0.1")
    out = jobs.arrival_delay_model(spark, path)
    rows = out.join(_first_landings(spark, path).where("delayed_status is not null"), "flight_id").collect()
    assert len(rows) > 20
    facts = spark.read.parquet(f"{path}/flight_facts.parquet").where(F.col("actual_landed_time") < ntz_literal(jobs.AS_OF))
    label = F.regexp_replace("delayed_status", "slightly_late", "slightly_delayed").alias("label")
    past = {r.label: r["count"] for r in facts.where("delayed_status is not null").groupBy(label).count().collect()}
    loss = -sum(math.log(r[f"p_{r.delayed_status}"]) for r in rows) / len(rows)
    constant = -sum(math.log(past[r.delayed_status] / sum(past.values())) for r in rows) / len(rows)
    assert loss < 0.8 * constant, (loss, constant, len(rows))
    assert len({r.predicted_status for r in rows}) > 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_flights_in_the_air_get_predictions(spark, duck, folder):
    path = os.path.join(data_root(), folder)
    register_views(duck, path)
    flying = {r[0]: r[1] for r in duck.execute(f"""
        WITH l AS (SELECT *, max(observed_at) OVER (PARTITION BY flight_id) AS latest FROM snapshot_log
                   WHERE flight_id IS NOT NULL AND observed_at <= TIMESTAMP '{jobs.AS_OF}')
        SELECT DISTINCT flight_id, latest FROM l
        WHERE observed_at = latest AND flight_status = 'active' AND {iso_ts('actual_departure_time')} <= observed_at""").fetchall()}
    classes = jobs.arrival_delay_model(spark, path).collect()
    assert sorted(r.flight_id for r in classes) == sorted(flying) and flying
    for r in classes:
        shares = {"on_time": r.p_on_time, "slightly_delayed": r.p_slightly_delayed, "too_late": r.p_too_late}
        assert abs(sum(shares.values()) - 1) < 1e-9 and min(shares.values()) >= 0 and shares[r.predicted_status] == max(shares.values())
    times = jobs.landing_time_model(spark, path).collect()
    assert {r.flight_id: r.last_observed_at for r in times} == flying and len(times) == len(flying)
    assert all(r.predicted_landing_time >= r.last_observed_at for r in times)


def test_landing_predictions_beat_the_schedule(spark):
    path = os.path.join(data_root(), "sf0.1")
    j = jobs.landing_time_model(spark, path).join(_first_landings(spark, path), "flight_id").where("scheduled_arrival_time is not null")
    # medians: a first landing logged days late because the feed went silent is not a prediction error
    err = j.select(
        F.median(F.abs(minutes_between("predicted_landing_time", "actual_landed_time"))).alias("model"),
        F.median(F.abs(minutes_between("scheduled_arrival_time", "actual_landed_time"))).alias("schedule"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 20 and err.model < err.schedule, err
    assert err.model < 10.0, err
