"""Predictive jobs over the history: arrival delay class and landing time of flights in the air.

Both are anchored at an instant ``as_of``: they learn only from flights landed before it and
predict for flights that the log up to then last reports in the air, so the same job can be
backtested at any past instant.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.delays import DELAY_LABELS, LATE_MINUTES, SLIGHT_MINUTES
from aerotrace.functions.geo import haversine_km
from aerotrace.functions.times import MICROS_PER_HOUR, add_micros, hours_between, micros_between, minutes_between, ntz_literal, parse_iso_ntz
from aerotrace.operators.landings import first_landing

CATEGORICAL = ["airline", "departure_airport", "arrival_airport", "departure_delay_band"]
NUMERIC = ["departure_hour", "departure_weekday", "planned_hours"]


def _ts(c):
    """A time column that may be text (log) or typed (facts)."""
    return parse_iso_ntz(c)


def delay_features(rows: DataFrame) -> DataFrame:
    """Route, airline and schedule features: categorical ids, how late the flight left in bands of
    five minutes, departure hour, weekday and planned duration in hours (missing numbers as 0)."""
    dep = _ts("scheduled_departure_time")
    arr = _ts("scheduled_arrival_time")
    late = F.floor(minutes_between(_ts("actual_departure_time"), dep) / F.lit(5.0))
    return rows.select(
        "*",
        F.greatest(F.lit(-1), F.least(F.lit(9), late)).cast("string").alias("departure_delay_band"),
        F.coalesce(F.hour(dep), F.lit(0)).cast("double").alias("departure_hour"),
        F.coalesce(F.dayofweek(dep), F.lit(0)).cast("double").alias("departure_weekday"),
        F.coalesce(hours_between(arr, dep), F.lit(0.0)).alias("planned_hours"),
    ).fillna("?", subset=CATEGORICAL)


def in_the_air(snapshots: DataFrame, as_of, columns) -> DataFrame:
    """(flight_id, observed_at, ``columns``) of the flights that were last reported in the air: at
    their latest poll up to ``as_of``, some row is active and has left by then. How old that report
    is doesn't matter."""
    known = snapshots.where(F.col("flight_id").isNotNull() & (F.col("observed_at") <= ntz_literal(as_of)))
    flying = (F.col("flight_status") == F.lit("active")) & (_ts("actual_departure_time") <= F.col("observed_at"))
    # rows of one poll that say it flies are greater than the others
    latest = F.max(F.struct("observed_at", F.coalesce(flying, F.lit(False)).alias("flying"), F.struct(*columns).alias("row")))
    found = known.groupBy("flight_id").agg(latest.alias("latest")).where("latest.flying")
    return found.select("flight_id", "latest.observed_at", "latest.row.*")


def train_delay_classifier(facts: DataFrame, regs=(0.001, 0.01, 0.1), max_iter: int = 50):
    """Multinomial logistic regression of the delay class on :func:`delay_features`; the
    regularization is chosen among ``regs`` by log loss on a held-out quarter of the facts. The
    legacy label slightly_late counts as slightly_delayed."""
    status = F.when(F.col("delayed_status") == F.lit("slightly_late"), F.lit(DELAY_LABELS[1])).otherwise(F.col("delayed_status"))
    facts = facts.withColumn("delayed_status", status)
    labelled = delay_features(facts.where(F.col("delayed_status").isin(*DELAY_LABELS))).withColumn(
        "label",
        F.when(F.col("delayed_status") == DELAY_LABELS[0], 0.0)
        .when(F.col("delayed_status") == DELAY_LABELS[1], 1.0)
        .otherwise(2.0),
    )
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + NUMERIC, outputCol="features"),
    ]
    lr = LogisticRegression(family="multinomial", maxIter=max_iter)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    search = TrainValidationSplit(
        estimator=Pipeline(stages=stages + [lr]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        trainRatio=0.75,
        seed=17,
        parallelism=len(regs),
    )
    return search.fit(labelled).bestModel


def predict_delay_class(model, rows: DataFrame) -> DataFrame:
    """Predicted class and class probabilities for rows with the feature source columns."""
    scored = model.transform(delay_features(rows))
    probs = vector_to_array("probability")
    label = F.element_at(F.array(*[F.lit(x) for x in DELAY_LABELS]), F.col("prediction").cast("int") + 1)
    return scored.withColumn("predicted_status", label).withColumn("_p", probs).select(
        *[c for c in rows.columns], "predicted_status",
        *[F.col("_p")[i].alias(f"p_{name}") for i, name in enumerate(DELAY_LABELS)],
    )


def arrival_delay_predictions(facts: DataFrame, snapshots: DataFrame, as_of, least_share: float = 0.001) -> DataFrame:
    """Delay class predicted for every flight in the air at ``as_of``, by a model trained on
    facts landed before ``as_of``.

    A flight that hasn't landed by ``as_of`` can't land earlier, so classes that end before then
    keep only ``least_share`` of their probability."""
    limit = ntz_literal(as_of)
    model = train_delay_classifier(facts.where(F.col("actual_landed_time") < limit))
    flying = in_the_air(snapshots, as_of, [
        "airline", "departure_airport", "arrival_airport", "scheduled_departure_time", "actual_departure_time", "scheduled_arrival_time",
    ])
    late = minutes_between(limit, _ts("scheduled_arrival_time"))
    past = [late >= SLIGHT_MINUTES, late >= LATE_MINUTES, F.lit(False)]
    scored = predict_delay_class(model, flying)
    # the last class stays possible, so the sum is above 0 even if the model rules it out
    weights = [F.greatest(F.col(f"p_{n}"), F.lit(1e-9)) * F.when(over, F.lit(least_share)).otherwise(F.lit(1.0)) for n, over in zip(DELAY_LABELS, past)]
    total = sum(weights[1:], weights[0])
    shares = scored.select("flight_id", *[(w / total).alias(f"p_{n}") for n, w in zip(DELAY_LABELS, weights)])
    likeliest = F.greatest(*[f"p_{n}" for n in DELAY_LABELS])
    status = F.coalesce(*[F.when(F.col(f"p_{n}") == likeliest, F.lit(n)) for n in DELAY_LABELS])
    return shares.select("flight_id", status.alias("predicted_status"), *[f"p_{n}" for n in DELAY_LABELS])


def route_offsets(snapshots: DataFrame, plans: DataFrame, as_of, prior_weight: float = 3.0) -> DataFrame:
    """Per route (origin_id, destination_id): how much later than planned flights landed before
    ``as_of`` were first logged as landed, in minutes. The route median is shrunk toward the
    median of all routes with weight ``prior_weight``, so a route with few landings (or one
    whose landing was logged late because the feed went silent) moves little."""
    limit = ntz_literal(as_of)
    landed = first_landing(snapshots.where(F.col("observed_at") <= limit), ["observed_at"]).where(F.col("landed_at") < limit)
    late = landed.join(plans, "flight_id").select(
        "origin_id", "destination_id", (micros_between("landed_at", "landing") / F.lit(60_000_000.0)).alias("_late")
    )
    overall = late.agg(F.percentile_approx("_late", 0.5, 1000).alias("_prior")).withColumn("_one", F.lit(1))
    per_route = late.groupBy("origin_id", "destination_id").agg(
        F.percentile_approx("_late", 0.5, 1000).alias("_median"), F.count(F.lit(1)).alias("past_landings")
    )
    return per_route.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one").select(  # one-row prior
        "origin_id",
        "destination_id",
        "past_landings",
        ((F.col("_median") * F.col("past_landings") + F.col("_prior") * F.lit(prior_weight))
         / (F.col("past_landings") + F.lit(prior_weight))).alias("offset_minutes"),
    )


def landing_time_predictions(snapshots: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Predicted landing of every flight in the air at ``as_of``: the remaining distance (route
    length minus distance flown, both as the flight last reported them) at its reported cruise
    speed, plus how late the route's past landings were logged (see :func:`route_offsets`).

    Route length and speed fall back to the schedule's plan where the report lacks them, and the
    whole to the scheduled arrival. As no landing is known at ``as_of``, none is predicted before it."""
    flying = in_the_air(snapshots, as_of, ["distance_travelled_km", "speed", "lat", "lon", "dest_lat", "dest_lon", "scheduled_arrival_time"]).select(
        "flight_id", "observed_at", "distance_travelled_km", F.col("speed").alias("_reported_speed"),
        haversine_km("lat", "lon", "dest_lat", "dest_lon").alias("_reported_km"), _ts("scheduled_arrival_time").alias("_scheduled"),
    )
    offsets = route_offsets(snapshots, plans, as_of)
    j = flying.join(plans, "flight_id", "left").join(offsets, ["origin_id", "destination_id"], "left")
    length = F.coalesce(F.col("_reported_km"), F.col("distance_km"))
    speed = F.coalesce(F.when(F.col("_reported_speed") > 0, F.col("_reported_speed")), F.col("speed"))
    remaining = F.greatest(length - F.coalesce(F.col("distance_travelled_km"), F.lit(0.0)), F.lit(0.0))
    micros = remaining / speed * F.lit(float(MICROS_PER_HOUR)) + F.coalesce(F.col("offset_minutes"), F.lit(0.0)) * F.lit(60_000_000.0)
    expected = F.coalesce(add_micros("observed_at", F.round(micros)), F.col("_scheduled"))
    return j.select(
        "flight_id", F.col("observed_at").alias("last_observed_at"), F.greatest(expected, ntz_literal(as_of)).alias("predicted_landing_time")
    )
