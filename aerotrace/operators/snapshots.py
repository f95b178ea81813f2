"""Per-flight and per-poll analytics over the snapshot log.

The log is skewed: a flight the feed never drops can hold a large share of all rows. Per-flight
results therefore come from map-side-combined aggregates, and ordered scans along a flight's
track run per (flight, day) through :mod:`aerotrace.operators.sequences`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.geo import haversine_km
from aerotrace.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between, minutes_between, ntz_literal, parse_iso_ntz
from aerotrace.operators import sequences
from aerotrace.operators.landings import latest_per_key
from aerotrace.operators.routes import MAX_BROADCAST_INSTANTS, bounded_broadcast

LIVE_STATE_COLUMNS = [
    "observed_at",
    "airline",
    "flight_status",
    "departure_city",
    "arrival_city",
    "current_location",
    "current_speed_km_h",
    "current_altitude_m",
    "direction",
    "distance_travelled_km",
]


def keyed(snapshots: DataFrame) -> DataFrame:
    """Rows with both a flight_id and an observed_at."""
    return snapshots.where(F.col("flight_id").isNotNull() & F.col("observed_at").isNotNull())


def latest_state(snapshots: DataFrame, columns=LIVE_STATE_COLUMNS) -> DataFrame:
    """Per flight_id the row with the greatest observed_at (ties: any one); flights are never
    dropped. Columns are copied unchanged."""
    rows = keyed(snapshots)
    payload = [c for c in columns]
    return latest_per_key(rows, "flight_id", "observed_at", payload).select("flight_id", *columns)


def latest_state_as_of(snapshots: DataFrame, as_of, columns=LIVE_STATE_COLUMNS) -> DataFrame:
    """The live state of every flight as last reported at or before ``as_of``."""
    limit = ntz_literal(as_of)
    return latest_state(snapshots.where(F.col("observed_at") <= limit), columns)


def _num_text(c):
    """Whole numbers without a trailing '.0', others as Spark prints them; '?' when null."""
    return F.coalesce(
        F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string")), F.lit("?")
    )


def map_markers(latest: DataFrame) -> DataFrame:
    """One plain-text map marker per flight from its latest state."""
    label = F.concat_ws(
        " | ",
        F.coalesce(F.col("airline"), F.lit("?")),
        F.concat(F.coalesce(F.col("departure_city"), F.lit("?")), F.lit(" -> "), F.coalesce(F.col("arrival_city"), F.lit("?"))),
        F.concat(F.lit("Speed: "), _num_text(F.col("current_speed_km_h")), F.lit(" km/h")),
        F.concat(F.lit("Altitude: "), _num_text(F.col("current_altitude_m")), F.lit(" m")),
    )
    return latest.select(
        "flight_id",
        F.col("current_location.latitude").alias("latitude"),
        F.col("current_location.longitude").alias("longitude"),
        (F.col("direction") - F.lit(90.0)).alias("rotation_deg"),
        label.alias("label"),
    )


def flight_timeline(snapshots: DataFrame) -> DataFrame:
    """One summary row per flight: sightings, polls, first landing, maxima, final status."""
    rows = snapshots.where(F.col("flight_id").isNotNull())
    return rows.groupBy("flight_id").agg(
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.count_distinct("observed_at").alias("poll_count"),
        F.min(parse_iso_ntz("actual_landed_time")).alias("first_landed_at"),
        F.max("current_altitude_m").alias("max_altitude_m"),
        F.max("distance_travelled_km").alias("max_distance_km"),
        F.max(F.when(F.col("observed_at").isNotNull(), F.struct("observed_at", "flight_status")))["flight_status"].alias(
            "final_status"
        ),
    )


def landing_stamp_drift(snapshots: DataFrame) -> DataFrame:
    """How far each flight's landing stamp drifts across the polls that restamp it."""
    rows = snapshots.where(F.col("flight_id").isNotNull()).select(
        "flight_id", parse_iso_ntz("actual_landed_time").alias("stamp")
    ).where(F.col("stamp").isNotNull())
    return (
        rows.groupBy("flight_id")
        .agg(
            F.count_distinct("stamp").alias("stamp_count"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
        )
        .withColumn("drift_minutes", minutes_between("last_stamp", "first_stamp"))
    )


def distinct_sightings(snapshots: DataFrame, columns=()) -> DataFrame:
    """One row per distinct (flight_id, observed_at), both non-null; when copies differ in
    ``columns`` the smallest combination is kept."""
    rows = keyed(snapshots)
    if not columns:
        return rows.select("flight_id", "observed_at").distinct()
    best = F.min(F.struct(*[F.col(c) for c in columns])).alias("_r")
    return rows.groupBy("flight_id", "observed_at").agg(best).select("flight_id", "observed_at", "_r.*")


def stale_flights(snapshots: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Flights still reported more than ``min_hours`` after their first landing."""
    per_flight = (
        snapshots.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(
            F.min(parse_iso_ntz("actual_landed_time")).alias("first_landed_at"),
            F.max("observed_at").alias("last_seen"),
        )
        .where(F.col("first_landed_at").isNotNull() & F.col("last_seen").isNotNull())
        .where(micros_between("last_seen", "first_landed_at") > F.lit(int(min_hours * MICROS_PER_HOUR)))
    )
    polls = distinct_sightings(snapshots).join(per_flight.select("flight_id", "first_landed_at"), "flight_id")
    after = (
        polls.where(F.col("observed_at") > F.col("first_landed_at"))
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("polls_after_landing"))
    )
    return per_flight.join(after, "flight_id", "left").select(
        "flight_id",
        "first_landed_at",
        "last_seen",
        (micros_between("last_seen", "first_landed_at") / F.lit(float(MICROS_PER_HOUR))).alias("hours_after_landing"),
        F.coalesce(F.col("polls_after_landing"), F.lit(0)).cast("long").alias("polls_after_landing"),
    )


def status_regressions(snapshots: DataFrame) -> DataFrame:
    """Flights reported landed and then active again at a strictly later poll. Instants that
    carry both statuses count for neither."""
    s = F.col("flight_status")
    instants = (
        keyed(snapshots)
        .where(s.isin("active", "landed"))
        .groupBy("flight_id", "observed_at")
        .agg(
            F.max((s == F.lit("active")).cast("int")).alias("a"),
            F.max((s == F.lit("landed")).cast("int")).alias("l"),
        )
        .where(F.col("a") + F.col("l") == 1)
    )
    first_landed = instants.where(F.col("l") == 1).groupBy("flight_id").agg(
        F.min("observed_at").alias("first_landed_seen")
    )
    active = instants.where(F.col("a") == 1).select("flight_id", "observed_at")
    later = active.join(first_landed, "flight_id").where(F.col("observed_at") > F.col("first_landed_seen"))
    return later.groupBy("flight_id", "first_landed_seen").agg(
        F.max("observed_at").alias("last_active_after"),
        F.count(F.lit(1)).alias("regressions"),
    )


def track_segments(snapshots: DataFrame, max_gap_minutes: float = 30.0) -> DataFrame:
    """Continuous track segments per flight, split where the feed was silent for more than
    ``max_gap_minutes``."""
    sightings = distinct_sightings(snapshots).withColumn("_day", F.to_date("observed_at"))
    with_prev = sequences.previous_in_order(sightings, ["flight_id"], "_day", "observed_at", [])
    gap = micros_between("observed_at", "prev_observed_at")
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("prev_observed_at").isNull() | (gap > F.lit(int(max_gap_minutes * 60_000_000))), 1).otherwise(0),
    )
    numbered = sequences.running_sum(starts, ["flight_id"], "_day", ["observed_at"], "_start", "segment_no")
    return numbered.groupBy("flight_id", "segment_no").agg(
        F.min("observed_at").alias("segment_start"),
        F.max("observed_at").alias("segment_end"),
        F.count(F.lit(1)).alias("poll_count"),
    ).select("flight_id", F.col("segment_no").cast("int"), "segment_start", "segment_end", "poll_count")


def flight_positions(snapshots: DataFrame) -> DataFrame:
    """One position per flight and poll instant (lat, lon; the smallest if rows differ), with that of
    the poll before it (prev_observed_at, prev_lat, prev_lon; null for the first)."""
    located = snapshots.select(
        "flight_id", "observed_at", F.col("current_location.latitude").alias("lat"), F.col("current_location.longitude").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = distinct_sightings(located, ["lat", "lon"]).withColumn("_day", F.to_date("observed_at"))
    return sequences.previous_in_order(points, ["flight_id"], "_day", "observed_at", ["lat", "lon"])


def track_speed_anomalies(snapshots: DataFrame, max_speed_km_h: float = 1200.0) -> DataFrame:
    """Consecutive positions of a flight implying a ground speed above ``max_speed_km_h``."""
    pairs = flight_positions(snapshots)
    hours = micros_between("observed_at", "prev_observed_at") / F.lit(float(MICROS_PER_HOUR))
    dist = haversine_km("prev_lat", "prev_lon", "lat", "lon")
    return (
        pairs.where(F.col("prev_observed_at").isNotNull())
        .select(
            "flight_id",
            F.col("prev_observed_at").alias("from_observed_at"),
            F.col("observed_at").alias("to_observed_at"),
            dist.alias("distance_km"),
            (dist / hours).alias("implied_speed_km_h"),
        )
        .where(F.col("implied_speed_km_h") > F.lit(max_speed_km_h))
    )


def flight_trails(snapshots: DataFrame) -> DataFrame:
    """The path of every flight: its positions in time order, each with the instant it was first
    reported, their number and the length of the path. A position equal to the one before it is
    left out, so a flight that stands still adds one point however long it is reported. Rows from
    a reset clock (1970-01-01) are skipped.

    Points are compared and sorted by flight and day, and whole days are then put in order, so
    a flight that never leaves the feed doesn't gather its rows in one sort.
    """
    moves = flight_positions(snapshots.where(F.to_date("observed_at") != F.lit("1970-01-01").cast("date"))).where(
        F.col("prev_observed_at").isNull() | (F.col("lat") != F.col("prev_lat")) | (F.col("lon") != F.col("prev_lon"))
    )
    point = F.struct("observed_at", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    step = F.coalesce(haversine_km("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0))
    days = moves.groupBy("flight_id", "_day").agg(F.sum(step).alias("_km"), F.sort_array(F.collect_list(point)).alias("_path"))
    whole = F.sort_array(F.collect_list(F.struct("_day", "_path")))
    return (
        days.groupBy("flight_id")
        .agg(F.sum("_km").alias("length_km"), F.flatten(F.transform(whole, lambda d: d["_path"])).alias("path"))
        .select("flight_id", F.size("path").cast("long").alias("points"), "length_km", "path")
    )


def traffic_density(snapshots: DataFrame) -> DataFrame:
    """Different flights seen in the air per day and one-degree cell, exactly.

    Flights are made distinct per cell before the exchange. Bitmaps of flight ids would take 4 KB
    for each cell and range of ids, and most cells see few flights of a range.
    """
    lat, lon = F.col("current_location.latitude"), F.col("current_location.longitude")
    in_air = (F.col("flight_status") == F.lit("active")) & (F.col("current_altitude_m") > 0)
    cell_lat = F.least(F.floor(lat), F.lit(89)).cast("int")
    cell_lon = F.when(lon == 180.0, F.lit(-180)).otherwise(F.floor(lon)).cast("int")
    return (
        keyed(snapshots)
        .where(in_air & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
        .groupBy(F.to_date("observed_at").alias("observed_date"), cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
        .agg(F.count_distinct("flight_id").alias("flights"))
    )


def poll_fleet_summary(snapshots: DataFrame) -> DataFrame:
    """Per poll instant: flights, active and landed flights, mean altitude and speed in the air."""
    one = distinct_sightings(snapshots, ["flight_status", "current_altitude_m", "current_speed_km_h"])
    active = F.col("flight_status") == F.lit("active")
    return one.groupBy("observed_at").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(active).alias("active_flights"),
        F.count_if(F.col("flight_status") == F.lit("landed")).alias("landed_flights"),
        F.avg(F.when(active, F.col("current_altitude_m"))).alias("mean_altitude_m"),
        F.avg(F.when(active, F.col("current_speed_km_h"))).alias("mean_speed_km_h"),
    )


def compact_landed(snapshots: DataFrame, many: int = 100_000) -> DataFrame:
    """The log without the snapshots that landed flights keep repeating: rows whose landing stamp is
    later than the flight's first one, unless they are its newest. First landings and latest
    states stay, and compacting again changes nothing.

    Rows without a landing stamp skip the join with the flights' first and last times. So do those of
    flights with ``many`` stamped rows or more: a join by flight would gather them in one task. These flights
    are at most one for ``many`` rows, and every task gets their times.
    """
    landed = parse_iso_ntz("actual_landed_time")
    per_flight = snapshots.where(F.col("flight_id").isNotNull()).groupBy("flight_id").agg(
        F.min(landed).alias("_first_landing"), F.max("observed_at").alias("_last_seen"), F.count(landed).alias("_stamped")
    ).where(F.col("_stamped") > 0)
    large = per_flight.where(F.col("_stamped") >= many).drop("_stamped")
    others = per_flight.where(F.col("_stamped") < many).drop("_stamped")
    repeats = F.coalesce(
        (landed > F.col("_first_landing")) & (F.col("observed_at").isNull() | (F.col("observed_at") < F.col("_last_seen"))), F.lit(False)
    )
    rows = snapshots.join(F.broadcast(large), "flight_id", "left")
    by_flight = F.col("flight_id").isNotNull() & landed.isNotNull() & F.col("_first_landing").isNull()
    kept = rows.where(by_flight).select(*snapshots.columns).join(others, "flight_id").where(~repeats)
    return rows.where(~by_flight & ~repeats).select(*snapshots.columns).unionByName(kept.select(*snapshots.columns))


def states_at_instants(snapshots: DataFrame, instants: DataFrame, window_minutes: float = 30.0, columns=()) -> DataFrame:
    """As-of join: for each instant ``t`` of ``instants`` (poll_id, observed_at) and each flight
    with a snapshot in ``(t - window, t]``, that flight's latest such snapshot.

    Each distinct sighting is valid from its instant until the flight's next sighting or the
    end of the window, whichever is first; an instant matches the one interval containing it.
    Intervals are at most one window long, so each touches at most two window-sized time
    buckets and the join is an equi-join on the bucket plus a range filter.

    The log is exchanged once, by flight and day. A sighting that can end an interval of the day before is
    also sent there, and the instants, unless there are very many, are sent to every task.
    """
    width = int(window_minutes * MICROS_PER_MINUTE)
    span = max(width, 24 * MICROS_PER_HOUR)
    micros = lambda ts: micros_between(ts, ntz_literal("1970-01-01 00:00:00"))
    bucket = lambda us, size: ((us - F.pmod(us, F.lit(size))) / F.lit(size)).cast("long")
    cols = list(columns)
    parts = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sightings = (
        keyed(snapshots)
        .select("flight_id", "observed_at", micros("observed_at").alias("_at"), *cols)
        .withColumn("_day", F.explode(F.sequence(bucket(F.col("_at") - F.lit(width), span), bucket(F.col("_at"), span))))
        .repartition(parts, "flight_id", "_day")
        .groupBy("flight_id", "_day", "_at")
        .agg(F.min("observed_at").alias("observed_at"), F.min(F.struct("_at", *cols)).alias("_r"))
    )
    following = F.lead("_at").over(Window.partitionBy("flight_id", "_day").orderBy("_at"))
    intervals = (
        sightings.withColumn("_end", F.least(following, F.col("_at") + F.lit(width)))
        .where(F.col("_day") == bucket(F.col("_at"), span))
        .withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_at"), width), bucket(F.col("_end") - F.lit(1), width))))
    )
    polls = instants.select("poll_id", F.col("observed_at").alias("poll_observed_at"), micros("observed_at").alias("_poll_at"))
    polls = bounded_broadcast(polls.withColumn("_bucket", bucket(F.col("_poll_at"), width)), MAX_BROADCAST_INSTANTS)
    return (
        intervals.join(polls, "_bucket")
        .where((F.col("_poll_at") >= F.col("_at")) & (F.col("_poll_at") < F.col("_end")))
        .select("poll_id", "poll_observed_at", "flight_id", "observed_at", *[F.col("_r")[c].alias(c) for c in cols])
    )


def _approx_distinct_per_group(pairs: DataFrame, group: str, item, out: str, rsd: float, exact_below: int) -> DataFrame:
    """Distinct ``item`` values per ``group``: a HyperLogLog++ estimate (mergeable sketches, one
    per task), replaced by the exact count for groups whose estimate is small, so small answers
    are exact and large ones cost only a sketch."""
    est = pairs.groupBy(group).agg(F.approx_count_distinct(item, rsd).alias("_est"))
    small = est.where(F.col("_est") < F.lit(exact_below * 2)).select(F.col(group).alias("_small"))
    exact = (
        pairs.join(small, F.col(group).eqNullSafe(F.col("_small")), "left_semi")
        .select(F.col(group).alias("_g"), item.alias("_item"))
        .distinct()
        .groupBy("_g")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = est.join(exact, F.col(group).eqNullSafe(F.col("_g")), "left")
    return joined.select(group, F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(out))


def distinct_flights_per_day(snapshots: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Approximate distinct flight_ids per observation day (exact below ``exact_below``)."""
    rows = keyed(snapshots).select(F.to_date("observed_at").alias("observed_date"), "flight_id")
    return _approx_distinct_per_group(rows, "observed_date", F.col("flight_id"), "flights", rsd, exact_below)


def distinct_routes_per_airline(snapshots: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Approximate distinct (departure_airport, arrival_airport) pairs flown per airline."""
    rows = snapshots.where(
        F.col("airline").isNotNull() & F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull()
    ).select("airline", "departure_airport", "arrival_airport")
    return _approx_distinct_per_group(
        rows, "airline", F.struct("departure_airport", "arrival_airport"), "routes", rsd, exact_below
    )


def heavy_hitters(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Flight ids holding at least ``min_share`` of the rows with a flight_id.

    A frequent-items summary of bounded size, merged over the tasks, holds every id above half
    that share; only those few candidates are then counted, exactly.
    """
    rows = snapshots.where(F.col("flight_id").isNotNull()).select("flight_id")
    candidates = rows.freqItems(["flight_id"], min_share / 2).select(F.explode("flight_id_freqItems").alias("_hot"))
    # at most 2 / min_share candidates, beside the one id that stands for all other rows
    counts = rows.join(F.broadcast(candidates), F.col("flight_id") == F.col("_hot"), "left").groupBy("_hot").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = F.sum("estimated_rows").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("estimated_rows") / total)
        .where(F.col("_hot").isNotNull() & (F.col("share") >= F.lit(min_share)))
        .select(F.col("_hot").alias("flight_id"), "estimated_rows", "share")
    )


def feed_poll_coverage(snapshots: DataFrame) -> DataFrame:
    """Per landed flight: the polls between its departure and its first landing (both from the
    log, inclusive), how many of them reported the flight, and that share.

    The poll clock is the set of distinct observation instants in the log; a flight missing
    from polls while in the air points to feed gaps.
    """
    rows = snapshots.where(F.col("flight_id").isNotNull())
    per_flight = rows.groupBy("flight_id").agg(
        F.min(parse_iso_ntz("actual_departure_time")).alias("departed_at"),
        F.min(parse_iso_ntz("actual_landed_time")).alias("landed_at"),
    ).where(F.col("departed_at").isNotNull() & F.col("landed_at").isNotNull()
            & (F.col("departed_at") <= F.col("landed_at")))
    # A sweep over the poll clock: every distinct poll instant adds 1; a flight's departure reads
    # the count just before polls at the same instant, its landing just after them. The running
    # count is computed per day plus offsets from the earlier days.
    instants = snapshots.where(F.col("observed_at").isNotNull()).select("observed_at").distinct()
    events = (
        instants.select(F.col("observed_at").alias("ts"), F.lit(1).alias("kind"), F.lit(1).alias("delta"),
                        F.lit(None).cast("long").alias("flight_id"))
        .unionByName(per_flight.select(F.col("departed_at").alias("ts"), F.lit(0).alias("kind"), F.lit(0).alias("delta"),
                                       "flight_id"))
        .unionByName(per_flight.select(F.col("landed_at").alias("ts"), F.lit(2).alias("kind"), F.lit(0).alias("delta"),
                                       "flight_id"))
        .withColumn("_day", F.to_date("ts"))
    )
    swept = sequences.running_sum(events, [], "_day", ["ts", "kind"], "delta", "_polls_so_far")
    both = swept.where(F.col("kind") != 1).groupBy("flight_id").agg(
        F.max(F.when(F.col("kind") == 2, F.col("_polls_so_far"))).alias("_upto_landing"),
        F.max(F.when(F.col("kind") == 0, F.col("_polls_so_far"))).alias("_upto_departure"),
    ).join(per_flight, "flight_id")
    sightings = distinct_sightings(snapshots).join(per_flight.select("flight_id", "departed_at", "landed_at"), "flight_id")
    reported = sightings.where(
        (F.col("observed_at") >= F.col("departed_at")) & (F.col("observed_at") <= F.col("landed_at"))
    ).groupBy("flight_id").agg(F.count(F.lit(1)).alias("reported_polls"))
    out = both.join(reported, "flight_id", "left").select(
        "flight_id",
        "departed_at",
        "landed_at",
        (F.col("_upto_landing") - F.col("_upto_departure")).alias("expected_polls"),
        F.coalesce(F.col("reported_polls"), F.lit(0)).cast("long").alias("reported_polls"),
    )
    return out.withColumn(
        "coverage", F.try_divide(F.col("reported_polls").cast("double"), F.col("expected_polls").cast("double"))
    )


#: What tells a flight apart from others in the log and in the route plans, when its id is lost.
_FLIGHT_TRAITS = ["airline", "departure_airport", "arrival_airport", "scheduled_departure_time", "actual_departure_time"]


def restore_flight_ids(snapshots: DataFrame, plans: DataFrame) -> DataFrame:
    """``snapshots`` with the id of the one planned flight that a row without an id fits: same
    airline, airports (text exactly) and departure times. Rows that fit none or several keep their
    null, as do rows with a null among these; nothing else changes, and a second run changes nothing.

    Only rows without an id are exchanged. ``plans`` are those of :func:`aerotrace.operators.routes.route_plans`.
    """
    known = plans.groupBy(*_FLIGHT_TRAITS).agg(F.min("flight_id").alias("_found"), F.max("flight_id").alias("_other"))
    known = known.where(F.col("_found") == F.col("_other")).select(*[F.col(c).alias(f"_{c}") for c in _FLIGHT_TRAITS], "_found")
    lost = snapshots.where(F.col("flight_id").isNull())
    same = [
        (parse_iso_ntz(lost[c].cast("string")) if c.endswith("_time") else lost[c]) == known[f"_{c}"] for c in _FLIGHT_TRAITS
    ]
    restored = lost.join(known, same, "left").select(*[F.col("_found").alias(c) if c == "flight_id" else lost[c] for c in snapshots.columns])
    return snapshots.where(F.col("flight_id").isNotNull()).unionByName(restored)
