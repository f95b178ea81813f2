"""Schemas of the feed envelope, the snapshot log and the fact table."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
    ArrayType,
    DateType,
)

LOCATION_TYPE = StructType(
    [StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]
)

# The five time fields travel as text in the feed and in the stored log.
ISO_TIME_FIELDS = [
    "scheduled_departure_time",
    "actual_departure_time",
    "scheduled_arrival_time",
    "actual_landed_time",
]
HTTP_TIME_FIELDS = ["start_time"]
TIME_FIELDS = [
    "scheduled_departure_time",
    "actual_departure_time",
    "start_time",
    "scheduled_arrival_time",
    "actual_landed_time",
]

# The 23 fields of one flight element, in stored column order, with their wire types.
FLIGHT_FIELDS = [
    ("flight_id", LongType()),
    ("airline", StringType()),
    ("flight_status", StringType()),
    ("departure_city", StringType()),
    ("departure_airport", StringType()),
    ("arrival_city", StringType()),
    ("arrival_airport", StringType()),
    ("scheduled_departure_time", StringType()),
    ("actual_departure_time", StringType()),
    ("start_time", StringType()),
    ("scheduled_arrival_time", StringType()),
    ("actual_landed_time", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("dest_lat", DoubleType()),
    ("dest_lon", DoubleType()),
    ("speed", DoubleType()),
    ("direction", DoubleType()),
    ("distance_travelled", DoubleType()),
    ("distance_travelled_km", DoubleType()),
    ("current_location", LOCATION_TYPE),
    ("current_speed_km_h", DoubleType()),
    ("current_altitude_m", DoubleType()),
]
FLIGHT_FIELD_NAMES = [name for name, _ in FLIGHT_FIELDS]
NUMERIC_FIELDS = [n for n, t in FLIGHT_FIELDS if isinstance(t, (LongType, DoubleType))]
TEXT_FIELDS = [n for n, t in FLIGHT_FIELDS if isinstance(t, StringType)]

FLIGHT_ELEMENT_TYPE = StructType([StructField(n, t) for n, t in FLIGHT_FIELDS])

# How envelopes are parsed. Names and places are read as variants, which still tell text from
# numbers; of times only text in their format counts, whatever it was read from.
PLAIN_TEXT_FIELDS = [n for n in TEXT_FIELDS if n not in TIME_FIELDS]
ENVELOPE_SCHEMA = StructType(
    [
        StructField("observed_at", StringType()),
        StructField(
            "flights",
            ArrayType(StructType([StructField(n, VariantType() if n in PLAIN_TEXT_FIELDS else t) for n, t in FLIGHT_FIELDS])),
        ),
    ]
)

# The snapshot log as the ingest job appends it in text form: flight fields plus the poll instant.
SNAPSHOT_LOG_SCHEMA = StructType(
    [StructField(n, t) for n, t in FLIGHT_FIELDS]
    + [StructField("observed_at", TimestampNTZType())]
)


def _typed(name, dtype):
    return TimestampNTZType() if name in TIME_FIELDS else dtype


# The typed snapshot log: times parsed, plus the date partition column.
TYPED_SNAPSHOT_SCHEMA = StructType(
    [StructField(n, _typed(n, t)) for n, t in FLIGHT_FIELDS]
    + [
        StructField("observed_at", TimestampNTZType()),
        StructField("observed_date", DateType()),
    ]
)
TYPED_SNAPSHOT_COLUMNS = [f.name for f in TYPED_SNAPSHOT_SCHEMA.fields]

FEED_RECORD_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("message_offset", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("flight_id", LongType()),
        StructField("airline", StringType()),
        StructField("flight_status", StringType()),
        StructField("departure_city", StringType()),
        StructField("departure_airport", StringType()),
        StructField("arrival_city", StringType()),
        StructField("arrival_airport", StringType()),
        StructField("scheduled_departure_time", TimestampNTZType()),
        StructField("actual_departure_time", TimestampNTZType()),
        StructField("scheduled_arrival_time", TimestampNTZType()),
        StructField("actual_landed_time", TimestampNTZType()),
        StructField("delayed_status", StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

AIRPORT_SCHEMA = StructType(
    [
        StructField("airport_id", IntegerType()),
        StructField("city", StringType()),
        StructField("airport", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

SCHEDULE_SCHEMA = StructType(
    [
        StructField("flight_id", LongType()),
        StructField("airline", StringType()),
        StructField("origin_id", IntegerType()),
        StructField("destination_id", IntegerType()),
        StructField("speed", DoubleType()),
        StructField("scheduled_departure_time", TimestampNTZType()),
        StructField("departure_delay_minutes", IntegerType()),
    ]
)

POLL_SCHEMA = StructType(
    [StructField("poll_id", LongType()), StructField("observed_at", TimestampNTZType())]
)
