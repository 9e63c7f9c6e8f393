"""Table schemas. Every field is nullable so that invalid rows reach the quality gates."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(base: StructType = StructType(), /, **fields: DataType) -> StructType:
    """Return a new schema with the fields of `base` followed by `fields`."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


EVENT = record(
    event_id=BIGINT,
    vehicle_id=STRING,
    ts=TIMESTAMP,
    speed_mph=DOUBLE,
    accel=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    autopilot_engaged=BOOLEAN,
    disengagement=BOOLEAN,
    hard_brake=BOOLEAN,
    weather=STRING,
)
EVENT_FIELDS = tuple(EVENT.names)
LOCATION_BUCKET_COLUMNS = ("lat_bucket", "lon_bucket")

ARRIVAL = record(EVENT, received_at=TIMESTAMP)
BRONZE = record(EVENT, date=DATE)
SILVER = record(EVENT, ts_hour=TIMESTAMP, lat_bucket=DOUBLE, lon_bucket=DOUBLE)

DIM_VEHICLE = record(
    vehicle_key=BIGINT,
    vehicle_id=STRING,
    model=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)
DIM_TIME = record(
    time_key=BIGINT, hour_ts=TIMESTAMP, hour=BIGINT, day=DATE, time_of_day=STRING
)
DIM_WEATHER = record(weather_key=BIGINT, condition=STRING)
DIM_LOCATION = record(location_key=BIGINT, lat_bucket=DOUBLE, lon_bucket=DOUBLE)
FACT = record(
    event_id=BIGINT,
    ts=TIMESTAMP,
    vehicle_key=BIGINT,
    time_key=BIGINT,
    weather_key=BIGINT,
    location_key=BIGINT,
    speed_mph=DOUBLE,
    accel=DOUBLE,
    autopilot_engaged=BOOLEAN,
    disengagement=BOOLEAN,
    hard_brake=BOOLEAN,
    miles_segment=DOUBLE,
)

RUN_HISTORY = record(
    run_ts=TIMESTAMP,
    row_count=BIGINT,
    disengagement_rate=DOUBLE,
    autopilot_share=DOUBLE,
    max_ts_lag_seconds=DOUBLE,
    distinct_vehicle_count=BIGINT,
    null_rate_event_id=DOUBLE,
    null_rate_vehicle_id=DOUBLE,
    null_rate_ts=DOUBLE,
    null_rate_speed_mph=DOUBLE,
)
ROSTER = record(vehicle_id=STRING)

VEHICLE_UPDATE = record(
    update_id=BIGINT,
    vehicle_id=STRING,
    changed_at=TIMESTAMP,
    firmware=STRING,
    sensor_kit=STRING,
)
