"""Schema definitions for the feeds, raw logs and warehouse tables.

All timestamps are timezone-naive. A ``_utc`` suffix means UTC and ``_ist`` means UTC+05:30.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
TOTAL_COST = DecimalType(15, 2)
KILOMETRES = DecimalType(8, 3)
RAW_AMOUNT = DecimalType(18, 4)

COST_COLUMNS = ("base_cost", "fuel_surcharge", "other_cost")
ORDER_ATTRIBUTES = (
    "customer_id",
    "store_id",
    "order_value",
    "payment_method",
    "promised_eta_min",
)

# Maximum string length, in code points, allowed for each raw log column.
MAX_CHARS = {
    "src_system": 64,
    "event_type": 32,
    "order_id": 64,
    "customer_id": 64,
    "store_id": 64,
    "payment_method": 32,
    "delivery_id": 64,
    "courier_id": 64,
    "hub_id": 64,
    "status": 32,
    "currency": 3,
    "validation_notes": 255,
}


def _required(**types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def _optional(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + _optional(**types))


_EVENT_LEADING_FIELDS = _required(
    src_system=TEXT, event_type=TEXT, event_ts_utc=TIMESTAMP, ingest_ts_ist=TIMESTAMP
)
_EVENT_TRAILING_FIELDS = _required(payload_json=TEXT, is_valid=INT) + _optional(
    validation_notes=TEXT
)

RAW_ORDERS = StructType(
    _required(raw_order_id=BIGINT)
    + _EVENT_LEADING_FIELDS
    + _required(order_id=TEXT)
    + _optional(customer_id=TEXT, store_id=TEXT, order_value=MONEY)
    + _optional(payment_method=TEXT, promised_eta_min=INT)
    + _EVENT_TRAILING_FIELDS
)

RAW_DELIVERIES = StructType(
    _required(raw_delivery_id=BIGINT)
    + _EVENT_LEADING_FIELDS
    + _required(order_id=TEXT, delivery_id=TEXT)
    + _optional(courier_id=TEXT, hub_id=TEXT, status=TEXT)
    + _optional(
        promised_drop_utc=TIMESTAMP, actual_drop_utc=TIMESTAMP, distance_km=KILOMETRES
    )
    + _optional(**dict.fromkeys(COST_COLUMNS, MONEY), currency=TEXT)
    + _EVENT_TRAILING_FIELDS
)

ORDER_FEED = StructType(
    _required(message_no=BIGINT, received_utc=TIMESTAMP)
    + _optional(src_system=TEXT, event_type=TEXT, event_ts_utc=TIMESTAMP, order_id=TEXT)
    + _optional(customer_id=TEXT, store_id=TEXT, order_value=RAW_AMOUNT)
    + _optional(payment_method=TEXT, promised_eta_min=BIGINT, payload_json=TEXT)
)

DELIVERY_FEED = StructType(
    _required(message_no=BIGINT, received_utc=TIMESTAMP)
    + _optional(src_system=TEXT, event_type=TEXT, event_ts_utc=TIMESTAMP, order_id=TEXT)
    + _optional(delivery_id=TEXT, courier_id=TEXT, hub_id=TEXT, status=TEXT)
    + _optional(
        promised_drop_utc=TIMESTAMP, actual_drop_utc=TIMESTAMP, distance_km=RAW_AMOUNT
    )
    + _optional(
        **dict.fromkeys(COST_COLUMNS, RAW_AMOUNT), currency=TEXT, payload_json=TEXT
    )
)

COURIER_UPDATES = StructType(
    _required(update_no=BIGINT, changed_utc=TIMESTAMP, courier_id=TEXT)
    + _optional(courier_name=TEXT)
    + _required(is_active=INT)
)

STG_ORDERS = StructType(
    _required(order_id=TEXT, latest_event_ts=TIMESTAMP)
    + [RAW_ORDERS[name] for name in ORDER_ATTRIBUTES]
)

DELIVERY_BUSINESS_COLUMNS = (
    "delivery_id",
    "order_id",
    "courier_id",
    "hub_id",
    "status",
    "promised_drop_utc",
    "actual_drop_utc",
    "distance_km",
    *COST_COLUMNS,
    "currency",
)

STG_DELIVERIES = StructType(
    [RAW_DELIVERIES[name] for name in (*DELIVERY_BUSINESS_COLUMNS, "raw_delivery_id")]
)

DIM_HUB = StructType(
    _required(hub_key=BIGINT, hub_id=TEXT)
    + _optional(hub_name=TEXT)
    + _required(is_active=INT, created_at=TIMESTAMP)
)

DIM_COURIER = StructType(
    _required(courier_key=BIGINT, courier_id=TEXT)
    + _optional(courier_name=TEXT)
    + _required(is_active=INT, created_at=TIMESTAMP)
)

DIM_DATE = StructType(
    _required(date_key=INT, full_date=DATE, iso_year=INT, iso_week=INT)
    + _required(year_num=INT, quarter_num=INT, month_num=INT, month_name=TEXT)
    + _required(day_of_month=INT, day_of_week=INT, day_name=TEXT, is_weekend=INT)
)

COURIER_HISTORY = StructType(
    _required(courier_id=TEXT, version_no=INT)
    + _optional(courier_name=TEXT)
    + _required(is_active=INT, valid_from=TIMESTAMP)
    + _optional(valid_to=TIMESTAMP)
)

FACT_DELIVERY = StructType(
    _required(fact_id=BIGINT, delivery_id=TEXT, order_id=TEXT)
    + _optional(hub_key=BIGINT, courier_key=BIGINT, date_key=INT, status=TEXT)
    + _optional(
        delay_minutes=BIGINT, is_on_time=INT, total_cost=TOTAL_COST, currency=TEXT
    )
    + _required(created_at=TIMESTAMP)
)

_LOAD_WATERMARK = StructType(_optional(raw_id=BIGINT, ingest_ts=TIMESTAMP))

LOAD_LEDGER = StructType(
    _required(
        label=TEXT,
        is_full=BOOLEAN,
        loaded_at=TIMESTAMP,
        after=_LOAD_WATERMARK,
        through=_LOAD_WATERMARK,
    )
    + _optional(
        is_revision=BOOLEAN, log_version=TEXT, first_commit=INT, next_commit=INT
    )
)

INPUT_TABLES = {
    "order_feed": ORDER_FEED,
    "delivery_feed": DELIVERY_FEED,
    "raw_orders": RAW_ORDERS,
    "raw_deliveries": RAW_DELIVERIES,
    "dim_hub": DIM_HUB,
    "dim_courier": DIM_COURIER,
    "courier_updates": COURIER_UPDATES,
}
