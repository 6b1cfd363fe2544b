"""Serialize JSON audit payloads, reconcile them with column values and detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.functions.payloads import (
    number_or_null,
    string_or_null,
    json_object,
    json_type,
    get_json_field,
    order_items,
)
from dropmart.reports.logs import union_raw_logs
from dropmart.schemas import COST_COLUMNS, ORDER_ATTRIBUTES

_DELIVERY_STRING_COLUMNS = (
    "delivery_id",
    "order_id",
    "courier_id",
    "hub_id",
    "status",
    "currency",
)


def pack_delivery_payloads(raw_deliveries: DataFrame) -> DataFrame:
    """Serialize each delivery event's ID, status, currency and cost columns as a JSON object."""
    packed_json = json_object(*_DELIVERY_STRING_COLUMNS, *COST_COLUMNS)
    return raw_deliveries.select(
        "raw_delivery_id", "delivery_id", packed_json.alias("packed_json")
    )


def pack_order_payloads(raw_orders: DataFrame) -> DataFrame:
    """Serialize each order event's columns and normalized payload items as a JSON object.

    Every item has exactly ``sku``, ``qty`` and ``price``, null where missing or of the wrong type.
    """

    def normalize_item(item: Column) -> Column:
        return F.struct(
            string_or_null(get_json_field(item, "sku")).alias("sku"),
            number_or_null(get_json_field(item, "qty")).alias("qty"),
            number_or_null(get_json_field(item, "price")).alias("price"),
        )

    items = F.coalesce(
        F.transform(order_items("payload_json"), normalize_item), F.array()
    )
    return raw_orders.withColumn("items", items).select(
        "raw_order_id",
        F.size("items").alias("item_count"),
        json_object("order_id", *ORDER_ATTRIBUTES, "items").alias("packed_json"),
    )


def payload_audit(raw_deliveries: DataFrame) -> DataFrame:
    """Compare delivery columns with their payload and report mismatches as ``lost`` or ``differs``.

    Payload fields that are missing, null or of the wrong type are skipped.
    Amounts are compared after rounding to two decimal places.
    """
    payload_values = {
        name: string_or_null(get_json_field("payload", name))
        for name in _DELIVERY_STRING_COLUMNS
    }
    payload_values |= {
        name: _format_amount(number_or_null(get_json_field("payload", name)))
        for name in COST_COLUMNS
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).cast("string").alias("column_value"),
            value.alias("payload_value"),
        )
        for name, value in payload_values.items()
    ]
    return (
        _find_candidate_mismatches(raw_deliveries)
        .withColumn("payload", F.try_parse_json("payload_json"))
        .select("raw_delivery_id", F.inline(F.array(*comparisons)))
        .filter("payload_value IS NOT NULL AND NOT column_value <=> payload_value")
        .selectExpr(
            "raw_delivery_id",
            "field_name",
            "if(column_value IS NULL, 'lost', 'differs') AS finding",
            "column_value",
            "payload_value",
        )
    )


def payload_field_drift(raw_orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Profile top-level payload fields by source system and type, with first and last seen times."""
    events = union_raw_logs(
        raw_orders, raw_deliveries, "src_system", "event_ts_utc", "payload_json"
    )
    payload_fields = F.try_parse_json("payload_json").try_cast("map<string,variant>")
    return (
        events.select("*", F.explode(payload_fields).alias("field_name", "value"))
        .withColumn("shape", F.coalesce(F.schema_of_variant("value"), F.lit("VOID")))
        .groupBy(
            "table_name",
            "src_system",
            "field_name",
            json_type(F.col("shape")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("events"),
            F.min("event_ts_utc").alias("first_seen"),
            F.max("event_ts_utc").alias("last_seen"),
        )
    )


def _find_candidate_mismatches(raw_deliveries: DataFrame) -> DataFrame:
    """Prefilter with a cheap untyped JSON parse, since most events match their payload."""
    field_names = (*_DELIVERY_STRING_COLUMNS, *COST_COLUMNS)
    raw_values = F.json_tuple("payload_json", *field_names).alias(
        *(f"sent_{name}" for name in field_names)
    )

    def build_match_predicate(name: str) -> str:
        value = (
            f"try_cast(sent_{name} AS decimal(18,6))"
            if name in COST_COLUMNS
            else f"sent_{name}"
        )
        return f"(sent_{name} IS NULL OR {value} = {name})"

    all_match = " AND ".join(map(build_match_predicate, field_names))
    return raw_deliveries.select("*", raw_values).filter(f"({all_match}) IS NOT TRUE")


def _format_amount(amount: Column) -> Column:
    """Format an amount in fixed-point notation with two decimals, even on decimal overflow."""
    overflow_fallback = F.when(
        amount.isNotNull(), F.format_string("%.2f", amount.cast("double"))
    )
    return F.coalesce(
        amount.try_cast("decimal(38,2)").cast("string"), overflow_fallback
    )
