"""Whole-topic JSON decoding and encoding.

Decoding parses each payload once with ``from_json`` against an explicit
schema and derives validity checks as columns, so a job can keep, drop, count
or route records by outcome without a second pass. Every check is a built-in
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.time import is_local_date_time_or_null, parse_local_date_time
from rivulet.schemas import (GREETING_FIELDS, GREETING_RAW, MONEY, ORDER_FIELDS, ORDER_RAW, ORDER_TYPES,
                             STORE_RAW)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INT_TEXT = r"^-?[0-9]+$"


def _text(field: Column) -> Column:
    """The text of a field parsed as a variant: a string's value, else the value as JSON; null if absent or null."""
    return F.try_variant_get(field, "$", "string")


def _kind(field: Column, *kinds: str) -> Column:
    """Whether a field parsed as a variant is of one of the given JSON kinds. ``VOID`` is null or absent."""
    return F.coalesce(F.schema_of_variant(field), F.lit("VOID")).isin(*kinds)


def _unknown_fields(payload: Column, known: list[str]) -> Column:
    """Top-level field names of a JSON object outside ``known`` (empty when none)."""
    return F.array_except(F.json_object_keys(payload), F.array(*[F.lit(k) for k in known]))


def _outcome(payload: Column, parsed: Column, ok: Column) -> Column:
    """Outcome of decoding one payload: null, empty, malformed, invalid or ok."""
    return (F.when(payload.isNull(), "null")
            .when(payload.rlike(r"^\s*$"), "empty")
            .when(parsed.isNull(), "malformed")
            .when(ok, "ok")
            .otherwise("invalid"))


@dataclass(frozen=True)
class OrderRules:
    """What makes an order payload valid.

    strict:       reject unknown top-level fields (the plain mapper); otherwise ignore them.
    order_type:   'exact' (GENERAL or RESTAURANT), 'exact_or_null', 'string' (any non-null
                  string) or 'string_or_null'.
    location:     require a locationId that is a string.
    typed:        reject a locationId that is neither string nor null, and line items of another form.
    """

    strict: bool = False
    order_type: str = "exact"
    location: bool = True
    typed: bool = False


# Rules used by the order analytics: lenient fields, exact type, store required.
ANALYTICS = OrderRules(strict=False, order_type="exact", location=True)
STRICT = OrderRules(strict=True, order_type="exact", location=False, typed=True)
# What a revenue record needs: the store and the items may have any form.
REVENUE = OrderRules(strict=True, order_type="exact", location=False)


def parse_json(df: DataFrame, schema, name: str, payload: str = "payload") -> DataFrame:
    """Add column ``name``: the payload parsed once against ``schema``, null unless it is exactly one JSON object.

    The payload is read as the first of two array elements, the second being an
    end mark. Text after the object, a second object or a stray bracket either
    breaks the array or moves the mark.

    The parse is produced by a one-row generator rather than a projection.
    Catalyst pushes filters through projections by inlining their
    expressions, which would re-run the JSON parser once per referenced
    field; a generator's output is a boundary filters are not pushed across.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())]))
    both = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit(',{"_end":1}]')), marked, _JSON_OPTIONS)
    out = df.select("*", F.inline_outer(F.array(F.struct(both.alias("_both")))))
    one = (F.size("_both") == 2) & (F.get("_both", F.lit(1))["_end"] == 1)
    return out.withColumn(name, F.when(one, F.get("_both", F.lit(0)))).drop("_both")


def parse_orders(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_o``, the order payload parsed against the explicit order schema."""
    return parse_json(df, ORDER_RAW, "_o", payload)


def order_checks(payload: Column, o: Column) -> dict[str, Column]:
    """Individual checks on a parsed order, each a non-null boolean column."""
    order_id, order_type, location = o["orderId"], o["orderType"], o["locationId"]
    id_ok = order_id.rlike(_INT_TEXT) & order_id.try_cast("int").isNotNull()
    amount_ok = F.schema_of_variant(o["finalAmount"]).rlike("^(BIGINT|DECIMAL|DOUBLE)") & _amount(o).isNotNull()
    exact = _kind(order_type, "STRING") & F.coalesce(_text(order_type).isin(ORDER_TYPES), F.lit(False))
    return {
        "object": o.isNotNull(),
        "order_id": F.coalesce(id_ok, F.lit(False)),
        "final_amount": F.coalesce(amount_ok, F.lit(False)),
        "type_exact": exact,
        "type_exact_or_null": _kind(order_type, "VOID") | exact,
        "type_string": _kind(order_type, "STRING"),
        "type_string_or_null": _kind(order_type, "STRING", "VOID"),
        "time": F.coalesce(is_local_date_time_or_null(o["orderedDateTime"]), F.lit(False)),
        "location": _kind(location, "STRING"),
        "location_type": _kind(location, "STRING", "VOID"),
        "items_type": o["orderLineItems"].isNotNull() | F.get_json_object(payload, "$.orderLineItems").isNull(),
        "known_fields": F.coalesce(F.size(_unknown_fields(payload, ORDER_FIELDS)) == 0, F.lit(False)),
    }


def _amount(o: Column) -> Column:
    return F.try_variant_get(o["finalAmount"], "$", MONEY.simpleString())


_TYPE_ERRORS = {"exact": "orderType is not GENERAL or RESTAURANT", "exact_or_null": "orderType is not GENERAL or RESTAURANT",
                "string": "orderType is missing", "string_or_null": "orderType is not a string"}


def order_validity(checks: dict[str, Column], rules: OrderRules) -> tuple[Column, Column]:
    """(is_valid, error) for the given rules; error is null for valid orders."""
    parts = [("object", "not one JSON object"), ("order_id", "orderId is not an integer within INT"),
             ("final_amount", "finalAmount is not a number"), ("time", "orderedDateTime is not a local date-time")]
    parts.append((f"type_{rules.order_type}", _TYPE_ERRORS[rules.order_type]))
    if rules.location:
        parts.append(("location", "locationId is missing"))
    if rules.typed:
        parts += [("location_type", "locationId is not a string"), ("items_type", "orderLineItems is not an array of items")]
    if rules.strict:
        parts.append(("known_fields", "unknown field"))
    valid = F.lit(True)
    for name, _ in parts:
        valid = valid & checks[name]
    # The first failing check names the error; malformed text fails every later check anyway.
    error = F.lit(None).cast("string")
    for name, text in reversed(parts):
        error = F.when(~checks[name], F.lit(text)).otherwise(error)
    return valid, error


def decode_orders(df: DataFrame, rules: OrderRules = ANALYTICS, keep_invalid: bool = False) -> DataFrame:
    """Decode the ``payload`` of an order log into typed columns.

    Adds order_id INT, location_id, final_amount DECIMAL(18,2), order_type,
    line_items, ordered_at TIMESTAMP_NTZ, is_valid and error. Invalid rows are
    dropped unless ``keep_invalid``; kept invalid rows have the fields null.
    """
    p = parse_orders(df)
    checks = order_checks(F.col("payload"), F.col("_o"))
    valid, error = order_validity(checks, rules)
    o = F.col("_o")
    fields = {
        "order_id": o["orderId"].try_cast("int"),
        "location_id": _text(o["locationId"]),
        "final_amount": _amount(o),
        "order_type": _text(o["orderType"]),
        "line_items": o["orderLineItems"],
        "ordered_at": parse_local_date_time(o["orderedDateTime"]),
    }
    # A generator again, so that filters on the result do not repeat all checks in one method too long to be compiled.
    out = p.select("*", F.explode(F.array(valid)).alias("is_valid"))
    # Only invalid rows go through the checks a second time, to name the one that failed.
    out = out.withColumn("error", F.when(~F.col("is_valid"), error))
    out = out.withColumns({k: F.when(F.col("is_valid"), v) for k, v in fields.items()}).drop("_o")
    if not keep_invalid:
        out = out.where(F.col("is_valid"))
    return out


def order_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome``: 'null', 'empty', 'malformed', 'invalid' or 'ok' under strict order rules."""
    p = parse_orders(df)
    checks = order_checks(F.col("payload"), F.col("_o"))
    valid, _ = order_validity(checks, REVENUE)
    return p.withColumn("outcome", _outcome(F.col("payload"), F.col("_o"), valid)).drop("_o")


def encode_order(order_id: Column, location_id: Column, final_amount: Column, order_type: Column,
                 line_items: Column, ordered_at: Column) -> Column:
    """Compact order JSON in the producer's layout.

    Field order orderId, locationId, finalAmount, orderType, orderLineItems,
    orderedDateTime; amounts keep two decimals; the date-time has no zone and a
    fraction only when it is non-zero, without trailing zeros; nulls are written.
    """
    when_text = F.regexp_replace(F.date_format(ordered_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.?0+$", "")
    # date_format of a time with a zero fraction ends in '.000000'; the pattern above
    # only ever removes the fraction part because seconds are followed by '.'.
    value = F.struct(order_id.alias("orderId"), location_id.alias("locationId"),
                     final_amount.alias("finalAmount"), order_type.alias("orderType"),
                     line_items.alias("orderLineItems"), when_text.alias("orderedDateTime"))
    return F.to_json(value, {"ignoreNullFields": "false"})


def decode_stores(df: DataFrame) -> DataFrame:
    """Decode a store changelog ``payload``.

    Adds ``is_object`` (payload is one JSON object), ``is_store`` (with a string as locationId), the store fields flattened
    (location_id, address_line1, address_line2, city, state, zip, contact_num)
    and ``store``, the nested value as decoded.
    """
    p = parse_json(df, STORE_RAW, "_s")
    a, location = F.col("_s.address"), _text(F.col("_s.locationId"))
    return (p.withColumns({"is_object": F.col("_s").isNotNull(), "is_store": _kind(F.col("_s.locationId"), "STRING")})
            .withColumns({
                "location_id": location,
                "address_line1": a["addressLine1"], "address_line2": a["addressLine2"],
                "city": a["city"], "state": a["state"], "zip": a["zip"],
                "contact_num": F.col("_s.contactNum"),
                "store": F.struct(location.alias("locationId"), a.alias("address"),
                                  F.col("_s.contactNum").alias("contactNum")),
            }).drop("_s"))


def encode_store(store: Column) -> Column:
    """Compact store JSON: locationId, address {addressLine1, addressLine2, city, state, zip}, contactNum."""
    return F.to_json(store, {"ignoreNullFields": "false"})


def decode_greetings(df: DataFrame, strict: bool = False) -> DataFrame:
    """Decode a greeting ``payload``.

    Adds is_object, message_ok (a string message), time_ok (timeStamp null,
    absent or a local date-time), known_fields, decoded (all checks that apply,
    unknown fields counting only when ``strict``), message and time_stamp.
    """
    p = parse_json(df, GREETING_RAW, "_g")
    payload = F.col("payload")
    obj = F.col("_g").isNotNull()
    msg_ok = _kind(F.col("_g.message"), "STRING")
    time_ok = F.coalesce(is_local_date_time_or_null(F.col("_g.timeStamp")), F.lit(False))
    known = F.coalesce(F.size(_unknown_fields(payload, GREETING_FIELDS)) == 0, F.lit(False))
    decoded = obj & msg_ok & time_ok & (known if strict else F.lit(True))
    return (p.withColumns({
        "is_object": obj, "message_ok": obj & msg_ok, "time_ok": time_ok, "known_fields": known,
        "decoded": decoded,
        "message": F.when(obj, _text(F.col("_g.message"))),
        "time_stamp": F.when(obj, parse_local_date_time(F.col("_g.timeStamp"))),
    }).drop("_g"))


def encode_greeting(message: Column, time_stamp: Column) -> Column:
    """Compact greeting JSON {message, timeStamp} with the time as a local date-time."""
    ts = F.date_format(time_stamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.to_json(F.struct(message.alias("message"), ts.alias("timeStamp")), {"ignoreNullFields": "false"})
