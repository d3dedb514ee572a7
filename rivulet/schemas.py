"""Explicit schemas for the topic logs and the payloads they carry.

A topic log is one row per log record (the envelope) plus one payload column:
``payload`` (JSON text) or ``value`` (plain text).
"""

from pyspark.sql import types as T

# Columns that identify one log record; redelivered copies agree on them.
RECORD_ID = ["topic", "part_no", "log_offset"]

# Arrival order of records inside one log partition.
ARRIVAL_ORDER = ["log_ts", "part_no", "log_offset"]

_ENVELOPE = [
    T.StructField("topic", T.StringType(), False),
    T.StructField("part_no", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("log_ts", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
]

JSON_LOG = T.StructType(_ENVELOPE + [T.StructField("payload", T.StringType(), True)])
TEXT_LOG = T.StructType(_ENVELOPE + [T.StructField("value", T.StringType(), True)])

# Which envelope each log table uses.
LOG_SCHEMAS = {
    "order_log": JSON_LOG,
    "order_log_next": JSON_LOG,
    "store_log": JSON_LOG,
    "greeting_log": JSON_LOG,
    "word_log": TEXT_LOG,
    "alphabet_log": TEXT_LOG,
}

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

LINE_ITEM = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("amount", MONEY),
])

# Payloads as parsed. Text columns also take digit strings and malformed times, which
# are checked one by one; fields where a text must be told from other values are variants.
ORDER_RAW = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("locationId", T.VariantType()),
    T.StructField("finalAmount", T.VariantType()),
    T.StructField("orderType", T.VariantType()),
    T.StructField("orderLineItems", T.ArrayType(LINE_ITEM)),
    T.StructField("orderedDateTime", T.StringType()),
])
ORDER_FIELDS = ["orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"]
ORDER_TYPES = ["GENERAL", "RESTAURANT"]

ADDRESS = T.StructType([
    T.StructField("addressLine1", T.StringType()),
    T.StructField("addressLine2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
])
STORE_RAW = T.StructType([
    T.StructField("locationId", T.VariantType()),
    T.StructField("address", ADDRESS),
    T.StructField("contactNum", T.StringType()),
])
STORE_FIELDS = ["locationId", "address", "contactNum"]

GREETING_RAW = T.StructType([
    T.StructField("message", T.VariantType()),
    T.StructField("timeStamp", T.StringType()),
])
GREETING_FIELDS = ["message", "timeStamp"]
