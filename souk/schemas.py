"""Declared schemas of the raw tables and of the repaired product record.

Schemas are always declared, never inferred, so that a change in the raw
data surfaces as nulls or rejects instead of a silently different table.
"""

from pyspark.sql import types as T

PRODUCT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

WORD_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("request_id", T.StringType()),
])

SHOP_SEARCHES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("id_client", T.StringType()),
    T.StructField("word_search", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

CLIENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body_client_id", T.StringType()),
    T.StructField("query_client_id", T.StringType()),
    T.StructField("header_client_id", T.StringType()),
    T.StructField("search_words", T.ArrayType(T.StringType())),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("read_all", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

BLOCK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("blocked_user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

CHANGE_SOURCE = T.StructType([
    T.StructField("connector", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])

USER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampType()),
])


def change_envelope(row: T.StructType) -> T.StructType:
    """Change-capture envelope around a row type."""
    return T.StructType([
        T.StructField("key_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("source", CHANGE_SOURCE),
        T.StructField("ts_ms", T.LongType()),
    ])


USER_CHANGES = change_envelope(USER_ROW)
ORDER_CHANGES = change_envelope(ORDER_ROW)

LOG_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("bean", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

RAW_TABLES = {
    "product_files": PRODUCT_FILES,
    "word_updates": WORD_UPDATES,
    "shop_searches": SHOP_SEARCHES,
    "client_requests": CLIENT_REQUESTS,
    "chat_messages": CHAT_MESSAGES,
    "block_events": BLOCK_EVENTS,
    "user_changes": USER_CHANGES,
    "order_changes": ORDER_CHANGES,
    "log_records": LOG_RECORDS,
    "metric_samples": METRIC_SAMPLES,
}

PRICE = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])
STOCK = T.StructType([
    T.StructField("available", T.IntegerType()),
    T.StructField("reserved", T.IntegerType()),
])
IMAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("alt", T.StringType()),
])

# The repaired product record, in field order of the feed's product schema.
PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("stock", STOCK),
    T.StructField("sku", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(IMAGE)),
    T.StructField("specifications", T.MapType(T.StringType(), T.StringType())),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("index", T.StringType()),
    T.StructField("store_id", T.StringType()),
])
PRODUCT_FIELDS = [f.name for f in PRODUCT.fields]
