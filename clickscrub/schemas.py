"""Schemas, column lists and allow-lists shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a delivered click event, in delivery order.
EVENT_COLUMNS: tuple[str, ...] = (
    "id",
    "user_id",
    "sequence_number",
    "session_id",
    "created_at",
    "ip_address",
    "city",
    "state",
    "postal_code",
    "browser",
    "traffic_source",
    "uri",
    "event_type",
)

# Header line every delivered events CSV file starts with.
EVENT_CSV_HEADER = ",".join(EVENT_COLUMNS)

# Landing-table columns added to each event: the date folder and file it came in.
DELIVERY_COLUMNS: tuple[str, ...] = ("delivery_date", "source_file")


def _event_fields(id_type: T.DataType) -> list[T.StructField]:
    types = {
        "id": id_type,
        "sequence_number": T.IntegerType(),
        "created_at": T.TimestampType(),
    }
    return [T.StructField(c, types.get(c, T.StringType()), True) for c in EVENT_COLUMNS]


# Declared schema of the delivered CSV files: 32-bit ids, as declared upstream.
EVENT_CSV_SCHEMA = T.StructType(_event_fields(T.IntegerType()))

# Schema of the typed landing table (64-bit ids), without delivery columns.
EVENT_SCHEMA = T.StructType(_event_fields(T.LongType()))

# Landing table: the 13 event columns plus the delivery folder date and file name.
LANDING_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("delivery_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

# Order items as declared by the shop (never delivered as CSV here, kept for readers).
ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("order_id", T.IntegerType(), True),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("inventory_item_id", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("shipped_at", T.TimestampType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("returned_at", T.TimestampType(), True),
        T.StructField("sale_price", T.FloatType(), True),
    ]
)

# Allowed traffic sources of a cleaned event (exact, case-sensitive text).
ALLOWED_TRAFFIC_SOURCES: tuple[str, ...] = ("Organic", "YouTube", "Email", "Adwords", "Facebook")

# Allowed event types of a cleaned event (exact, case-sensitive text).
ALLOWED_EVENT_TYPES: tuple[str, ...] = ("cancel", "purchase", "cart", "department", "home", "product")

# Order lifecycle stages, in the order an order passes through them.
ORDER_STAGES: tuple[str, ...] = ("created_at", "shipped_at", "delivered_at", "returned_at")

# Allowed order statuses and buyer genders of the orders export.
ORDER_STATUSES: tuple[str, ...] = ("Complete", "Shipped", "Processing", "Cancelled", "Returned")
ORDER_GENDERS: tuple[str, ...] = ("M", "F")

# Placeholder brand written into missing product text by the catalog fill.
PRODUCT_FILL_VALUE = "Suli"

# Prefix of synthetic user ids: fake_id_<n>_<YYYY-MM-DD>.
SYNTHETIC_ID_PREFIX = "fake_id_"
