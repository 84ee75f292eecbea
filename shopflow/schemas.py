"""Schemas of the zones and tables the jobs read and write."""

from pyspark.sql import types as T

# The nine text fields of a source event, in source order.
EVENT_FIELDS = (
    "user_id",
    "product_id",
    "event_type",
    "timestamp",
    "event_date",
    "product_name",
    "category",
    "price",
    "rating",
)

# Silver deduplicates on these raw texts; event_type is deliberately not part
# of the key, so a view can displace a purchase recorded at the same instant.
DEDUPE_KEYS = ("user_id", "product_id", "timestamp")

BRONZE = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_FIELDS])

SILVER_TYPES = {
    "timestamp": T.TimestampType(),
    "event_date": T.TimestampType(),
    "price": T.FloatType(),
    "rating": T.FloatType(),
}

SILVER = T.StructType(
    [T.StructField(name, SILVER_TYPES.get(name, T.StringType()), True) for name in EVENT_FIELDS]
)

DAILY_SALES = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("event_date", T.TimestampType()),
        T.StructField("daily_sales", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# The declared record of the interactions dataset.
INTERACTIONS = T.StructType(
    [
        T.StructField("USER_ID", T.StringType()),
        T.StructField("ITEM_ID", T.StringType()),
        T.StructField("EVENT_TYPE", T.StringType()),
        T.StructField("TIMESTAMP", T.LongType()),
    ]
)

MONEY = T.DecimalType(18, 4)

INVENTORY = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("rating", MONEY),
        T.StructField("current_stock", T.IntegerType()),
        T.StructField("forecasted_demand", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

INVENTORY_COLUMNS = tuple(f.name for f in INVENTORY.fields)

NEIGHBOURS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("similar_item_id", T.StringType()),
        T.StructField("co_users", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

RECOMMENDED_PRODUCT = T.StructType(
    [T.StructField("rank", T.IntegerType())] + list(INVENTORY.fields)
)
