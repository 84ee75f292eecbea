"""Silver to the forecast-ready gold table, and the rollups built on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_purchases(silver: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Exact, case-sensitive match on event_type; NULL is not a purchase."""
    return silver.filter(F.col("event_type") == F.lit(event_type))


def calendar_features(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Weekday (Sunday = 1 .. Saturday = 7) and month of each row's event time."""
    return df.withColumns({"day_of_week": F.dayofweek(time_col), "month": F.month(time_col)})


def first_non_null(value: str, order_by: str) -> Column:
    """The value of the row with the lowest ``order_by`` among rows where it is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_by)))


def daily_sales(purchases: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """One row per (product_id, event_date) of purchase rows.

    A sale is one event, so daily_sales counts rows. Means are taken over the
    non-NULL FLOAT values widened to DOUBLE (a NaN makes the mean NaN). The
    calendar fields come from the earliest row, by ``order_by``, that has a
    parsed timestamp; name and category are each the first non-NULL value.
    All aggregates combine partially before the shuffle.
    """
    agg = purchases.groupBy("product_id", "event_date").agg(
        F.count(F.lit(1)).alias("daily_sales"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        first_non_null("timestamp", order_by).alias("_first_time"),
        first_non_null("product_name", order_by).alias("product_name"),
        first_non_null("category", order_by).alias("category"),
    )
    return agg.select(
        "product_id",
        "event_date",
        "daily_sales",
        "avg_price",
        "avg_rating",
        F.dayofweek("_first_time").alias("day_of_week"),
        F.month("_first_time").alias("month"),
        "product_name",
        "category",
    )


def build_daily_sales(silver: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Silver to forecast-ready gold: purchases per product and event day."""
    return daily_sales(filter_purchases(silver), order_by=order_by)


def product_summary(daily: DataFrame) -> DataFrame:
    """Per product: name and category of its earliest day, and its total sales.

    Rows with a NULL product_id drop out. A NULL event_date counts as the
    latest day, so it only supplies attributes when it is the only row.
    """
    earliest = F.struct(F.col("event_date").isNull(), F.col("event_date"))
    return (
        daily.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min_by(F.struct("product_name", "category"), earliest).alias("_attrs"),
            F.sum("daily_sales").cast("bigint").alias("recent_sales_count"),
        )
        .select("product_id", "_attrs.product_name", "_attrs.category", "recent_sales_count")
    )


def first_products(summary: DataFrame, n: int) -> DataFrame:
    """The first ``n`` products by id compared as text ('10' sorts before '2')."""
    return summary.orderBy("product_id").limit(n)


def category_daily_sales(daily: DataFrame) -> DataFrame:
    """Units and product rows per (category, event_date) of the daily sales."""
    return daily.groupBy("category", "event_date").agg(
        F.sum("daily_sales").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("products"),
    )


def product_conversion(silver: DataFrame) -> DataFrame:
    """Views, add-to-carts and purchases per product and purchases per view."""
    et = F.col("event_type")
    counts = (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(et == "view").alias("views"),
            F.count_if(et == "add_to_cart").alias("add_to_carts"),
            F.count_if(et == "purchase").alias("purchases"),
        )
    )
    return counts.withColumn(
        "conversion",
        F.when(F.col("views") > 0, F.col("purchases").cast("double") / F.col("views")),
    )


def category_conversion_funnel(silver: DataFrame) -> DataFrame:
    """Per category and week (Monday start, of the parsed event time): views,
    add-to-carts, purchases and purchases per view. Category is exact text
    and NULL is a group of its own, as are events without a parsed time."""
    et = F.col("event_type")
    week = F.date_trunc("week", F.col("timestamp"))
    counts = silver.groupBy("category", week.alias("week_start")).agg(
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "add_to_cart").alias("add_to_carts"),
        F.count_if(et == "purchase").alias("purchases"),
    )
    return counts.withColumn(
        "conversion",
        F.when(F.col("views") > 0, F.col("purchases").cast("double") / F.col("views")),
    )
