"""Demand forecasts: the mean method over gold daily sales, and the language
model path (prompts, replies, parsed counts) that feeds the same inventory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import is_one_json_value, strip_text
from shopflow.operators.inventory import upsert_forecasts


def _div(num: Column, den: Column) -> Column:
    """Integer division for non-negative operands (floor)."""
    return F.floor(num.cast("double") / den.cast("double")).cast("bigint")


def mean_forecast(units: Column, days: Column, horizon_days: int = 7) -> Column:
    """horizon * units / days rounded half up, in integers: (2hu + d) div 2d."""
    return _div(F.lit(2 * horizon_days) * units + days, F.lit(2) * days)


def dated_sales(daily: DataFrame) -> DataFrame:
    """Daily sales rows that have both a product and a day."""
    return daily.filter(F.col("product_id").isNotNull() & F.col("event_date").isNotNull())


def forecast_demand(
    daily: DataFrame,
    horizon_days: int = 7,
    as_of: date | datetime | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Units each product is expected to sell in the next ``horizon_days``.

    The mean method: a product's units in the window divided by the window's
    calendar length (days without sales count as zero), scaled to the
    horizon. ``as_of`` defaults to the latest day in the table; the window is
    the ``lookback_days`` days ending at ``as_of``, or by default every day
    from the table's first. A product whose sales all lie before the window
    gets 0. The table-wide dates are scalar subqueries, computed once.
    """
    rows = dated_sales(daily)
    end = F.lit(as_of).cast("date") if as_of is not None else rows.select(F.max("event_date")).scalar()
    end = F.to_date(end)
    if lookback_days is not None:
        start = F.date_sub(end, lookback_days - 1)
    else:
        start = F.to_date(rows.select(F.min("event_date")).scalar())
    days = (F.datediff(end, start) + 1).cast("int")
    day = F.to_date("event_date")
    in_window = (day >= start) & (day <= end)
    units = rows.groupBy("product_id").agg(
        F.sum(F.when(in_window, F.col("daily_sales")).otherwise(0)).cast("bigint").alias("units")
    )
    return units.select(
        "product_id",
        "units",
        days.alias("days"),
        mean_forecast(F.col("units"), days, horizon_days).alias("forecasted_demand"),
    )


def stock_coverage(inventory: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Days each product's stock lasts at its mean daily sales rate.

    ``forecasts`` carries each product's units over a window of ``days``
    (as ``forecast_demand`` returns). coverage_days = current_stock * days /
    units, NULL when the product sold nothing in the window (no depletion);
    products without a stock count are left out.
    """
    rate = forecasts.select("product_id", "units", "days")
    joined = inventory.filter(F.col("current_stock").isNotNull()).select(
        "product_id", "product_name", "current_stock"
    ).join(rate, "product_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "product_name",
        "current_stock",
        units.alias("units"),
        F.when(units > 0, F.col("current_stock") * F.col("days") / units).alias("coverage_days"),
    )


def refresh_forecasts(
    daily: DataFrame, inventory: DataFrame, run_ts: datetime, horizon_days: int = 7
) -> DataFrame:
    """Forecast every product from all of gold and upsert into the inventory."""
    forecasts = forecast_demand(daily, horizon_days=horizon_days)
    return upsert_forecasts(inventory, forecasts, run_ts)


def forecast_backtest(
    daily: DataFrame,
    first_as_of: date,
    last_as_of: date,
    horizon_days: int = 7,
    lookback_days: int = 28,
) -> DataFrame:
    """Replay the mean-method forecast at each day from ``first_as_of`` to
    ``last_as_of`` and compare it with the sales of the following horizon.

    Each daily row is sent only to the origins whose lookback window or
    horizon contains it (at most lookback + horizon origins), and one
    aggregation by (product, origin) sums both sides: a range join expressed
    as a bounded explode, with no pairing of rows.
    """
    first, last = F.lit(first_as_of).cast("date"), F.lit(last_as_of).cast("date")
    day = F.to_date("event_date")

    def origins(lo: Column, hi: Column) -> Column:
        lo = F.greatest(lo, first)
        hi = F.least(hi, last)
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))

    # Day d counts toward units of origins d .. d+lookback-1 and toward the
    # actual sales of origins d-horizon .. d-1: one explode of both lists.
    sales_ = F.col("daily_sales")
    zero = F.lit(0).cast("bigint")
    as_units = F.transform(
        origins(day, F.date_add(day, lookback_days - 1)), lambda a: F.struct(a.alias("as_of"), sales_.alias("u"), zero.alias("a"))
    )
    as_actual = F.transform(
        origins(F.date_sub(day, horizon_days), F.date_sub(day, 1)),
        lambda a: F.struct(a.alias("as_of"), zero.alias("u"), sales_.alias("a")),
    )
    contributions = dated_sales(daily).select("product_id", F.explode(F.concat(as_units, as_actual)).alias("c"))
    sums = (
        contributions.groupBy("product_id", F.col("c.as_of").alias("as_of"))
        .agg(F.sum("c.u").cast("bigint").alias("units"), F.sum("c.a").cast("bigint").alias("actual"))
        .filter((F.col("units") > 0) | (F.col("actual") > 0))
    )
    forecast = mean_forecast(F.col("units"), F.lit(lookback_days), horizon_days)
    return sums.select(
        "product_id",
        "as_of",
        "units",
        forecast.alias("forecast"),
        "actual",
        F.abs(forecast - F.col("actual")).alias("abs_error"),
    )


# ---------------------------------------------------------------------------
# The language-model path.

# The forecast prompt: product attributes, the sales count, and the question.
PROMPT_TEMPLATE = (
    "Product: %s\n"
    "Category: %s\n"
    "Recent Sales Count: %s\n"
    "\n"
    "Predict how many units will sell in the next {horizon} days. Reply with the unit count only."
)


def render_prompts(summary: DataFrame, horizon_days: int = 7, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One forecast prompt per product summary row; NULL attributes print as empty.

    ``template`` takes name, category and sales count as three ``%s`` slots
    and may name the horizon as ``{horizon}``.
    """
    prompt = F.format_string(
        template.replace("{horizon}", str(horizon_days)),
        F.coalesce(F.col("product_name"), F.lit("")),
        F.coalesce(F.col("category"), F.lit("")),
        F.col("recent_sales_count").cast("string"),
    )
    return summary.select("product_id", prompt.alias("prompt"))


def parse_predictions(replies: DataFrame, body: str = "body") -> DataFrame:
    """Unit count of each model reply, flagged when unusable.

    reply_text is the first content block's text without surrounding white
    space; prediction is that text as BIGINT when it is only ASCII digits.
    ``valid_json`` tells a failed call (NULL or broken body) from a reply that
    was delivered but holds no usable count.
    """
    document = F.when(is_one_json_value(F.col(body)), F.try_parse_json(F.col(body)))
    parsed = replies.withColumn("_doc", document)
    text = F.expr("try_variant_get(_doc, '$.content[0].text', 'string')")
    with_text = parsed.withColumn("reply_text", strip_text(text))
    reply_text = F.col("reply_text")
    prediction = F.when(reply_text.rlike("^[0-9]+$"), reply_text.try_cast("bigint"))
    return (
        with_text.withColumn("valid_json", F.col("_doc").isNotNull())
        .withColumn("prediction", prediction)
        .withColumn("ok", F.col("prediction").isNotNull())
        .drop("_doc")
    )


def latest_run(df: DataFrame, run_col: str = "run_ts") -> DataFrame:
    """Rows of the latest run in the table (a scalar subquery, evaluated once)."""
    return df.filter(F.col(run_col) == df.select(F.max(run_col)).scalar())


def latest_model_forecasts(parsed: DataFrame) -> DataFrame:
    """Per product, the usable forecast of the latest run.

    Retried calls give a product several replies in one run: the latest ok
    reply by (replied_at, reply_id) wins; prediction is NULL if none is ok.
    """
    order = F.when(F.col("ok"), F.struct("replied_at", "reply_id"))
    return (
        latest_run(parsed)
        .groupBy("product_id", "run_ts")
        .agg(F.max_by("prediction", order).alias("prediction"), F.count(F.lit(1)).alias("replies"))
        .select(
            "product_id",
            "run_ts",
            "prediction",
            F.col("prediction").isNotNull().alias("ok"),
            "replies",
        )
    )


def apply_model_forecasts(inventory: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the usable model forecasts of one run; failed products stay untouched."""
    usable = latest.filter(F.col("ok")).select(
        "product_id", F.col("prediction").alias("forecasted_demand"), "run_ts"
    )
    run_ts = latest.select(F.max("run_ts")).scalar()
    return upsert_forecasts(inventory, usable, run_ts)


def model_reply_quality(parsed: DataFrame) -> DataFrame:
    """Per run: calls, products, usable replies, failed calls, unusable replies
    and products that needed a retry."""
    per_product = parsed.groupBy("run_ts", "product_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if(~F.col("valid_json")).alias("failed_calls"),
        F.count_if(F.col("valid_json") & ~F.col("ok")).alias("unusable"),
    )
    return per_product.groupBy("run_ts").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.count(F.lit(1)).alias("products"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("failed_calls").cast("bigint").alias("failed_calls"),
        F.sum("unusable").cast("bigint").alias("unusable"),
        F.count_if(F.col("calls") > 1).alias("retried_products"),
    )


def model_vs_mean_forecast(latest: DataFrame, mean: DataFrame) -> DataFrame:
    """The latest model forecast beside the mean-method forecast per product."""
    m = mean.select("product_id", F.col("forecasted_demand").alias("mean_forecast"))
    joined = latest.select("product_id", F.col("prediction").alias("model_forecast")).join(
        m, "product_id", "left"
    )
    mean_forecast_ = F.coalesce(F.col("mean_forecast"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "model_forecast",
        mean_forecast_.alias("mean_forecast"),
        (F.col("model_forecast") - mean_forecast_).alias("difference"),
    )
