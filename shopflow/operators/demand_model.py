"""Demand learned from sales history: Poisson regression on how fast a product sold over several trailing windows.

The model is trained on past days, for which the sales that followed are known, and then applied to the latest one.
Most products sell a unit or two a week, so a month's mean is mostly chance; the model learns how much weight each
window deserves.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.forecast import dated_sales

HORIZON_DAYS = 7
WINDOWS = (7, 28, 84)
TRAINING_WEEKS = 8


def sales_before(daily: DataFrame, days: Sequence[date], first_day: date, windows: Sequence[int] = WINDOWS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What was known about each product on some days, and what it sold next.

    One row per product and ``day`` for products with sales until then: ``pace_<window>``, the logarithm of its units in
    the days of the window that end at ``day``, scaled to the horizon, and ``next_units``, its units in the horizon after ``day``. The table is
    taken to start at ``first_day``. Each row of daily sales is sent to the given days only, and sums are combined before the shuffle.
    """
    sold = dated_sales(daily).select("product_id", F.to_date("event_date").alias("sold_on"), "daily_sales")
    seen = sold.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
    age = F.date_diff("day", "sold_on")

    def units(low: int, high: int):
        return F.sum(F.when(age.between(low, high), F.col("daily_sales")).otherwise(0))

    by_day = seen.where(age >= -horizon).groupBy("product_id", "day").agg(
        F.max(age).alias("oldest"), units(-horizon, -1).alias("next_units"), *[units(0, w - 1).alias(f"units_{w}") for w in windows])
    length = F.date_diff("day", F.lit(first_day)) + 1
    # A tenth of a unit keeps the logarithm finite where nothing was sold.
    paces = [F.log(F.col(f"units_{w}") * horizon / F.least(F.lit(w), length) + 0.1).alias(f"pace_{w}") for w in windows]
    return by_day.where("oldest >= 0").select("product_id", "day", *paces, "next_units")


def predict_demand(daily: DataFrame, as_of: date, windows: Sequence[int] = WINDOWS, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """``product_id, predicted_units`` expected over the 7 days after ``as_of``, for products with sales until then.

    Only sales up to ``as_of`` are used. The model learns from the last ``weeks`` weeks for which the table holds a
    history and a full week after it. If there is none, or nothing was sold in them, the mean forecast over the longest window is given.
    """
    known = dated_sales(daily).where(F.to_date("event_date") <= F.lit(as_of))
    first = known.select(F.to_date(F.min("event_date"))).first()[0] or as_of
    past = [as_of - timedelta(HORIZON_DAYS * k) for k in range(1, weeks + 1)]
    past = [day for day in past if day >= first]
    paces = [f"pace_{w}" for w in windows]
    assembler = VectorAssembler(inputCols=paces, outputCol="features")
    now = sales_before(known, [as_of], first, windows)
    examples = assembler.transform(sales_before(known, past, first, windows)).checkpoint() if past else None
    if examples is None or not examples.where("next_units > 0").limit(1).count():
        return now.select("product_id", (F.exp(paces[-1]) - 0.1).alias("predicted_units"))
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", regParam=1e-4, featuresCol="features", labelCol="next_units", predictionCol="predicted_units")
    return regression.fit(examples).transform(assembler.transform(now)).select("product_id", "predicted_units")


def forecast_errors(predictions: DataFrame, daily: DataFrame, as_of: date, lookback: int = 28) -> DataFrame:
    """How a forecast did against what was sold in the 7 days after ``as_of``, next to the mean over ``lookback`` days.

    One row: ``products``, the summed squared errors of log(1 + units) as ``model_error`` and ``mean_error``, and the units
    sold and predicted in total.
    """
    sold = dated_sales(daily).withColumn("age", F.date_diff(F.lit(as_of), F.to_date("event_date")))
    units = sold.groupBy("product_id").agg(
        F.sum(F.when(F.col("age").between(-HORIZON_DAYS, -1), F.col("daily_sales")).otherwise(0)).alias("actual"),
        (F.sum(F.when(F.col("age").between(0, lookback - 1), F.col("daily_sales")).otherwise(0)) * HORIZON_DAYS / lookback).alias("mean"))

    def error(forecast: str):
        return F.sum((F.log1p(forecast) - F.log1p("actual")) ** 2)

    return predictions.join(units, "product_id").agg(
        F.count("*").alias("products"), error("predicted_units").alias("model_error"), error("mean").alias("mean_error"),
        F.sum("actual").alias("sold_units"), F.sum("predicted_units").alias("predicted_units"))
