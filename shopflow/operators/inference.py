"""Model calls across the cluster and the forecast path that uses them.

A caller supplies a model factory; each task builds one model and calls it
once per prompt row of its partition, so concurrency is bounded by the
number of partitions. A failed call is captured per row instead of ending
the job. Because a retried task calls the model again, callers should
persist the replies (write them) before using them more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.forecast import parse_predictions, render_prompts
from shopflow.operators.inventory import upsert_forecasts
from shopflow.operators.sales import first_products, product_summary

REPLY_FIELDS = [
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
]


def batch_infer(
    prompts: DataFrame,
    model_factory: Callable[[], Callable[[str, int], str]],
    max_tokens: int = 100,
    prompt_col: str = "prompt",
    parallelism: int | None = None,
) -> DataFrame:
    """Call the model once per prompt row; add ``response`` and ``error``.

    ``model_factory()`` returns a callable ``model(prompt, max_tokens) -> str``
    giving the raw reply document. Exceptions become the row's error text.
    ``parallelism`` spreads the prompts over exactly that many tasks, which
    bounds how many calls run at once (one model per task).
    """
    schema = T.StructType(list(prompts.schema.fields) + REPLY_FIELDS)
    if parallelism is not None:
        prompts = prompts.repartition(parallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            responses, errors = [], []
            for prompt in pdf[prompt_col]:
                try:
                    responses.append(model(prompt, max_tokens))
                    errors.append(None)
                except Exception as err:
                    responses.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pdf.assign(response=responses, error=errors)

    return prompts.mapInPandas(call, schema)


def model_forecasts(summary: DataFrame, model_factory, horizon_days: int = 7, max_tokens: int = 100) -> DataFrame:
    """Prompt per product, model reply, parsed count: product_id, response, error,
    reply_text, prediction, ok."""
    replies = batch_infer(render_prompts(summary, horizon_days), model_factory, max_tokens)
    parsed = parse_predictions(replies, body="response")
    return parsed.select("product_id", "response", "error", "reply_text", "prediction", "ok")


def refresh_forecasts_with_model(
    replies: DataFrame, inventory: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert the usable model forecasts (from persisted replies) into the
    inventory; failed or unusable replies leave the product's row unchanged."""
    usable = replies.filter(F.col("ok")).select(
        "product_id", F.col("prediction").alias("forecasted_demand")
    )
    return upsert_forecasts(inventory, usable, run_ts)


def refresh_forecasts_via_model(
    daily: DataFrame,
    inventory: DataFrame,
    run_ts: datetime,
    model_factory,
    replies_path: str,
    limit: int | None = None,
    horizon_days: int = 7,
    max_tokens: int = 100,
) -> DataFrame:
    """The daily refresh through a model: summarise gold per product (the first
    ``limit`` products by id when given), prompt and call the model, persist
    the replies, then upsert the usable counts into the inventory.

    Replies are written to ``replies_path`` before they are used, so the
    model is called once per product even though the upsert reads them again.
    """
    summary = product_summary(daily)
    if limit is not None:
        summary = first_products(summary, limit)
    model_forecasts(summary, model_factory, horizon_days, max_tokens).write.mode("overwrite").parquet(replies_path)
    replies = daily.sparkSession.read.parquet(replies_path)
    return refresh_forecasts_with_model(replies, inventory, run_ts)
