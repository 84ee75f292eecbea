"""The model path with a deterministic stand-in model: every product is
called once, failures are captured per row, unusable replies never reach
the inventory. Replies are made up for the test."""

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from shopflow.operators.forecast import parse_predictions
from shopflow.operators.inference import batch_infer, refresh_forecasts_via_model
from shopflow.schemas import INVENTORY

# Python workers cannot import this test module; ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def echo_model():
    # Made-up replies keyed on the prompt text.
    def reply(prompt, max_tokens):
        if "Lamp" in prompt:
            raise RuntimeError("model unavailable")
        text = {"Kettle": " 12\n", "Mug": "about 12"}.get(prompt.split("\n")[0][9:], "-3")
        return json.dumps({"content": [{"type": "text", "text": text}]})

    return reply


def test_batch_infer_captures_errors(spark):
    prompts = spark.createDataFrame([("1", "Product: Kettle\n"), ("2", "Product: Lamp\n")], "product_id string, prompt string")
    rows = {r.product_id: r for r in batch_infer(prompts, echo_model).collect()}
    assert json.loads(rows["1"].response)["content"][0]["text"] == " 12\n" and rows["1"].error is None
    assert rows["2"].response is None and "model unavailable" in rows["2"].error


def test_batch_infer_bounds_parallelism(spark):
    prompts = spark.createDataFrame([(str(n), "Product: Kettle\n") for n in range(40)], "product_id string, prompt string")
    out = batch_infer(prompts, echo_model, parallelism=3)
    assert out.rdd.getNumPartitions() == 3 and out.count() == 40


def test_parse_predictions_flags_unusable(spark):
    bodies = [
        (1, json.dumps({"content": [{"type": "text", "text": " 12\n"}]})),
        (2, json.dumps({"content": [{"type": "text", "text": "about 12"}]})),
        (3, json.dumps({"content": [{"type": "text", "text": "-3"}]})),
        (4, json.dumps({"content": []})),
        (5, '{"content": [{"type": "text", "text": "1'),
        (6, None),
    ]
    df = spark.createDataFrame(bodies, "reply_id bigint, body string")
    got = {r.reply_id: (r.prediction, r.ok, r.valid_json) for r in parse_predictions(df).collect()}
    assert got == {1: (12, True, True), 2: (None, False, True), 3: (None, False, True),
                   4: (None, False, True), 5: (None, False, False), 6: (None, False, False)}


def test_refresh_via_model_with_limit(spark, scratch):
    daily = spark.createDataFrame(
        [("10", dt.datetime(2025, 5, 23), 2, "Kettle", "Kitchen"), ("2", dt.datetime(2025, 5, 25), 3, "Mug", "Kitchen"),
         ("3", dt.datetime(2025, 5, 25), 1, "Lamp", "Home")],
        "product_id string, event_date timestamp, daily_sales bigint, product_name string, category string",
    )
    inventory = spark.createDataFrame([("2", "Mug", "Kitchen", None, None, 40, 7, None)], INVENTORY)
    run_ts = dt.datetime(2025, 5, 27, 1)
    out = {r.product_id: r for r in refresh_forecasts_via_model(
        daily, inventory, run_ts, echo_model, f"{scratch}/replies", limit=2).collect()}
    assert out["10"].forecasted_demand == 12 and out["10"].timestamp == run_ts
    assert out["2"].forecasted_demand == 7 and out["2"].timestamp is None
    assert "3" not in out
    assert spark.read.parquet(f"{scratch}/replies").count() == 2
