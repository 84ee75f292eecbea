"""Learned suggestions and demand: hand-made cases, and accuracy on held-out data."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shopflow.operators import demand_model, personal
from shopflow.plans import forecasting

DAY = dt.datetime(2025, 10, 1)


@pytest.fixture(scope="module")
def history(spark):
    """Two groups of items that different people look at; values are made up for the test."""
    seen = [(f"u{u}", f"{'ab'[u % 2]}{i}", i) for u in range(20) for i in range(6) if (u + i) % 5]
    seen += [("", "a1", 1), ("new", "b1", 1), ("all", "a0", 0), ("all", "a0", 0)]
    seen += [("all", f"{g}{i}", i) for g in "ab" for i in range(6) if (g, i) not in {("a", 0), ("b", 5)}]
    rows = [(n, user, item, "view", DAY + dt.timedelta(hours=hour)) for n, (user, item, hour) in enumerate(seen)]
    rows += [(900, None, "a1", "view", DAY), (901, "u1", "a1", None, DAY), (902, "u1", "odd", "view", None)]
    return spark.createDataFrame(rows, "interaction_id long, user_id string, item_id string, event_type string, event_ts timestamp")


def test_latest_item_is_held_out(history):
    split = personal.split_latest(history)
    held = {r.user_id: r.item_id for r in split.held_out.collect()}
    assert held["u1"] == "b5" and held["u0"] == "a4" and held["all"] == "a5" and not {"", "new"} & held.keys()
    train = {tuple(r) for r in split.train.collect()}
    assert not train & set(held.items()) and ("", "a1") in train and "odd" not in {item for _, item in train}


def test_suggestions_are_new_and_from_the_own_group(history):
    train = history.dropna("any").select("user_id", "item_id").distinct()
    rows = personal.suggest_items(train, 3).collect()
    known, found = {tuple(r) for r in train.collect()}, {}
    for r in sorted(rows, key=lambda r: r.rank):
        assert (r.user_id, r.item_id) not in known
        found.setdefault(r.user_id, []).append((r.item_id, r.score))
    assert [item for item, _ in found.pop("all")] == ["b5"]
    assert found.keys() == {user for user, _ in known} - {"all"} and {len(x) for x in found.values()} == {3}
    assert found["u2"][0][0][0] == "a" and found["u1"][0][0][0] == "b"
    assert all([s for _, s in x] == sorted((s for _, s in x), reverse=True) for x in found.values())


def test_popular_items_follow_where_nothing_is_similar(spark):
    pairs = [("a", "x"), ("b", "y"), ("c", "y"), ("d", "z")]
    rows = personal.suggest_items(spark.createDataFrame(pairs, "user_id string, item_id string"), 2).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.item_id) for r in rows] == [
        ("a", "y"), ("a", "z"), ("b", "x"), ("b", "z"), ("c", "x"), ("c", "z"), ("d", "y"), ("d", "x")]


def sales(spark, rows):
    """Rows of product, days before the last known one, units."""
    as_of = dt.datetime(2026, 5, 24)
    return spark.createDataFrame([(p, as_of - dt.timedelta(age), n) for p, age, n in rows], "product_id string, event_date timestamp, daily_sales long")


def test_sales_before_a_day(spark):
    daily = sales(spark, [("a", 0, 2), ("a", 6, 3), ("a", 7, 4), ("a", -1, 5), ("a", -8, 9), ("late", -2, 1), (None, 0, 1)])
    day = dt.date(2026, 5, 24)
    row, = demand_model.sales_before(daily, [day], day - dt.timedelta(13), (7, 28)).withColumns(
        {c: F.round(F.exp(c), 6) for c in ("pace_7", "pace_28")}).collect()
    assert tuple(row) == ("a", day, 5.1, 4.6, 5)


def test_demand_ignores_later_sales_and_short_histories(spark):
    day, known = dt.date(2026, 5, 24), [(p, age, 1 + (age + int(p)) % 3) for p in "123" for age in range(0, 60, int(p))]
    before = {r[0]: r[1] for r in demand_model.predict_demand(sales(spark, known), day).collect()}
    after = {r[0]: r[1] for r in demand_model.predict_demand(sales(spark, known + [("1", -3, 500), ("9", -1, 5)]), day).collect()}
    assert after == pytest.approx(before) and before["1"] > before["2"] > before["3"] > 0
    short = demand_model.predict_demand(sales(spark, [("a", 0, 2), ("a", 1, 2)]), day).first()
    assert short.predicted_units == pytest.approx(14)
    assert not demand_model.predict_demand(sales(spark, []), day).collect()


def test_demand_model_beats_the_mean(spark, data_root, scratch):
    forecasting.train_demand_model(spark, f"{data_root}/sf0.01", root=scratch + "/run")
    quality = spark.read.parquet(f"{scratch}/run/evaluation").first()
    assert quality.products >= 100 and quality.model_error <= 0.97 * quality.mean_error
    assert abs(quality.predicted_units / quality.sold_units - 1) <= 0.2


def test_votes_reach_a_shopper_in_one_row_for_each_known_item(spark, monkeypatch):
    # Made-up shoppers. Votes dealt by user and item would each take a row with both ids in the shuffle.
    train = spark.createDataFrame([(u, i) for u, items in (("x", "ab"), ("y", "bc"), ("z", "cd")) for i in items], "user_id string, item_id string")
    ranked, best_items = [], personal.best_items
    monkeypatch.setattr(personal, "best_items", lambda scores, items: ranked.append(scores) or best_items(scores, items))
    personal.suggest_items(train, items=2)
    plan = ranked[0]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+, [a-z]", plan)
