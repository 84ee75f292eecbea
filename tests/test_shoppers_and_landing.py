"""Visits, bundles, landed fields and compaction on small tables. All rows are made up for these tests."""

import pytest

from helpers import duck_rows, spark_rows
from shopflow.operators.bundles import connected_items, product_bundles
from shopflow.operators.visits import shopper_visits
from shopflow.plans import landing, shoppers
from shopflow.plans.workspace import prepare_session, shared_root
from shopflow.sources.events import landed_fields, without_repeated_objects

CASES = [(shoppers.shopper_visits, shoppers.VISITS_SQL), (shoppers.product_bundles, shoppers.BUNDLES_SQL),
         (landing.discover_landed_schema, landing.LANDED_FIELDS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    assert sorted(spark_rows(job(spark, small)), key=repr) == sorted(duck_rows(small, sql), key=repr)


def test_a_visit_ends_after_the_pause_and_may_pass_midnight(spark):
    prepare_session(spark)
    rows = [("a", "x", "view", "2026-01-01 23:40:00"), ("a", "x", "view", "2026-01-01 23:40:00"), ("a", "y", "purchase", "2026-01-02 00:10:00"),
            ("a", None, "Purchase", "2026-01-02 00:40:01"), ("a", "x", "view", "2026-01-02 00:41:00"), ("a", "z", "view", "2026-01-05 00:00:00"),
            ("b", "x", None, "2026-01-01 00:00:00"), ("", "x", "view", "2026-01-01 00:00:00"), ("b", "x", "view", None)]
    events = spark.createDataFrame(rows, "user_id string, item_id string, event_type string, event_ts string")
    found = shopper_visits(events.withColumn("event_ts", events.event_ts.cast("timestamp"))).collect()
    assert sorted((r.user_id, r.visit, str(r.started_at)[5:], r.events, r.items, r.purchases) for r in found) == [
        ("a", 1, "01-01 23:40:00", 2, 2, 1), ("a", 2, "01-02 00:40:01", 2, 1, 0), ("a", 3, "01-05 00:00:00", 1, 1, 0),
        ("b", 1, "01-01 00:00:00", 1, 1, 0)]
    assert shopper_visits(events.withColumn("event_ts", events.event_ts.cast("timestamp")).limit(0)).count() == 0


def test_one_fifth_of_the_users_links_two_items(spark):
    shared_root(spark)
    # a and b share one of five users; c shares one of six with b.
    pairs = [("1", "a"), ("2", "a"), ("3", "a"), ("1", "b"), ("4", "b"), ("5", "b"), ("5", "c"), ("6", "c"), ("7", "c"), ("8", "c")]
    rows = product_bundles(spark.createDataFrame(pairs + pairs[:3], "USER_ID string, ITEM_ID string")).collect()
    assert sorted(map(tuple, rows)) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]


def test_long_chains_are_one_bundle(spark):
    shared_root(spark)
    names = [f"{(i * 37) % 60:02d}" for i in range(60)]
    chain = list(zip(names, names[1:], strict=False))
    links = spark.createDataFrame(chain + [(b, a) for a, b in chain], "item_id string, similar_item_id string")
    items = spark.createDataFrame([(name,) for name in names + ["x"]], "item_id string")
    assert {r.item_id: r.bundle_id for r in connected_items(items, links).collect()} == dict.fromkeys(names, "00") | {"x": "x"}


def test_landed_fields_by_exact_name_and_type(spark):
    prepare_session(spark)
    lines = ['{"a":1,"A":"1","n":null}', '﻿{"a":2.5e3,"o":{"a":true},"l":[1],"b":false}', '{"a":"x"', "[1]", "", "null", "{}", None]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("line", "TIMESTAMP'2026-01-01' AS landed_at")
    assert sorted((r.field, r.json_type, r.lines) for r in landed_fields(rows).collect()) == [
        ("A", "string", 1), ("a", "number", 2), ("b", "boolean", 1), ("l", "array", 1), ("n", "null", 1), ("o", "object", 1)]


def test_only_whole_repeats_of_an_object_go(spark):
    hour, later = "dataset/2026/03/01/05", "dataset/2026/03/01/06"
    objects = {f"{hour}/a": ["x", "y", "x"], f"{hour}/b": ["x", "y", "x"], f"{hour}/c": ["x", "x", "y"], f"{hour}/d": ["x", "y"],
               f"{later}/a": ["x", "y", "x"], f"{hour}/e": [""], f"{hour}/f": [None], f"{hour}/g": [""]}
    rows = [(key, line) for key, lines in objects.items() for line in lines]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "line_id long, object_key string, line string")
    left = {r.line_id for r in without_repeated_objects(table).collect()}
    assert {rows[i][0] for i in set(range(len(rows))) - left} == {f"{hour}/b", f"{hour}/g"}
    assert len(left) == len(rows) - 4
