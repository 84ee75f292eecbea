"""Sources and sinks: round trips through CSV and bronze, landed-line parsing,
versioned publishing and the gold-parts reader. Text values are made up for
the tests and deliberately awkward."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from shopflow.sources import events as ev
from shopflow.sources import zones as zn

AWKWARD = ["plain", "comma, inside", 'quote " inside', "  edge spaces  ", "Ünïcødé ✓", "", 'both, "x"']


def test_interactions_csv_round_trip(spark, scratch):
    rows = [(u, f"i{n}", "view", 1700000000 + n) for n, u in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "USER_ID string, ITEM_ID string, EVENT_TYPE string, TIMESTAMP bigint")
    zn.export_interactions(df, f"{scratch}/export")
    back = zn.import_interactions(spark, f"{scratch}/export", f"{scratch}/dataset")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_import_fails_on_bad_timestamp_and_keeps_previous(spark, scratch):
    good = spark.createDataFrame([("u", "i", "view", 1)], "USER_ID string, ITEM_ID string, EVENT_TYPE string, TIMESTAMP bigint")
    zn.export_interactions(good, f"{scratch}/good")
    zn.import_interactions(spark, f"{scratch}/good", f"{scratch}/dataset")
    bad = spark.createDataFrame([("u", "i", "view", "12.5")], "USER_ID string, ITEM_ID string, EVENT_TYPE string, TIMESTAMP string")
    bad.write.option("header", True).csv(f"{scratch}/bad")
    with pytest.raises(Exception):
        zn.import_interactions(spark, f"{scratch}/bad", f"{scratch}/dataset")
    assert zn.read_current(spark, f"{scratch}/dataset").count() == 1


def test_import_fails_on_wrong_header(spark, scratch):
    wrong = spark.createDataFrame([("u", "i", "view", 1)], "USER string, ITEM_ID string, EVENT_TYPE string, TIMESTAMP bigint")
    wrong.write.option("header", True).csv(f"{scratch}/wrong")
    with pytest.raises(Exception):
        zn.import_interactions(spark, f"{scratch}/wrong", f"{scratch}/dataset")


def test_bronze_round_trip_keeps_text(spark, scratch):
    rows = [(n, "2026-03-01 10:15:00", t, "7", "view", None, "", "n", "c", "1.0", "4.0") for n, t in enumerate(AWKWARD)]
    schema = "ingest_seq bigint, arrival_ts string, user_id string, product_id string, event_type string, " \
             "timestamp string, event_date string, product_name string, category string, price string, rating string"
    ev.write_bronze(spark.createDataFrame(rows, schema), f"{scratch}/bronze")
    back = ev.read_bronze(spark, f"{scratch}/bronze")
    got = sorted((r.ingest_seq, r.user_id, r.timestamp, r.event_date, r.ingest_hour) for r in back.collect())
    assert got == sorted((n, t, None, "", 10) for n, t, *_ in [(r[0], r[2]) for r in rows])
    assert os.path.isdir(f"{scratch}/bronze/ingest_date=2026-03-01/ingest_hour=10")


def test_bronze_takes_little_more_space_than_its_values(spark, scratch):
    texts = [F.lit("x").alias(name) for name in ev.EVENT_FIELDS]
    rows = spark.range(10_000).select(F.col("id").alias("ingest_seq"), F.lit("2026-03-01 10:15:00").alias("arrival_ts"), *texts)
    ev.write_bronze(rows, f"{scratch}/bronze")
    files = glob.glob(f"{scratch}/bronze/*/*/part-*")
    assert sum(os.path.getsize(f) for f in files) < 10_000 * 20
    assert ev.read_bronze(spark, f"{scratch}/bronze").where("category = 'x'").count() == 10_000


def test_bronze_hours_prunes_partitions(spark, scratch):
    rows = [(n, f"2026-03-01 {h:02d}:30:00", "u", "7", "view", None, None, None, None, None, None)
            for n, h in enumerate(range(0, 24))]
    schema = "ingest_seq bigint, arrival_ts string, user_id string, product_id string, event_type string, " \
             "timestamp string, event_date string, product_name string, category string, price string, rating string"
    ev.write_bronze(spark.createDataFrame(rows, schema), f"{scratch}/bronze")
    import datetime as dt

    df = ev.read_bronze_hours(spark, f"{scratch}/bronze", dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 1, 8))
    assert sorted(r.ingest_hour for r in df.collect()) == [5, 6, 7]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


LINES = [
    (1, '{"user_id": "a", "price": 19.90, "rating": "4.5"}'),
    (2, "﻿" + '{"user_id": "b", "USER_ID": "x"}'),
    (3, "   "),
    (4, "[]"),
    (5, "null"),
    (6, '{"user_id": "c", "pri'),
    (7, '{"product_name": "Caf\\u00e9 \\"Nova\\""}'),
    (8, "{}"),
]


def test_parse_bronze_lines(spark):
    df = spark.createDataFrame([(i, f"dataset/2026/03/01/00/o{i}", line) for i, line in LINES],
                               "line_id bigint, object_key string, line string")
    got = {r.line_id: r for r in ev.parse_bronze_lines(df).collect()}
    assert 3 not in got
    assert got[1].user_id == "a" and got[1].price == "19.90" and got[1].rating == "4.5"
    assert got[2].user_id == "b"
    assert got[7].product_name == 'Café "Nova"'
    for bad in (4, 5, 6, 8):
        assert all(got[bad][f] is None for f in ("user_id", "product_id", "price"))


def test_hour_folder_range():
    import datetime as dt

    lo, hi = ev.hour_folder_range(dt.datetime(2026, 4, 10), dt.datetime(2026, 4, 11))
    assert (lo, hi) == ("dataset/2026/04/10/00/", "dataset/2026/04/11/00/")


def test_union_gold_parts_errors(spark, scratch):
    with pytest.raises(zn.NoInputError):
        zn.union_gold_parts(spark, [])
    os.makedirs(f"{scratch}/empty")
    with open(f"{scratch}/empty/_SUCCESS", "w"):
        pass
    with pytest.raises(zn.NoInputError):
        zn.union_gold_parts(spark, [f"{scratch}/empty"])


def test_union_gold_parts_ignores_other_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/a")
    spark.range(5).write.parquet(f"{scratch}/b")
    with open(f"{scratch}/b/notes.txt", "w") as fh:
        fh.write("not parquet\n")
    assert zn.union_gold_parts(spark, [f"{scratch}/a", f"{scratch}/b"]).count() == 8


def test_publish_moves_pointer_only_after_write(spark, scratch):
    root = f"{scratch}/table"
    zn.publish_version(spark, spark.range(2), root)
    assert zn.read_current(spark, root).count() == 2
    zn.publish_version(spark, spark.range(7), root)
    assert zn.read_current(spark, root).count() == 7


def test_read_bronze_hour_folders_reads_only_the_range(spark, scratch):
    import datetime as dt

    root = f"{scratch}/dataset"
    for day, hour, user in [(9, 23, "before"), (10, 0, "first"), (10, 13, "inside"), (11, 0, "after")]:
        folder = f"{root}/2026/04/{day:02d}/{hour:02d}"
        os.makedirs(folder)
        with open(f"{folder}/object-1", "w") as fh:
            fh.write('{"user_id": "%s", "product_id": "7"}\n' % user)
    df = ev.read_bronze_hour_folders(spark, root, dt.datetime(2026, 4, 10), dt.datetime(2026, 4, 11))
    assert sorted(r.user_id for r in df.collect()) == ["first", "inside"]
    assert ev.read_bronze_hour_folders(spark, root, dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)).count() == 0


def test_event_csv_reader_keeps_text_and_turns_null_into_empty(spark, scratch):
    values = AWKWARD + [None, "line\nbreak"]
    rows = [(str(n), "2026-03-01 10:00:00.000000", v) for n, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ingest_seq string, arrival_ts string, product_name string")
    (
        df.write.option("header", True).option("quote", '"').option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(f"{scratch}/feed")
    )
    back = ev.read_event_csv(spark, f"{scratch}/feed", multi_line=True)
    got = {int(r.ingest_seq): r.product_name for r in back.collect()}
    assert got == {n: ("" if v is None else v) for n, v in enumerate(values)}


def test_landed_zone_by_folder_reads_only_the_range(spark, scratch):
    import datetime as dt

    # Made-up landed lines; the second sits in an in-range folder but carries an older event time.
    rows = [
        (1, "dataset/2026/04/09/23/o1", '{"user_id": "before", "timestamp": "2026-04-09 23:10:00.1"}'),
        (2, "dataset/2026/04/10/05/o2", '{"user_id": "inside", "timestamp": "2026-04-08 05:00:00.1"}'),
        (3, "dataset/2026/04/11/00/o3", '{"user_id": "after", "timestamp": "2026-04-10 23:59:00.1"}'),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, object_key string, line string")
    ev.with_folder_partitions(lines).write.partitionBy("ingest_date", "ingest_hour").parquet(f"{scratch}/landed")
    df = ev.read_landed_hours(spark, f"{scratch}/landed", dt.datetime(2026, 4, 10), dt.datetime(2026, 4, 11))
    assert [(r.line_id, r.user_id) for r in df.collect()] == [(2, "inside")]
    assert "PartitionFilters: [isnotnull(ingest_date" in df._jdf.queryExecution().executedPlan().toString()
