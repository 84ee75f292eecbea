"""Input that is almost right must not pass. All rows are made up for these tests."""

import pytest

from shopflow.operators.forecast import parse_predictions
from shopflow.plans.workspace import prepare_session
from shopflow.sources.buckets import bucket_folders, read_buckets, upsert_buckets
from shopflow.sources.events import parse_bronze_lines
from shopflow.sources.zones import current_version, import_interactions, publish_version, read_current


def test_only_a_whole_json_object_is_a_record(spark):
    prepare_session(spark)
    good = ['{"user_id":"a"}', ' {"user_id":"a","price":19.90} ', '{"user_id":"b","user_id":"a"}']
    bad = ['{"user_id":"a"} trailing', '{"user_id":"a"}{"user_id":"b"}', "{'user_id':'a'}", '{"user_id":"a","price":NaN}',
           '{"user_id":"a"}] junk', '{"user_id":"a"}} junk', '{"user_id":"a"', "[]", "null"]
    rows = parse_bronze_lines(spark.createDataFrame([(x,) for x in good + bad], "line string")).collect()
    assert [r.user_id for r in rows] == ["a"] * len(good) + [None] * len(bad)
    assert all(v is None for r in rows[len(good):] for v in r)
    assert rows[1].price == "19.90"


def test_white_space_may_surround_a_byte_order_mark(spark):
    prepare_session(spark)
    blank = ["", " ", "\ufeff", " \ufeff", "\ufeff ", " \ufeff \t"]
    marked = ['\ufeff{"user_id":"a"}', ' \ufeff {"user_id":"a"} ', '\ufeff\ufeff{"user_id":"a"}']
    rows = parse_bronze_lines(spark.createDataFrame([(x,) for x in blank + marked], "line string")).collect()
    assert [r.user_id for r in rows] == ["a", "a", None]


def test_only_a_whole_reply_gives_a_forecast(spark):
    prepare_session(spark)
    reply = '{"content":[{"type":"text","text":" 12\\n"}]}'
    bodies = [reply, reply[:-1] + ',"id":1,"id":2}', reply + " junk", reply + reply, reply + "] junk", reply[:-1], None, ""]
    rows = parse_predictions(spark.createDataFrame([(x,) for x in bodies], "body string")).collect()
    assert [r.prediction for r in rows] == [12, 12] + [None] * 6
    assert [r.valid_json for r in rows] == [True, True] + [False] * 6


def test_import_with_a_differing_header_keeps_the_last_one(spark, scratch):
    def write(name, header):
        spark.createDataFrame([(header,), ("u,i,view,5",)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    import_interactions(spark, write("good", "USER_ID,ITEM_ID,EVENT_TYPE,TIMESTAMP"), f"{scratch}/dataset")
    with pytest.raises(Exception):
        import_interactions(spark, write("bad", "user_id,item_id,event_type,timestamp"), f"{scratch}/dataset")
    assert read_current(spark, f"{scratch}/dataset").count() == 1


def test_a_missing_path_is_empty_and_a_broken_one_is_an_error(spark, scratch):
    assert current_version(spark, f"{scratch}/none") is None
    batch = spark.createDataFrame([("a",)], "k string")
    assert bucket_folders(spark, f"{scratch}/none") == (None, {})
    publish_version(spark, batch, f"{scratch}/table")
    upsert_buckets(batch, f"{scratch}/keyed", ("k",))
    [folder] = bucket_folders(spark, f"{scratch}/keyed")[1].values()
    spark.createDataFrame([("not parquet",)], "value string").write.mode("overwrite").text(folder)
    with pytest.raises(Exception):
        upsert_buckets(batch, f"{scratch}/keyed", ("k",))
    with pytest.raises(Exception):
        read_buckets(spark, f"{scratch}/keyed").count()
    assert read_current(spark, f"{scratch}/table").count() == 1
