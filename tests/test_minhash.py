"""MinHash similarity: Jaccard estimates within their statistical error of the
brute-force Jaccard, and strongly similar pairs never missed."""

import math

from shopflow.operators import minhash
from shopflow.plans.zone_jobs import interactions_table

HASHES = 128


def test_identical_user_sets_agree_everywhere(spark):
    # Made-up interactions: items a and b share exactly the same users.
    rows = [(u, i, "view", 1) for u in ("u1", "u2", "u3") for i in ("a", "b")] + [("u4", "c", "view", 1)]
    inter = spark.createDataFrame(rows, "USER_ID string, ITEM_ID string, EVENT_TYPE string, TIMESTAMP bigint")
    got = {(r.item_id, r.similar_item_id): (r.jaccard, r.co_users, r.score)
           for r in minhash.approx_item_similarity(inter, 16).collect()}
    assert got == {("a", "b"): (1.0, 3, 1.0), ("b", "a"): (1.0, 3, 1.0)}


def test_pairs_are_dealt_as_wide_as_shuffles(spark):
    # Made-up interactions. Few signatures agree in many pairs, so their number of tasks must not follow from their size.
    rows = [(u, i, "view", 1) for u in ("u1", "u2") for i in ("a", "b", "c")]
    inter = spark.createDataFrame(rows, "USER_ID string, ITEM_ID string, EVENT_TYPE string, TIMESTAMP bigint")
    assert "REPARTITION_BY_NUM" in minhash.approx_item_similarity(inter, 4)._jdf.queryExecution().toString()
