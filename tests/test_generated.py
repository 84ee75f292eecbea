"""Generated event sets (with NULLs, repeated rows and repeated keys) checked
against a plain-Python brute force of the same rules. All values are made up."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators.clean import build_silver
from shopflow.operators.sales import build_daily_sales
from shopflow.schemas import EVENT_FIELDS

SCHEMA = "ingest_seq bigint, " + ", ".join(f"{c} string" for c in EVENT_FIELDS)

texts = st.sampled_from
event = st.tuples(
    texts(["u1", "u2", "u3", "", None]),
    texts(["10", "2", "3", None]),
    texts(["purchase", "view", "Purchase", None]),
    texts(["2025-05-23 10:00:00.000000", "2025-05-23 11:00:00.5", "2025-05-25 09:00:00", None]),
    texts(["2025-05-23", "2025-05-25", "25/05/2025", None]),
    texts(["Kettle", "Mug", None]),
    texts(["Kitchen", None]),
    texts(["20.00", "5", "n/a", "NaN", None]),
    texts(["4.5", "", None]),
)
event_lists = st.lists(event, min_size=1, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def rows_of(events):
    return [(i + 1,) + e for i, e in enumerate(events)]


def brute_silver(rows):
    first = {}
    for r in rows:
        key = (r[1], r[2], r[4])
        if key not in first or r[0] < first[key][0]:
            first[key] = r
    return sorted(first.values())


def to_float(text):
    if text is None:
        return None
    try:
        return float(text) if text.strip() else None
    except ValueError:
        return None


@given(event_lists)
@SETTINGS
def test_silver_keeps_first_per_key(spark, events):
    rows = rows_of(events)
    got = sorted(r.ingest_seq for r in build_silver(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [r[0] for r in brute_silver(rows)]


@given(event_lists)
@SETTINGS
def test_daily_sales_counts_and_means(spark, events):
    rows = rows_of(events)
    groups = defaultdict(list)
    for r in brute_silver(rows):
        if r[3] == "purchase":
            day = r[5] if r[5] in ("2025-05-23", "2025-05-25") else None
            groups[(r[2], day)].append(r)
    daily = build_daily_sales(build_silver(spark.createDataFrame(rows, SCHEMA))).collect()
    got = {(r.product_id, r.event_date.date().isoformat() if r.event_date else None): r for r in daily}
    assert set(got) == set(groups)
    for key, members in groups.items():
        assert got[key].daily_sales == len(members)
        prices = [to_float(m[8]) for m in members if to_float(m[8]) is not None]
        mean = got[key].avg_price
        if not prices:
            assert mean is None
        elif any(math.isnan(p) for p in prices):
            assert math.isnan(mean)
        else:
            assert abs(mean - sum(prices) / len(prices)) < 1e-4
        names = [m[6] for m in sorted(members) if m[6] is not None]
        assert got[key].product_name == (names[0] if names else None)


daily_rows = st.lists(
    st.tuples(st.sampled_from(["10", "2", "3"]), st.integers(min_value=0, max_value=40), st.integers(1, 5)),
    min_size=1, max_size=30,
)


@given(daily_rows)
@SETTINGS
def test_backtest_matches_brute_force(spark, rows):
    import datetime as dt

    from shopflow.operators.forecast import forecast_backtest

    base = dt.date(2025, 1, 1)
    sums = defaultdict(int)
    for pid, offset, sales in rows:
        sums[(pid, base + dt.timedelta(days=offset))] += sales
    daily = spark.createDataFrame(
        [(pid, dt.datetime.combine(day, dt.time()), n) for (pid, day), n in sums.items()],
        "product_id string, event_date timestamp, daily_sales bigint",
    )
    first, last = base + dt.timedelta(days=10), base + dt.timedelta(days=25)
    got = {(r.product_id, r.as_of): (r.units, r.forecast, r.actual, r.abs_error)
           for r in forecast_backtest(daily, first, last, horizon_days=3, lookback_days=7).collect()}
    want = {}
    for pid in {p for p, _ in sums}:
        a = first
        while a <= last:
            units = sum(n for (p, d), n in sums.items() if p == pid and a - dt.timedelta(days=6) <= d <= a)
            actual = sum(n for (p, d), n in sums.items() if p == pid and a < d <= a + dt.timedelta(days=3))
            if units or actual:
                forecast = (2 * 3 * units + 7) // 14
                want[(pid, a)] = (units, forecast, actual, abs(forecast - actual))
            a += dt.timedelta(days=1)
    assert got == want


count_rows = st.lists(
    st.tuples(
        st.sampled_from(["7", "8", "9"]),
        st.sampled_from(["dc-north", "store-017"]),
        st.integers(min_value=0, max_value=3),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=60)),
    ),
    min_size=1, max_size=30,
)


@given(count_rows)
@SETTINGS
def test_stock_levels_match_brute_force(spark, rows):
    import datetime as dt

    from shopflow.operators.inventory import current_stock_levels

    base = dt.datetime(2026, 5, 1)
    df = spark.createDataFrame(
        [(p, loc, base + dt.timedelta(hours=h), n) for p, loc, h, n in rows],
        "product_id string, location string, counted_at timestamp, on_hand int",
    )
    latest = {}
    for p, loc, h, n in rows:
        if n is None:
            continue
        key = (p, loc)
        if key not in latest or h > latest[key][0]:
            latest[key] = (h, n)
        elif h == latest[key][0]:
            latest[key] = (h, min(n, latest[key][1]))
    want = defaultdict(lambda: [0, 0, -1])
    for (p, _), (h, n) in latest.items():
        want[p][0] += n
        want[p][1] += 1
        want[p][2] = max(want[p][2], h)
    got = {r.product_id: (r.current_stock, r.locations, r.last_counted_at) for r in current_stock_levels(df).collect()}
    assert got == {p: (s, c, base + dt.timedelta(hours=h)) for p, (s, c, h) in want.items()}
