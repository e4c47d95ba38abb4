"""Random small inputs checked against brute-force Python models, and
invariants that tie reports together on the sf0.01 tables."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators.history import as_of_join, customer_history, snapshot_step
from cartwheel.plans import queries

from .conftest import rows

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY0 = dt.date(2024, 1, 1)
days = st.integers(min_value=0, max_value=20).map(lambda n: DAY0 + dt.timedelta(days=n))
values = st.sampled_from(["a", "b", None])


def brute_history(customers, changes):
    """The documented history, one customer at a time, straight from its rules."""
    out = []
    for cid, signup, email, status, region in customers:
        mine = sorted({c for c in changes if c[0] == cid},
                      key=lambda c: (c[1], c[2] is not None, c[2] or "",
                                     c[3] is not None, c[3] or "", c[4] is not None, c[4] or ""))
        start = signup
        for _, changed, old_email, old_status, old_region in mine:
            if changed > start:
                out.append((cid, old_email, old_status, old_region, start, changed, False))
            start = changed
        out.append((cid, email, status, region, start, None, True))
    return sorted(out, key=str)


@SETTINGS
@given(signups=st.lists(days, min_size=1, max_size=3),
       changes=st.lists(st.tuples(st.integers(0, 3), days, values, values, values), max_size=8))
def test_history_matches_brute_force(spark, signups, changes):
    customers = [(f"C{i}", d, f"e{i}", "active", "EU") for i, d in enumerate(signups)]
    change_rows = [(f"C{i}", d, e, s, r) for i, d, e, s, r in changes]
    raw_c = rows(spark, "raw_customers", [
        dict(customer_id=c, signup_date=d, email=e, customer_status=s, region=r)
        for c, d, e, s, r in customers])
    raw_u = rows(spark, "customer_updates", [
        dict(customer_id=c, email_change_date=d, old_email=e, old_status=s, old_region=r)
        for c, d, e, s, r in change_rows])
    got = sorted(((r.customer_id, r.email, r.status, r.region, r.valid_from,
                   r.valid_to.date() if r.valid_to else None, r.is_current)
                  for r in customer_history(raw_c, raw_u).collect()), key=str)
    assert got == brute_history(customers, change_rows)
    # As-of lookups find exactly one version for every date from the first version on.
    history = customer_history(raw_c, raw_u)
    facts = spark.createDataFrame(
        [(f"C{i}", DAY0 + dt.timedelta(days=n)) for i in range(len(signups)) for n in range(22)],
        "customer_id string, order_date date")
    joined = as_of_join(facts, history, "customer_id", "order_date", ["status"])
    counts = joined.groupBy("customer_id", "order_date").count()
    assert counts.filter("count > 1").count() == 0
    firsts = {r.customer_id: r.first for r in history.groupBy("customer_id").agg(
        F.min("valid_from").alias("first")).collect()}
    expected = sum(1 for i in range(len(signups)) for n in range(22)
                   if DAY0 + dt.timedelta(days=n) >= firsts[f"C{i}"])
    assert joined.count() == expected


def brute_snapshot(runs):
    """Timestamp snapshot over runs of (run_time, {key: (value, updated_at)})."""
    versions = []  # [key, value, updated_at, valid_from, valid_to]
    for run_time, source in runs:
        open_ = {v[0]: v for v in versions if v[4] is None}
        for key, v in open_.items():
            if key not in source:
                v[4] = run_time
            elif source[key][1] > v[2]:
                v[4] = source[key][1]
        for key, (value, updated) in source.items():
            if key not in open_ or updated > open_[key][2]:
                versions.append([key, value, updated, updated, None])
    return sorted((tuple(v) for v in versions), key=str)


@SETTINGS
@given(st.lists(st.dictionaries(st.sampled_from("abcd"),
                                st.tuples(st.sampled_from("xyz"), st.integers(0, 3)),
                                max_size=4), min_size=1, max_size=4))
def test_snapshot_runs_match_brute_force(spark, run_sources):
    base = dt.datetime(2024, 1, 1)
    runs = []
    for i, src in enumerate(run_sources):
        run_time = base + dt.timedelta(days=10 * (i + 1))
        runs.append((run_time, {k: (v, base + dt.timedelta(days=10 * i + d))
                                for k, (v, d) in src.items()}))
    state = None
    for run_time, src in runs:
        df = spark.createDataFrame([(k, v, u) for k, (v, u) in src.items()],
                                   "id string, value string, updated_at timestamp_ntz")
        state = snapshot_step(state, df, "id", "updated_at", run_time)
        # Rebuild the few state rows as a fresh frame so plans stay short across runs.
        state = spark.createDataFrame(state.collect(), state.schema)
    got = sorted(((r.id, r.value, r.scd_updated_at, r.valid_from, r.valid_to)
                  for r in state.collect()), key=str)
    assert got == brute_snapshot(runs)


def total(df, column):
    value = df.agg(F.sum(column)).first()[0]
    return Decimal(value) if value is not None else Decimal(0)


def test_documented_history_has_no_gaps_or_overlaps(spark, data_dir):
    history = queries.customer_history_from_changes(spark, f"{data_dir}/sf0.01")
    from cartwheel.operators.quality import check_scd2_no_overlaps, check_scd2_one_current
    assert check_scd2_no_overlaps(history, strict=True).count() == 0
    assert check_scd2_one_current(history, strict=True).count() == 0


def brute_overlaps(versions, strict):
    found = []
    for key, cust, start, end in versions:
        for key_b, cust_b, start_b, end_b in versions:
            if cust_b != cust or key_b == key:
                continue
            if end_b is None and not strict:
                continue
            if (end_b is None or start < end_b) and (end is None or end > start_b):
                found.append((cust, start, end))
                break
    return sorted(found, key=str)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("kl"), st.sampled_from("AB"), st.integers(0, 6),
                          st.one_of(st.none(), st.integers(0, 8))), max_size=7),
       st.booleans())
def test_overlap_check_matches_brute_force(spark, specs, strict):
    from cartwheel.operators.quality import check_scd2_no_overlaps
    day = lambda n: DAY0 + dt.timedelta(days=n)
    versions = [(f"{k}{s}", c, day(s), None if e is None else dt.datetime.combine(day(e), dt.time()))
                for k, c, s, e in specs]
    dim = spark.createDataFrame(
        versions, "customer_key string, customer_id string, valid_from date, "
                  "valid_to timestamp_ntz").withColumn("is_current", F.col("valid_to").isNull())
    got = sorted(((r.customer_id, r.valid_from, r.valid_to)
                  for r in check_scd2_no_overlaps(dim, strict).collect()), key=str)
    expected = brute_overlaps([(k, c, dt.datetime.combine(s, dt.time()), e)
                               for k, c, s, e in versions], strict)
    assert got == [(c, s.date(), e) for c, s, e in expected]
