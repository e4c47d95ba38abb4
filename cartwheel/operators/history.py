"""Customer history: type 2 dimensions, point-in-time joins and snapshots.

Two type 2 dimensions are offered:

- ``dim_customer_scd2`` follows the warehouse model as coded: one open
  current row per customer from signup and a zero-length historical row per
  change-log row.
- ``customer_history`` follows the documented design: contiguous validity
  ranges built from the change log, with no gaps or overlaps per customer.

Both are built without joining every version of a customer to every other;
the documented history reduces the change log per customer and day before
its one window per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_text, ntz, surrogate_key

HISTORY_COLUMNS = ("customer_key", "customer_id", "email", "status", "region",
                   "lifetime_value", "valid_from", "valid_to", "is_current", "version_type")


def version_key(customer_id: str | Column = "customer_id",
                valid_from: str | Column = "valid_from") -> Column:
    return surrogate_key(customer_id, date_text(valid_from))


def midnight(c: str | Column) -> Column:
    """A date as a zone-less timestamp at midnight."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz")


def dim_customer_scd2(raw_customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Type 2 customer dimension as the warehouse codes it.

    Current rows open at signup and never close; each change-log row (repeats
    and unknown customers included) becomes a zero-length historical row
    carrying the old values. Rows starting on one day share a key.
    """
    current = raw_customers.select(
        "customer_id", "email", F.col("customer_status").alias("status"), "region",
        "lifetime_value", F.col("signup_date").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"), F.lit("current").alias("version_type"))
    historical = customer_updates.select(
        "customer_id", F.col("old_email").alias("email"), F.col("old_status").alias("status"),
        F.col("old_region").alias("region"),
        F.lit(None).cast("decimal(12,2)").alias("lifetime_value"),
        F.col("email_change_date").alias("valid_from"),
        midnight("email_change_date").alias("valid_to"),
        F.lit(False).alias("is_current"), F.lit("historical").alias("version_type"))
    versions = current.unionByName(historical)
    return versions.select(version_key().alias("customer_key"), *HISTORY_COLUMNS[1:])


def customer_history(raw_customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Type 2 customer history as documented, from the change log.

    Per customer, changes are ordered by date and, on one day, by their old
    email, status and region (NULLs first). Change i yields a version with its
    old values from the previous change (signup for the first) to its own
    date; the current version holds the customer's present values from the
    last change (or signup) on, open-ended. Versions that do not end after
    they start are dropped, which also removes exact repeats of a change.
    Changes of unknown customers are ignored.

    Only the first change of a customer's day (in that order) can open a
    version that lasts; the later ones of the same day would start and end
    on that day. So the log is first reduced to one row per customer and day
    with a partially aggregated minimum, which keeps a customer with a very
    long log from gathering all of it in one task. The per-day rows and the
    current rows then meet in one window per customer, bounded by the number
    of days with changes.
    """
    first_of_day = customer_updates.groupBy(
        "customer_id", F.col("email_change_date").alias("changed_on")
    ).agg(F.min(F.struct(F.col("old_email").alias("email"), F.col("old_status").alias("status"),
                         F.col("old_region").alias("region"))).alias("_old"))
    changes = first_of_day.select(
        "customer_id", "changed_on", "_old.email", "_old.status", "_old.region",
        F.lit(None).cast("decimal(12,2)").alias("lifetime_value"),
        F.lit(None).cast("date").alias("signup_date"), F.lit(False).alias("is_current"))
    current = raw_customers.select(
        "customer_id", F.lit(None).cast("date").alias("changed_on"), "email",
        F.col("customer_status").alias("status"), "region", "lifetime_value", "signup_date",
        F.lit(True).alias("is_current"))
    rows = changes.unionByName(current)
    per_customer = Window.partitionBy("customer_id")
    ordered = per_customer.orderBy(F.col("changed_on").asc_nulls_last())
    ranged = rows.select(
        "*",
        F.max("signup_date").over(per_customer).alias("_signup"),
        F.max(F.col("is_current").cast("int")).over(per_customer).alias("_known"),
        F.lag("changed_on").over(ordered).alias("_previous"),
    )
    valid_from = F.coalesce(F.col("_previous"), F.col("_signup"))
    valid_to = midnight("changed_on")
    versions = ranged.filter(F.col("_known") == 1).select(
        "customer_id", "email", "status", "region", "lifetime_value",
        valid_from.alias("valid_from"), valid_to.alias("valid_to"), "is_current",
        F.when(F.col("is_current"), "current").otherwise("historical").alias("version_type"),
    ).filter(F.col("is_current") | (F.col("valid_to") > midnight("valid_from")))
    return versions.select(version_key().alias("customer_key"), *HISTORY_COLUMNS[1:])


# A key is hot when it holds at least this share of the facts; at most
# 1 / HOT_KEY_SHARE keys can qualify, which bounds the list kept on the driver.
HOT_KEY_SHARE = 0.001
SALT_BUCKETS = 32


def hot_keys(facts: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least ``share`` of the rows of ``facts`` (at most 1/share keys).

    Rows are counted once, per key and with map-side partial aggregation; only
    the qualifying keys, a list of bounded length, reach the driver.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    threshold = counts.agg(F.sum("_n") * F.lit(share)).scalar()
    return [r[0] for r in counts.filter((F.col("_n") >= threshold) & F.col(key).isNotNull())
            .select(key).collect()]


def as_of_join(facts: DataFrame, history: DataFrame, key: str, time_col: str,
               columns: list[str] | tuple[str, ...], salt_hot_keys: bool = True,
               buckets: int = SALT_BUCKETS) -> DataFrame:
    """Attach the history version in force at each fact's time.

    Inner equi-join on ``key`` with the validity range as a residual
    condition (``valid_from <= t`` and ``t < valid_to`` or open), so Spark
    plans a hash or sort-merge join; facts before the first version drop out.
    With non-overlapping versions no fact is duplicated. Attached columns
    replace fact columns of the same name.

    Keys holding a large share of the facts (a guest account, say) would put
    all their facts in one join task, so their facts are spread over
    ``buckets`` salt values and only their versions are copied to every
    bucket; the result is the same.
    """
    h = history.select(F.col(key).alias("_hkey"), "valid_from", "valid_to",
                       *[F.col(c).alias(f"_h_{c}") for c in columns])
    t = F.col(time_col)
    cond = ((F.col(key) == F.col("_hkey"))
            & (t >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (midnight(t) < F.col("valid_to"))))
    hot = hot_keys(facts, key) if salt_hot_keys else []
    if hot:
        is_hot = F.col(key).isin(hot)
        facts_salted = facts.withColumn("_salt", F.when(
            is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(buckets))
        ).otherwise(F.lit(0)))
        h = h.withColumn("_hsalt", F.explode(F.when(
            F.col("_hkey").isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))
        ).otherwise(F.array(F.lit(0)))))
        joined = facts_salted.join(h, cond & (F.col("_salt") == F.col("_hsalt")), "inner")
    else:
        joined = facts.join(h, cond, "inner")
    kept = [c for c in facts.columns if c not in columns]
    return joined.select(*kept, *[F.col(f"_h_{c}").alias(c) for c in columns])


def status_since(history: DataFrame, status: str) -> DataFrame:
    """For customers whose current version has ``status``: when that version began."""
    return (history.filter(F.col("is_current") & (F.col("status") == status))
            .select("customer_id", F.col("valid_from").alias("since")))


SNAPSHOT_META = ("scd_id", "scd_updated_at", "valid_from", "valid_to")


def snapshot_step(previous: DataFrame | None, source: DataFrame, key: str, updated_at: str,
                  as_of: dt.datetime, invalidate_hard_deletes: bool = True) -> DataFrame:
    """One run of a timestamp-strategy snapshot; returns the whole next state.

    ``previous`` is the stored state (all versions) or None for the first
    run; ``source`` has one row per key and an ``updated_at`` column.

    - a key with no open version opens one at its update time;
    - a key whose update time is newer than its open version closes that
      version at the new time and opens another;
    - an open key missing from the source is closed at ``as_of`` when
      ``invalidate_hard_deletes`` is set;
    - anything else is unchanged, so rerunning a run changes nothing.

    Closed versions pass through untouched; open versions and the source
    meet in one full outer join on the key.
    """
    data_cols = [c for c in source.columns if c != updated_at]
    stamped = source.select(
        *data_cols,
        F.md5(F.concat_ws("|", F.col(key).cast("string"),
                          F.col(updated_at).cast("string"))).alias("scd_id"),
        F.col(updated_at).cast("timestamp_ntz").alias("scd_updated_at"),
        F.col(updated_at).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if previous is None:
        return stamped
    state_cols = data_cols + list(SNAPSHOT_META)
    closed = previous.filter(F.col("valid_to").isNotNull()).select(*state_cols)
    open_ = previous.filter(F.col("valid_to").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in state_cols])
    src = stamped.select(*[F.col(c).alias(f"s_{c}") for c in state_cols])
    joined = open_.join(src, F.col(f"o_{key}") == F.col(f"s_{key}"), "full_outer")
    has_open = F.col(f"o_{key}").isNotNull()
    has_src = F.col(f"s_{key}").isNotNull()
    newer = has_open & has_src & (F.col("s_scd_updated_at") > F.col("o_scd_updated_at"))
    close_at = (F.when(newer, F.col("s_scd_updated_at"))
                .when(has_open & ~has_src & F.lit(invalidate_hard_deletes), ntz(as_of)))
    old_version = F.when(has_open, F.struct(
        *[F.col(f"o_{c}").alias(c) for c in state_cols if c != "valid_to"],
        F.coalesce(close_at, F.col("o_valid_to")).alias("valid_to")))
    new_version = F.when(has_src & (~has_open | newer), F.struct(
        *[F.col(f"s_{c}").alias(c) for c in state_cols]))
    touched = (joined.select(F.explode(F.array(old_version, new_version)).alias("v"))
               .filter(F.col("v").isNotNull()).select("v.*"))
    return closed.unionByName(touched.select(*state_cols))


def replay_changes(raw_customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Customer history as one snapshot run on every change date would leave it.

    A customer shows the old values of its first change from signup on. The run
    on a change date closes the open version and opens another with the state
    after that day: the old values of the next change, or the present ones
    after the last. A version opens on every change date, also where no value
    differs; versions that do not outlast their start are dropped. Only
    customers with changes appear.

    What a day leaves depends only on the first change of the next day with
    changes, so the log is first reduced to one row per customer and day, and
    all runs are evaluated at once in one window per customer.
    """
    days = customer_updates.groupBy("customer_id", F.col("email_change_date").alias("day")).agg(
        F.min(F.struct(F.col("old_email").alias("email"), F.col("old_status").alias("status"),
                       F.col("old_region").alias("region"))).alias("before"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    runs = days.select("*", F.lag("day").over(in_order).isNull().alias("is_first"),
                       F.lead("day").over(in_order).alias("next_day"), F.lead("before").over(in_order).alias("after"))
    present = raw_customers.select("customer_id", "signup_date", F.struct(
        "email", F.col("customer_status").alias("status"), "region").alias("present"))

    def version(state: Column, start: Column, end: Column) -> Column:
        return F.struct(state.alias("state"), start.alias("valid_from"), midnight(end).alias("valid_to"))

    opened = version(F.coalesce("after", "present"), F.col("day"), F.col("next_day"))
    at_signup = version(F.col("before"), F.col("signup_date"), F.col("day"))
    return (runs.join(present, "customer_id")
            .select("customer_id", F.explode(F.when(F.col("is_first"), F.array(at_signup, opened))
                                             .otherwise(F.array(opened))).alias("v"))
            .select("customer_id", "v.state.*", "v.valid_from", "v.valid_to")
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > midnight("valid_from"))))
