"""Usage metrics over bastion audit exports.

Each function takes DataFrames with the audit columns it needs (extra
columns are fine) and returns a small result DataFrame.  Conventions shared
by all of them:

* Event logs can hold repeated copies of a row; copies share an id and every
  count is a count of distinct ids.
* Summary windows are strict (``> M(n)``), chart and ranking windows are
  inclusive (``>= M(n)`` / ``>= D(n)``); none has an upper bound.
* Text keys (user names, assets, protocols, platform names, operations)
  compare case-insensitively with trailing blanks ignored, see `norm_key`.
* Rankings order by count descending, then key ascending with NULL last,
  and number rows 1, 2, ... without ties.

Distinct counts are planned by Spark as a partial aggregate on the id, a
hash shuffle on the id (uniform, so a hot user cannot skew it) and a final
count, so no group is ever collected in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.functions.time import (
    day_cutoff,
    epoch_seconds,
    month_cutoff,
    peak_display,
    utc_day,
)

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def success() -> Column:
    """A login attempt that succeeded; NULL status is not success."""
    return F.col("status") == 1


def _count_ids(df: DataFrame, name: str = "n") -> DataFrame:
    return df.agg(F.count_distinct("id").alias(name))


# --- plain counts -----------------------------------------------------------

def user_count(users: DataFrame) -> DataFrame:
    """Accounts that are not service accounts (is_service_account = 0)."""
    return users.agg(F.count_if(F.col("is_service_account") == 0).cast("long").alias("n"))


def asset_count(assets: DataFrame) -> DataFrame:
    """All assets, active or not."""
    return assets.agg(F.count(F.lit(1)).alias("n"))


def organization_count(orgs: DataFrame) -> DataFrame:
    """All organizations."""
    return orgs.agg(F.count(F.lit(1)).alias("n"))


def online_session_count(sessions: DataFrame) -> DataFrame:
    """Sessions whose last state is unfinished, with no time bound."""
    return _count_ids(sessions.where(F.col("is_finished") == 0).select("id"))


def login_users(logins: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1,
                case_sensitive: bool = False) -> DataFrame:
    """Distinct user names with a successful login strictly after M(months).

    NULL names are not counted; names that match no account still count.
    """
    cut = month_cutoff(as_of, months)
    rows = logins.where(success() & (F.col("datetime") > F.lit(cut)) & F.col("username").isNotNull())
    return rows.agg(F.count_distinct(norm_key("username", case_sensitive)).alias("n"))


def approx_login_users(logins: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                       lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of `login_users` for very large login logs.

    Each task builds a DataSketches HLL sketch of 2^lg_config_k buckets
    (the default 16 gives a relative standard error of about 0.4%, so a 2%
    error is about five standard errors); only the fixed-size sketches
    are shuffled and merged, so memory does not grow with the number of
    users.  Small inputs stay in the sketch's exact list mode.  The sketch
    is one binary value, which keeps the aggregate in generated code (a
    HyperLogLog++ buffer of this precision would not be).
    """
    cut = month_cutoff(as_of, months)
    rows = logins.where(success() & (F.col("datetime") > F.lit(cut)) & F.col("username").isNotNull())
    sketch = F.hll_sketch_agg(norm_key("username"), lg_config_k)
    return rows.agg(F.hll_sketch_estimate(sketch).cast("double").alias("n"))


def session_count(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Sessions started strictly after M(months) (each session counts once)."""
    cut = month_cutoff(as_of, months)
    return _count_ids(sessions.where(F.col("date_start") > F.lit(cut)).select("id"))


def upload_count(ftp: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """File uploads strictly after M(months); failed transfers count too."""
    cut = month_cutoff(as_of, months)
    rows = ftp.where((F.col("date_start") > F.lit(cut)) & (norm_key("operate") == "upload"))
    return _count_ids(rows.select("id"))


def command_count(commands: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                  risk_level: int | None = None) -> DataFrame:
    """Commands whose epoch-second time is strictly after M(months).

    With `risk_level`, only commands of exactly that level are counted.  The
    cutoff is converted to epoch seconds so the filter stays on the raw
    column and reaches the Parquet scan.
    """
    cut = epoch_seconds(month_cutoff(as_of, months))
    cond = F.col("timestamp") > F.lit(cut)
    if risk_level is not None:
        cond = cond & (F.col("risk_level") == risk_level)
    return _count_ids(commands.where(cond).select("id"))


def ticket_count(tickets: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Tickets created strictly after M(months), any type or state."""
    cut = month_cutoff(as_of, months)
    return tickets.where(F.col("date_created") > F.lit(cut)).agg(F.count(F.lit(1)).alias("n"))


# --- session durations ------------------------------------------------------

def session_seconds(start: str = "date_start", end: str = "date_end") -> Column:
    """Whole seconds from start to end: exact microsecond difference,
    truncated toward zero, uncapped (negative from clock skew stays)."""
    return F.expr(f"(unix_micros(`{end}`) - unix_micros(`{start}`)) div 1000000")


def rounded_mean(total: str, count: str) -> Column:
    """Mean of integers rounded half away from zero, in exact integer
    arithmetic: sign(s) * ((2|s| + c) div 2c); NULL when c is 0."""
    return F.expr(
        f"CASE WHEN `{count}` > 0 THEN "
        f"(CASE WHEN `{total}` < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs(`{total}`) + `{count}`) div (2 * `{count}`)) END"
    )


def finished_sessions(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Distinct sessions started strictly after M(months) that have an end,
    with their duration in `seconds`."""
    cut = month_cutoff(as_of, months)
    rows = sessions.where((F.col("date_start") > F.lit(cut)) & F.col("date_end").isNotNull())
    return rows.select("id", session_seconds().alias("seconds")).dropDuplicates(["id"])


def max_session_seconds(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Longest session started after M(months); NULL when none qualifies.

    Copies of a row are identical, so the maximum needs no deduplication."""
    cut = month_cutoff(as_of, months)
    rows = sessions.where((F.col("date_start") > F.lit(cut)) & F.col("date_end").isNotNull())
    return rows.agg(F.max(session_seconds()).alias("seconds"))


def avg_session_seconds(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Mean duration in whole seconds, rounded half away from zero."""
    agg = finished_sessions(sessions, as_of, months).agg(
        F.sum("seconds").alias("s"), F.count(F.lit(1)).alias("c"))
    return agg.select(rounded_mean("s", "c").cast("long").alias("seconds"))


# --- rankings -----------------------------------------------------------------

def rank_top(counts: DataFrame, key: str, n: str = "n", k: int | None = None) -> DataFrame:
    """Number groups by `n` descending, then `key` ascending with NULL last.

    With `k`, Spark plans ``orderBy().limit(k)`` as a TakeOrderedAndProject:
    each task keeps its own top k and only those rows meet, so the ranking
    never gathers all groups in one place.
    """
    order = [F.col(n).desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), key, n)


def top_platforms(assets: DataFrame, platforms: DataFrame, k: int = 3) -> DataFrame:
    """Platform names with the most assets.

    Assets are first counted per platform_id (a map-side partial
    aggregation), so the join sees one row per platform id however many
    assets share one; then counts join platforms on the id (inner: NULL or
    retired platforms drop out) and are summed per platform *name*, since
    names repeat across ids.  The join itself is left to Spark's
    size-checked broadcast choice, with a sort-merge join as the fallback.
    """
    per_id = (assets.where(F.col("platform_id").isNotNull())
              .groupBy("platform_id").agg(F.count(F.lit(1)).alias("c")))
    joined = per_id.join(platforms.select(F.col("id").alias("platform_id"), "name"), "platform_id", "inner")
    counts = joined.groupBy(norm_key("name").alias("name")).agg(F.sum("c").alias("n"))
    return rank_top(counts, "name", k=k)


def top_active_users(logins: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1, k: int = 5) -> DataFrame:
    """User names with the most successful logins since M(months), inclusive.

    A NULL user name forms its own group and is reported as NULL."""
    cut = month_cutoff(as_of, months)
    rows = logins.where(success() & (F.col("datetime") >= F.lit(cut)))
    counts = (rows.select("id", norm_key("username").alias("username"))
              .dropDuplicates(["id"])
              .groupBy("username").agg(F.count(F.lit(1)).alias("n")))
    return rank_top(counts, "username", k=k)


def top_active_assets(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3, k: int = 5) -> DataFrame:
    """Assets with the most sessions since M(months), inclusive.  The asset
    text is grouped as stored, so a name with an address suffix is its own
    key."""
    cut = month_cutoff(as_of, months)
    rows = sessions.where(F.col("date_start") >= F.lit(cut))
    counts = (rows.select("id", norm_key("asset").alias("asset"))
              .dropDuplicates(["id"])
              .groupBy("asset").agg(F.count(F.lit(1)).alias("n")))
    return rank_top(counts, "asset", k=k)


def protocol_distribution(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Sessions per protocol since M(months), inclusive: counts, not shares,
    every protocol, ordered by count descending then name."""
    cut = month_cutoff(as_of, months)
    rows = sessions.where(F.col("date_start") >= F.lit(cut))
    counts = (rows.select("id", norm_key("protocol").alias("name"))
              .dropDuplicates(["id"])
              .groupBy("name").agg(F.count(F.lit(1)).alias("value")))
    return counts.orderBy(F.col("value").desc(), F.col("name").asc_nulls_last())


# --- days -------------------------------------------------------------------

def daily_counts(events: DataFrame, ts: str) -> DataFrame:
    """Distinct ids per UTC day of `ts`: columns day, n."""
    return (events.select("id", ts).dropDuplicates(["id"])
            .groupBy(utc_day(ts).alias("day")).agg(F.count(F.lit(1)).alias("n")))


def peak_day(events: DataFrame, ts: str) -> DataFrame:
    """The UTC day with the most distinct ids, earliest on a tie; no row on
    empty input.  ``display`` reads like ``85(2024-08-15)``."""
    top = daily_counts(events, ts).orderBy(F.col("n").desc(), F.col("day").asc()).limit(1)
    return top.select("day", "n", peak_display(F.col("n"), F.col("day")).alias("display"))


def peak_login_day(logins: DataFrame, as_of=DEFAULT_AS_OF, months: int | None = None) -> DataFrame:
    """Peak day of successful logins, over all time or strictly after M(months)."""
    rows = logins.where(success())
    if months is not None:
        rows = rows.where(F.col("datetime") > F.lit(month_cutoff(as_of, months)))
    return peak_day(rows, "datetime")


def peak_session_day(sessions: DataFrame, as_of=DEFAULT_AS_OF, months: int | None = None) -> DataFrame:
    """Peak day of session starts, over all time or strictly after M(months)."""
    rows = sessions
    if months is not None:
        rows = rows.where(F.col("date_start") > F.lit(month_cutoff(as_of, months)))
    return peak_day(rows, "date_start")


def daily_logins(logins: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Successful logins per UTC day from D(days-1) on; empty days have no row."""
    cut = day_cutoff(as_of, days - 1)
    rows = logins.where(success() & (F.col("datetime") >= F.lit(cut)))
    return daily_counts(rows, "datetime").orderBy("day")


def daily_sessions(sessions: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Session starts per UTC day from D(days-1) on; empty days have no row."""
    cut = day_cutoff(as_of, days - 1)
    rows = sessions.where(F.col("date_start") >= F.lit(cut))
    return daily_counts(rows, "date_start").orderBy("day")


# --- failed login bursts ------------------------------------------------------

def failed_login_bursts(logins: DataFrame, window_seconds: int = 600, threshold: int = 5,
                        key: str = "username") -> DataFrame:
    """Keys with at least `threshold` failed logins inside some span of
    `window_seconds`: the typical sign of password guessing.

    A failed login (status 0) *alerts* when the failed logins of its key in
    the closed interval [t - window, t] number `threshold` or more, itself
    included.  One row per key with an alert: key, failed_logins (all
    failed logins of the key), burst_logins (the alerting ones),
    peak_in_window (the most failed logins in any such interval) and the
    first and last alert times.  `key` is ``username`` (compared like every
    user name, see `norm_key`) or ``ip``; rows without a key are not
    attributed.  Copies of a login count once.

    The sliding count is a running sum: failures are added at their instant
    and taken off again once the window has passed, so the work grows
    linearly however many failures an attack makes.  It is not one sum per
    key, since a key holding a third of all rows would then be sorted in one
    task.  Time is cut into buckets one window wide, and each failure also
    enters the next bucket as look-back; the failures of one instant are
    counted before anything is sorted.
    """
    w_us = int(window_seconds) * 1_000_000
    k = norm_key(key) if key == "username" else F.col(key)
    failed = (logins.where((F.col("status") == 0) & F.col("datetime").isNotNull())
              .select("id", k.alias(key), "datetime")
              .where(F.col(key).isNotNull())
              .dropDuplicates(["id"])
              .withColumn("t", F.unix_micros("datetime")))
    bucket = F.expr(f"(t - pmod(t, {w_us})) div {w_us}")

    def event(at: Column, expiry: bool, change: Column, in_bucket: Column, own: bool) -> Column:
        return F.struct(at.alias("at"), F.lit(expiry).alias("expiry"), change.alias("change"),
                        in_bucket.alias("bucket"), F.lit(own).alias("own"))

    t, same = F.col("t"), F.col("same")
    placed = failed.groupBy(key, "t").agg(F.count(F.lit(1)).alias("same")).select(key, F.inline(F.array(
        event(t, False, same, bucket, True),
        event(t, False, same, bucket + 1, False),
        event(t + w_us, True, -same, bucket + 1, False))))
    # At one instant failures are added before others expire: the interval is closed.
    so_far = (Window.partitionBy(key, "bucket").orderBy("at", "expiry")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (placed.withColumn("n", F.sum("change").over(so_far)).where(F.col("own"))
               .withColumn("datetime", F.timestamp_micros("at")))
    alert = F.col("n") >= threshold
    per_key = counted.groupBy(key).agg(
        F.sum("change").alias("failed_logins"),
        F.coalesce(F.sum(F.when(alert, F.col("change"))), F.lit(0)).alias("burst_logins"),
        F.max("n").alias("peak_in_window"),
        F.min(F.when(alert, F.col("datetime"))).alias("first_burst_at"),
        F.max(F.when(alert, F.col("datetime"))).alias("last_burst_at"))
    return (per_key.where(F.col("burst_logins") > 0)
            .orderBy(F.col("peak_in_window").desc(), F.col("first_burst_at"), F.col(key)))


# --- dormant accounts -----------------------------------------------------------

def dormant_accounts(users: DataFrame, logins: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Active accounts of people (not service accounts) with no successful
    login strictly after M(months): candidates for disabling.

    One row per such account: id, username, org_id, source, date_joined and
    last_seen, the latest successful login in the log at any time (NULL
    when the log has none).  Accounts and log rows meet on the user name
    compared as everywhere else (`norm_key`).

    The log is reduced to one row per user name (its latest successful
    login) by a partial aggregation before anything is shuffled, so the
    join sees at most one log row per account name however active a user
    is; Spark picks a broadcast or a sort-merge join from the measured
    sizes.
    """
    cut = F.lit(month_cutoff(as_of, months))
    seen = (logins.where(success() & F.col("username").isNotNull())
            .groupBy(norm_key("username").alias("u")).agg(F.max("datetime").alias("last_seen")))
    people = (users.where(F.col("is_active") & (F.col("is_service_account") == 0))
              .select("id", "username", "org_id", "source", "date_joined",
                      norm_key("username").alias("u")))
    joined = people.join(seen, "u", "left")
    return (joined.where(F.col("last_seen").isNull() | (F.col("last_seen") <= cut))
            .select("id", "username", "org_id", "source", "date_joined", "last_seen"))


# --- new login locations ----------------------------------------------------------

def new_login_locations(logins: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1,
                        location: str = "city") -> DataFrame:
    """Successful logins strictly after M(months) from a location (`city`
    by default, or `ip`) the user had never logged in from until then.

    Only users with successful logins on or before M(months) are judged: a
    brand-new user has no history to differ from.  One row per user and
    new location: username (compared as everywhere, see `norm_key`), the
    location, first_seen (its first successful login), logins (distinct
    successful logins from it since), recent_logins (the user's successful
    logins since M(months) from anywhere) and known_locations (how many
    locations the user had used before).  Rows without a user name or a
    location are not judged.

    Everything is grouped, never windowed per user: logins are
    deduplicated by id (a uniform shuffle), folded per (user, location)
    with a partial aggregation, and the per-user history is one more
    aggregation of those pairs, joined back on the user.  A user holding a
    third of the log is combined inside each task before any shuffle.
    """
    cut = F.lit(month_cutoff(as_of, months))
    ok = (logins.where(success() & F.col("username").isNotNull() & F.col(location).isNotNull())
          .select("id", norm_key("username").alias("username"), F.col(location).alias(location), "datetime")
          .dropDuplicates(["id"]))
    pairs = ok.groupBy("username", location).agg(
        F.min("datetime").alias("first_seen"),
        F.count_if(F.col("datetime") > cut).alias("logins"))
    # Both sides read the same `pairs`, so Spark shuffles the log once and
    # reuses that exchange for the per-user history.
    history = (pairs.groupBy("username")
               .agg(F.count_if(F.col("first_seen") <= cut).alias("known_locations"),
                    F.sum("logins").alias("recent_logins"))
               .where(F.col("known_locations") > 0))
    fresh = pairs.where(F.col("first_seen") > cut)
    return fresh.join(history, "username", "inner").select(
        "username", location, "first_seen", "logins", "recent_logins", "known_locations")


# --- concurrent sessions ------------------------------------------------------------

MINUTE_US = 60_000_000


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """For each UTC day with session starts: the most sessions open at once
    at any start instant of that day (peak_sessions) and the earliest such
    instant (peak_at).  A session is open at t when it started at or
    before t and has not ended by t (no end: still open); an end before the
    start counts as ending at the start.  Copies of a session count once.

    Every start and end is an event of +1 or -1, so the sessions open after
    an event are the sum of all events up to it.  The events of one instant
    are netted first.  The sum is then made of three parts, so that no task
    sorts more than a minute of instants: what was open at the start of the
    day, from one row per day of history; what the minutes of the day before
    this one added; and a running sum inside the minute.
    """
    s = (sessions.where(F.col("date_start").isNotNull())
         .select("id", "date_start", "date_end").dropDuplicates(["id"]))
    start = F.unix_micros("date_start")
    end = F.when(F.col("date_end").isNotNull(), F.unix_micros(F.greatest("date_end", "date_start")))
    events = (s.select(F.inline(F.array(F.struct(start.alias("t"), F.lit(1).alias("d")),
                                        F.struct(end.alias("t"), F.lit(-1).alias("d")))))
              .where(F.col("t").isNotNull())
              .groupBy("t").agg(F.sum("d").alias("net"), F.max("d").alias("d"))
              .withColumn("minute", F.expr(f"(t - pmod(t, {MINUTE_US})) div {MINUTE_US}"))
              .withColumn("date", F.expr("(minute - pmod(minute, 1440)) div 1440")))
    added = lambda w: F.coalesce(F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_minute = events.groupBy("date", "minute").agg(F.sum("net").alias("net"))
    by_date = (by_minute.groupBy("date").agg(F.sum("net").alias("net"))
               .select("date", added(Window.orderBy("date")).alias("overnight")))
    opening = (by_minute.withColumn("earlier", added(Window.partitionBy("date").orderBy("minute")))
               .join(by_date, "date").select("minute", (F.col("overnight") + F.col("earlier")).alias("base")))
    within = Window.partitionBy("minute").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    open_now = (events.join(opening, "minute")
                .select("t", "d", (F.col("base") + F.sum("net").over(within)).alias("open")))
    starts = open_now.where(F.col("d") == 1).withColumn("at", F.timestamp_micros("t"))
    peak = starts.groupBy(utc_day("at").alias("day")).agg(
        F.max(F.struct(F.col("open"), (-F.col("t")).alias("neg_t"))).alias("p"))
    return peak.select("day", F.col("p.open").cast("long").alias("peak_sessions"),
                       F.timestamp_micros(-F.col("p.neg_t")).alias("peak_at"))
