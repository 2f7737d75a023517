"""The usage report as whole rows: the 19-column summary, the same summary
per organization, the chart series packed as arrays, and a monthly trend.

The summary is fused: each audit table is scanned once, deduplicated once by
id (a uniform hash shuffle), and every metric of that table comes out of one
aggregation, instead of one scan per metric.  Per-table results are single
rows (or one row per organization); they are stacked with `unionByName`
and folded into one row by a tiny final aggregation, so no cross join is
needed to put them side by side.

For the per-organization summary, log rows that carry only a user name are
first pre-aggregated per user (and per user and day), and only those small
per-user rows are joined to the account table.  A hot account such as a
deploy bot therefore never meets the join as millions of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.functions.time import (
    as_date,
    day_cutoff,
    epoch_seconds,
    month_cutoff,
    peak_display,
    utc_day,
)
from gatelens.operators import audit as A

SUMMARY_COLUMNS = [
    "user_count", "asset_count", "online_session", "organization_count",
    "last_1_month_login_count", "last_3_month_login_count",
    "last_1_month_connect_asset_count", "last_3_month_connect_asset_count",
    "last_1_month_upload_count", "last_3_month_upload_count",
    "last_3_month_command_count", "last_3_month_danger_command_count",
    "last_3_month_max_session_duration", "last_3_month_avg_session_duration",
    "asset_count_display", "max_login_count", "last_3_month_max_login_count",
    "max_connect_asset_count", "last_3_month_max_connect_asset_count",
]

BY_ORG_COLUMNS = [
    "org_id", "user_count", "asset_count", "online_session",
    "last_1_month_login_count", "last_3_month_login_count",
    "last_1_month_connect_asset_count", "last_3_month_connect_asset_count",
    "last_1_month_upload_count", "last_3_month_upload_count",
    "last_3_month_command_count", "last_3_month_danger_command_count",
    "last_3_month_max_session_duration", "last_3_month_avg_session_duration",
    "max_login_count", "max_connect_asset_count",
]

COUNT_COLUMNS = [
    "user_count", "asset_count", "online_session", "organization_count",
    "last_1_month_login_count", "last_3_month_login_count",
    "last_1_month_connect_asset_count", "last_3_month_connect_asset_count",
    "last_1_month_upload_count", "last_3_month_upload_count",
    "last_3_month_command_count", "last_3_month_danger_command_count",
]


def _peak_struct(n: Column, day: Column) -> Column:
    """Orderable (−n, day): its minimum is the largest n, earliest day."""
    return F.struct((-n).alias("neg_n"), day.alias("day"))


def _peak_text(peak: Column) -> Column:
    """'n(yyyy-MM-dd)' from a `_peak_struct` minimum, '0' when there is none."""
    return F.coalesce(peak_display(-peak["neg_n"], peak["day"]), F.lit("0"))


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _account_keys(users: DataFrame) -> DataFrame:
    """user key -> org_id; one organization per key (the smallest id wins if
    the same name, case-folded, belongs to several accounts)."""
    return (users.where(F.col("username").isNotNull())
            .groupBy(norm_key("username").alias("u"))
            .agg(F.min("org_id").alias("org_id")))


# --- per-table parts ----------------------------------------------------------

def _login_parts(logins: DataFrame, as_of, accounts: DataFrame | None) -> list[DataFrame]:
    m1, m3 = F.lit(month_cutoff(as_of, 1)), F.lit(month_cutoff(as_of, 3))
    ok = logins.where(A.success()).select("id", norm_key("username").alias("u"), "datetime")
    by = [] if accounts is None else ["org_id"]

    # Latest login per user needs no deduplication (a maximum ignores
    # copies), so it aggregates map-side straight from the scan; only the
    # per-day counts shuffle rows by id.  That costs a second, pruned scan
    # of the login log, which is cheaper than shuffling every row twice.
    per_user = (ok.where(F.col("u").isNotNull() & (F.col("datetime") > m3))
                .groupBy("u").agg(F.max("datetime").alias("last")))
    dedup = ok.dropDuplicates(["id"]).withColumn("day", utc_day("datetime"))
    if accounts is None:
        per_day = dedup.groupBy("day").agg(
            F.count(F.lit(1)).alias("n"), _count(F.col("datetime") > m3).alias("n3"))
    else:
        per_user = per_user.join(accounts, "u", "inner")
        per_user_day = dedup.where(F.col("u").isNotNull()).groupBy("u", "day").agg(
            F.count(F.lit(1)).alias("n"), _count(F.col("datetime") > m3).alias("n3"))
        per_day = (per_user_day.join(accounts, "u", "inner")
                   .groupBy("org_id", "day").agg(F.sum("n").alias("n"), F.sum("n3").alias("n3")))

    users = per_user.groupBy(*by).agg(
        _count(F.col("last") > m1).alias("last_1_month_login_count"),
        _count(F.col("last") > m3).alias("last_3_month_login_count"))
    peaks = per_day.groupBy(*by).agg(
        F.min(_peak_struct(F.col("n"), F.col("day"))).alias("peak_login"),
        F.min(F.when(F.col("n3") > 0, _peak_struct(F.col("n3"), F.col("day")))).alias("peak_login_3m"))
    return [users, peaks]


def _session_parts(sessions: DataFrame, as_of, by: list[str]) -> list[DataFrame]:
    m1, m3 = F.lit(month_cutoff(as_of, 1)), F.lit(month_cutoff(as_of, 3))
    s = (sessions.select("id", *by, "is_finished", "date_start", "date_end")
         .dropDuplicates(["id"])
         .withColumn("secs", F.when((F.col("date_start") > m3) & F.col("date_end").isNotNull(),
                                    A.session_seconds())))
    per_day = s.groupBy(*by, utc_day("date_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("date_start") > m1).alias("n1"),
        _count(F.col("date_start") > m3).alias("n3"),
        _count(F.col("is_finished") == 0).alias("online"),
        F.max("secs").alias("max_secs"),
        F.sum("secs").alias("sum_secs"),
        F.count("secs").alias("cnt_secs"))
    agg = per_day.groupBy(*by).agg(
        F.sum("online").alias("online_session"),
        F.sum("n1").alias("last_1_month_connect_asset_count"),
        F.sum("n3").alias("last_3_month_connect_asset_count"),
        F.max("max_secs").alias("last_3_month_max_session_duration"),
        F.sum("sum_secs").alias("sum_secs"),
        F.sum("cnt_secs").alias("cnt_secs"),
        F.min(_peak_struct(F.col("n"), F.col("day"))).alias("peak_session"),
        F.min(F.when(F.col("n3") > 0, _peak_struct(F.col("n3"), F.col("day")))).alias("peak_session_3m"))
    return [agg.withColumn("last_3_month_avg_session_duration",
                           A.rounded_mean("sum_secs", "cnt_secs").cast("long"))
               .drop("sum_secs", "cnt_secs")]


def _upload_parts(ftp: DataFrame, as_of, accounts: DataFrame | None) -> list[DataFrame]:
    m1, m3 = F.lit(month_cutoff(as_of, 1)), F.lit(month_cutoff(as_of, 3))
    up = (ftp.where((F.col("date_start") > m3) & (norm_key("operate") == "upload"))
          .select("id", norm_key("user").alias("u"), "date_start").dropDuplicates(["id"]))
    if accounts is None:
        return [up.agg(_count(F.col("date_start") > m1).alias("last_1_month_upload_count"),
                       F.count(F.lit(1)).alias("last_3_month_upload_count"))]
    per_user = up.groupBy("u").agg(_count(F.col("date_start") > m1).alias("n1"),
                                   F.count(F.lit(1)).alias("n3"))
    return [per_user.join(accounts, "u", "inner").groupBy("org_id").agg(
        F.sum("n1").alias("last_1_month_upload_count"),
        F.sum("n3").alias("last_3_month_upload_count"))]


def _command_parts(commands: DataFrame, as_of, by: list[str]) -> list[DataFrame]:
    cut = F.lit(epoch_seconds(month_cutoff(as_of, 3)))
    c = commands.where(F.col("timestamp") > cut).select("id", *by, "risk_level").dropDuplicates(["id"])
    return [c.groupBy(*by).agg(
        F.count(F.lit(1)).alias("last_3_month_command_count"),
        _count(F.col("risk_level") == 5).alias("last_3_month_danger_command_count"))]


def _platform_display(assets: DataFrame, platforms: DataFrame, k: int = 3) -> DataFrame:
    return A.top_platforms(assets, platforms, k).agg(_platform_text().alias("asset_count_display"))


def _platform_text() -> Column:
    items = F.array_sort(F.collect_list(F.struct("rank", "name", "n")))
    return F.array_join(F.transform(items, lambda x: F.format_string("%s类型: %d个", x["name"], x["n"])), "，")


def _fold(parts: list[DataFrame], by: list[str], columns: list[str]) -> DataFrame:
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy(*by).agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


# --- public jobs ----------------------------------------------------------------

def audit_summary(users: DataFrame, orgs: DataFrame, platforms: DataFrame, assets: DataFrame,
                  logins: DataFrame, sessions: DataFrame, ftp: DataFrame, commands: DataFrame,
                  as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """The 19 usage metrics of one deployment as one row.

    Every column equals the standalone metric of the same meaning; empty
    tables give counts of 0, durations NULL and peaks '0'.
    """
    parts = [
        users.agg(_count(F.col("is_service_account") == 0).alias("user_count")),
        assets.agg(F.count(F.lit(1)).alias("asset_count")),
        orgs.agg(F.count(F.lit(1)).alias("organization_count")),
        _platform_display(assets, platforms),
        *_login_parts(logins, as_of, None),
        *_session_parts(sessions, as_of, []),
        *_upload_parts(ftp, as_of, None),
        *_command_parts(commands, as_of, []),
    ]
    inner = [c for p in parts for c in p.columns]
    row = _fold(parts, [], list(dict.fromkeys(inner)))
    return row.select(*_finish(row, with_3m_peaks=True)).select(*SUMMARY_COLUMNS)


def _finish(row: DataFrame, with_3m_peaks: bool) -> list[Column]:
    out = []
    for c in row.columns:
        if c in COUNT_COLUMNS:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
        elif c == "peak_login":
            out.append(_peak_text(F.col(c)).alias("max_login_count"))
        elif c == "peak_session":
            out.append(_peak_text(F.col(c)).alias("max_connect_asset_count"))
        elif c == "peak_login_3m":
            if with_3m_peaks:
                out.append(_peak_text(F.col(c)).alias("last_3_month_max_login_count"))
        elif c == "peak_session_3m":
            if with_3m_peaks:
                out.append(_peak_text(F.col(c)).alias("last_3_month_max_connect_asset_count"))
        elif c == "asset_count_display":
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            out.append(F.col(c))
    for c in ("peak_login", "peak_session") + (("peak_login_3m", "peak_session_3m") if with_3m_peaks else ()):
        if c not in row.columns:
            name = {"peak_login": "max_login_count", "peak_session": "max_connect_asset_count",
                    "peak_login_3m": "last_3_month_max_login_count",
                    "peak_session_3m": "last_3_month_max_connect_asset_count"}[c]
            out.append(F.lit("0").alias(name))
    return out


def audit_summary_by_org(orgs: DataFrame, users: DataFrame, assets: DataFrame,
                         logins: DataFrame, sessions: DataFrame, ftp: DataFrame,
                         commands: DataFrame, as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """The usage summary for every organization at once, one row each.

    Users, assets, sessions and commands carry org_id; logins and
    transfers take the organization of the account whose name matches theirs
    (case-insensitive, trailing blanks ignored).  Organizations without any
    activity still get a row; rows of unknown organizations are left out.
    """
    accounts = _account_keys(users)
    by = ["org_id"]
    parts = [
        orgs.select(F.col("id").alias("org_id"), F.lit(1).alias("is_org")),
        users.groupBy("org_id").agg(_count(F.col("is_service_account") == 0).alias("user_count")),
        assets.groupBy("org_id").agg(F.count(F.lit(1)).alias("asset_count")),
        *_login_parts(logins, as_of, accounts),
        *_session_parts(sessions, as_of, by),
        *_upload_parts(ftp, as_of, accounts),
        *_command_parts(commands, as_of, by),
    ]
    inner = list(dict.fromkeys(c for p in parts for c in p.columns if c != "org_id"))
    folded = _fold(parts, by, inner).where(F.col("is_org") == 1).drop("is_org")
    return folded.select(*_finish(folded, with_3m_peaks=False)).select(*BY_ORG_COLUMNS)


# --- usage of a site ------------------------------------------------------------

def usage_by_site(site_orgs: DataFrame, orgs: DataFrame, users: DataFrame, platforms: DataFrame, assets: DataFrame,
                  logins: DataFrame, sessions: DataFrame, ftp: DataFrame, commands: DataFrame,
                  as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """``usage`` (the columns of `audit_summary`) and ``charts`` (those of `audit_charts`) per ``deployment``.

    `site_orgs` (org_id, deployment) says which organizations a site hosts.  Both
    results equal those over the site's rows alone: what carries one of its
    organizations, and the logins and transfers of everyone with an account there.
    A user of several of its organizations counts once, so nothing here is a sum
    over organizations: each table's rows get their site first."""
    homes = site_orgs.select("org_id", "deployment").distinct()

    def of_site(df: DataFrame) -> DataFrame:
        return df.join(homes, "org_id").drop("org_id").withColumnRenamed("deployment", "org_id")

    sites = of_site(orgs.withColumnRenamed("id", "org_id"))
    people = of_site(users)
    accounts = people.where(F.col("username").isNotNull()).select(norm_key("username").alias("u"), "org_id").distinct()
    machines, connections, by = of_site(assets), of_site(sessions), ["org_id"]
    parts = [
        sites.groupBy(*by).agg(F.count(F.lit(1)).alias("organization_count")),
        people.groupBy(*by).agg(_count(F.col("is_service_account") == 0).alias("user_count")),
        machines.groupBy(*by).agg(F.count(F.lit(1)).alias("asset_count")),
        _platform_display_by(machines, platforms),
        *_login_parts(logins, as_of, accounts),
        *_session_parts(connections, as_of, by),
        *_upload_parts(ftp, as_of, accounts),
        *_command_parts(of_site(commands), as_of, by),
    ]
    inner = list(dict.fromkeys(c for p in parts for c in p.columns if c != "org_id"))
    folded = _fold(parts, by, inner).where("organization_count > 0")
    usage = folded.select("org_id", *_finish(folded.drop("org_id"), with_3m_peaks=True))
    charts = audit_charts_by_org(sites.select(F.col("org_id").alias("id")).distinct(), people, logins, connections, as_of)
    return (usage.select("org_id", F.struct(*SUMMARY_COLUMNS).alias("usage"))
            .join(charts.select("org_id", F.struct(*CHART_COLUMNS).alias("charts")), "org_id")
            .withColumnRenamed("org_id", "deployment"))


def _platform_display_by(assets: DataFrame, platforms: DataFrame, k: int = 3) -> DataFrame:
    """The text of `_platform_display` for every org_id."""
    per_id = (assets.where(F.col("platform_id").isNotNull())
              .groupBy("org_id", "platform_id").agg(F.count(F.lit(1)).alias("c")))
    counts = (per_id.join(platforms.select(F.col("id").alias("platform_id"), norm_key("name").alias("name")), "platform_id")
              .groupBy("org_id", "name").agg(F.sum("c").alias("n")))
    busiest = Window.partitionBy("org_id").orderBy(F.col("n").desc(), F.col("name").asc_nulls_last())
    top = counts.withColumn("rank", F.row_number().over(busiest)).where(F.col("rank") <= k)
    return top.groupBy("org_id").agg(_platform_text().alias("asset_count_display"))


# --- chart series -------------------------------------------------------------

CHART_COLUMNS = ["login_days", "login_counts", "session_days", "session_counts", "user_names",
                 "user_counts", "asset_names", "asset_counts", "protocols"]


def _field(name: str):
    return lambda x: x[name]


def audit_charts(logins: DataFrame, sessions: DataFrame, as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """The five chart series as one row of aligned arrays.

    Each series is already small (days of a week, top k, protocols), so it
    is gathered with one ordered ``collect_list`` of structs; arrays are
    empty, never NULL, when a series has no rows.
    """
    def day_txt(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM-dd")

    def pack(df: DataFrame, order: Column, fields: dict[str, Column]) -> DataFrame:
        items = F.array_sort(F.collect_list(F.struct(order.alias("o"), *[v.alias(k) for k, v in fields.items()])))
        return df.agg(*[F.transform(items, _field(k)).alias(k) for k in fields])

    dl = A.daily_logins(logins, as_of)
    ds = A.daily_sessions(sessions, as_of)
    tu = A.top_active_users(logins, as_of)
    ta = A.top_active_assets(sessions, as_of)
    pr = A.rank_top(A.protocol_distribution(sessions, as_of).withColumnRenamed("value", "n"), "name")
    parts = [
        pack(dl, F.col("day"), {"login_days": day_txt("day"), "login_counts": F.col("n")}),
        pack(ds, F.col("day"), {"session_days": day_txt("day"), "session_counts": F.col("n")}),
        pack(tu, F.col("rank"), {"user_names": F.col("username"), "user_counts": F.col("n")}),
        pack(ta, F.col("rank"), {"asset_names": F.col("asset"), "asset_counts": F.col("n")}),
        pack(pr, F.col("rank"), {"protocols": F.struct(F.col("name").alias("name"), F.col("n").alias("value"))}),
    ]
    return _fold(parts, [], CHART_COLUMNS)


def audit_charts_by_org(orgs: DataFrame, users: DataFrame, logins: DataFrame, sessions: DataFrame,
                        as_of=A.DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The chart series of every organization at once, one row each.

    Sessions carry org_id.  A login counts for every organization with an
    account of its user name, so logins are first counted per name and day and
    only those counts meet the accounts.  Series without rows are empty arrays;
    rows of unknown organizations are left out.
    """
    m1, m3, week = (F.lit(c) for c in (month_cutoff(as_of, 1), month_cutoff(as_of, 3), day_cutoff(as_of, 6)))
    accounts = (users.where(F.col("username").isNotNull() & F.col("org_id").isNotNull())
                .select(norm_key("username").alias("name"), "org_id").distinct())
    login_counts = (logins.where(A.success() & (F.col("datetime") >= F.least(m1, week)))
                    .select("id", norm_key("username").alias("name"), "datetime").dropDuplicates(["id"])
                    .groupBy("name", utc_day("datetime").alias("day"))
                    .agg(_count(F.col("datetime") >= m1).alias("month"), _count(F.col("datetime") >= week).alias("week"))
                    .join(accounts, "name"))
    started = (sessions.where((F.col("date_start") >= F.least(m3, week)) & F.col("org_id").isNotNull())
               .select("id", "org_id", "date_start", norm_key("asset").alias("asset"),
                       norm_key("protocol").alias("protocol")).dropDuplicates(["org_id", "id"]))
    recent = started.where(F.col("date_start") >= m3)

    def series(rows: DataFrame, key: str, n: Column, order: list[Column], fields: dict[str, Column],
               top: int | None = None) -> DataFrame:
        counts = rows.groupBy("org_id", key).agg(n.alias("n")).where("n > 0")
        ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("org_id").orderBy(*order)))
        if top is not None:
            ranked = ranked.where(F.col("rank") <= top)
        items = F.array_sort(F.collect_list(F.struct("rank", *[v.alias(f) for f, v in fields.items()])))
        return ranked.groupBy("org_id").agg(*[F.transform(items, _field(f)).alias(f) for f in fields])

    def busiest(key: str) -> list[Column]:
        return [F.col("n").desc(), F.col(key).asc_nulls_last()]

    each, n, day = F.count(F.lit(1)), F.col("n"), F.date_format("day", "yyyy-MM-dd")
    parts = [
        orgs.where(F.col("id").isNotNull()).select(F.col("id").alias("org_id"), F.lit(1).alias("is_org")),
        series(login_counts, "day", F.sum("week"), [F.col("day")], {"login_days": day, "login_counts": n}),
        series(started.where(F.col("date_start") >= week).withColumn("day", utc_day("date_start")), "day", each,
               [F.col("day")], {"session_days": day, "session_counts": n}),
        series(login_counts, "name", F.sum("month"), busiest("name"),
               {"user_names": F.col("name"), "user_counts": n}, k),
        series(recent, "asset", each, busiest("asset"), {"asset_names": F.col("asset"), "asset_counts": n}, k),
        series(recent, "protocol", each, busiest("protocol"),
               {"protocols": F.struct(F.col("protocol").alias("name"), n.alias("value"))}),
    ]
    folded = _fold(parts, ["org_id"], ["is_org", *CHART_COLUMNS]).where("is_org = 1")
    return folded.select("org_id", *[F.coalesce(c, F.array().cast(folded.schema[c].dataType)).alias(c)
                                     for c in CHART_COLUMNS])


# --- trend ----------------------------------------------------------------------

def month_starts(first, last) -> list[dt.date]:
    a, b = as_date(first).replace(day=1), as_date(last).replace(day=1)
    out = []
    while a <= b:
        out.append(a)
        a = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def summary_trend(logins: DataFrame, sessions: DataFrame, ftp: DataFrame,
                  first="2024-08-01", last="2025-01-01") -> DataFrame:
    """One-month metrics evaluated at the first of each month.

    Windows have no upper bound, so a row counts for every report date whose
    cutoff lies before it.  Each row gets the number j of cutoffs it passes;
    rows are counted per j (a partial aggregation), and the count for the
    i-th report date is the sum over j >= i of that tiny table.  One scan
    per table serves every month.
    """
    dates = month_starts(first, last)
    cuts = [month_cutoff(d, 1) for d in dates]  # ascending
    k = len(dates)
    spark = logins.sparkSession

    def passes(ts: Column) -> Column:
        expr = F.lit(0)
        for c in cuts:
            expr = expr + (ts > F.lit(c)).cast("int")
        return expr

    def per_index(df: DataFrame, ts: str, name: str) -> DataFrame:
        by_j = df.groupBy(passes(F.col(ts)).alias("j")).agg(F.count(F.lit(1)).alias("c"))
        return (by_j.where(F.col("j") > 0)
                .select(F.explode(F.sequence(F.lit(1), F.col("j"))).alias("i"), F.col("c").alias(name)))

    # Rows at or before the first cutoff count for no month.
    since = lambda c: F.col(c) > F.lit(cuts[0])
    users = (logins.where(A.success() & F.col("username").isNotNull() & since("datetime"))
             .groupBy(norm_key("username").alias("u")).agg(F.max("datetime").alias("t")))
    sess = sessions.where(since("date_start")).select("id", "date_start").dropDuplicates(["id"])
    ups = (ftp.where((norm_key("operate") == "upload") & since("date_start"))
           .select("id", "date_start").dropDuplicates(["id"]))
    zero = spark.range(1, k + 1).select(F.col("id").cast("int").alias("i"))
    stacked = (zero
               .unionByName(per_index(users, "t", "login_users"), allowMissingColumns=True)
               .unionByName(per_index(sess, "date_start", "sessions"), allowMissingColumns=True)
               .unionByName(per_index(ups, "date_start", "uploads"), allowMissingColumns=True))
    totals = stacked.groupBy("i").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                         for c in ("login_users", "sessions", "uploads")])
    as_of = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("i"))
    return totals.select(as_of.alias("as_of"), "login_users", "sessions", "uploads").orderBy("as_of")
