"""Who did what on the bastion: one timeline of all events, traces of
dangerous commands, the periodic access review and unusual command orders.

Copies of an event share its id and count once.  User names compare as
everywhere (`norm_key`); assets compare the same way, without the address
that some logs append to the name (`asset_key`).

A hot account can hold a third of all rows, so nothing is ordered per user or
session alone.  Where the order of events matters, they are ordered within
an hour, and what an hour needs to know of the time before it comes from one
row per earlier hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.text import norm_key
from gatelens.functions.time import epoch_seconds, month_cutoff, utc_day
from gatelens.operators.audit import DEFAULT_AS_OF, success
from gatelens.session import saved

DANGEROUS = 5
# Four dotted numbers in parentheses at the very end of an asset text.
ADDRESS_SUFFIX = r"\([0-9]+(\.[0-9]+){3}\)\z"
WORD = r"^[ \t\r\n]*([^ \t\r\n]+)"


def asset_key(c: str = "asset") -> Column:
    """Asset name for comparisons: an address at its end, trailing blanks and case don't count."""
    return norm_key(F.regexp_replace(F.col(c), ADDRESS_SUFFIX, ""))


def hour_of(at: Column) -> Column:
    """Hours since 1970 of a time in microseconds."""
    return F.floor(at / F.lit(3_600_000_000))


# --- latest earlier event -------------------------------------------------------

def latest_before(rows: DataFrame, versions: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """`rows` with `name`, the greatest of the `versions` of their `key` whose time isn't later.

    `versions` has the columns `key`, `at` and `name`, a struct that starts with
    the time.  Rows without such a version, or without a key, get NULL.

    Both sides meet in hours of one key.  The versions of earlier hours come in
    as one row per hour, so no task orders all rows of a busy key."""
    time, kept = F.unix_micros(at), F.struct(*rows.columns)
    kind = versions.schema[name].dataType
    none = F.lit(None)
    events = (rows.select(key, time.alias("t"), kept.alias("row"), none.cast(kind).alias("version"))
              .union(versions.where(F.col(key).isNotNull())
                     .select(key, time, none.cast(rows.select(kept).schema[0].dataType), name))
              .withColumn("hour", hour_of(F.col("t"))))
    so_far = Window.partitionBy(key, "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy(key, "hour").agg(F.max("version").alias("version"))
             .select(key, "hour", F.max("version").over(earlier).alias("before")))
    return (events.withColumn("version", F.max("version").over(so_far)).where(F.col("row").isNotNull())
            .join(hours, [key, "hour"], "left")
            .select("row.*", F.coalesce("version", "before").alias(name)))


def dangerous_command_trace(commands: DataFrame, sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Every command of risk level 5 with its session and the login that led to it.

    The login is the user's latest successful one when the session started, or
    when the command ran if its session is unknown; of equally late logins the
    one with the greatest id.  Commands without a session or login keep NULLs."""
    risky = (commands.where(F.col("risk_level") == DANGEROUS)
             .select("id", F.timestamp_seconds("timestamp").alias("run_at"), "user", "asset", "account", "input", "session")
             .dropDuplicates(["id"]))
    started = (sessions.select(F.col("id").alias("session"), F.col("date_start").alias("session_start"), "remote_addr")
               .dropDuplicates(["session"]))
    traced = (risky.join(started, "session", "left")
              .withColumn("name", norm_key("user")).withColumn("at", F.coalesce("session_start", "run_at")))
    found = (logins.where(success())
             .select(norm_key("username").alias("name"), F.col("datetime").alias("at"),
                     F.struct("datetime", "id", "ip", "city").alias("login"))
             .join(risky.select(norm_key("user").alias("name")).distinct(), "name", "left_semi"))
    return latest_before(traced, found, "name", "at", "login").select(
        "id", "run_at", "user", "asset", "account", "input", "session", "session_start", "remote_addr",
        F.col("login.id").alias("login_id"), F.col("login.datetime").alias("login_at"),
        F.col("login.ip").alias("login_ip"), F.col("login.city").alias("login_city"))


# --- timeline ---------------------------------------------------------------------

TIMELINE_COLUMNS = ["kind", "id", "at", "day", "user", "asset", "account", "address", "action", "success"]


def audit_events(logins: DataFrame, sessions: DataFrame, commands: DataFrame, transfers: DataFrame,
                 tickets: DataFrame) -> DataFrame:
    """Logins, sessions, commands, file transfers and tickets as rows of one form.

    ``at`` is the event's time and ``day`` its UTC date; ``action`` tells what was
    done (login type, protocol, command text, file operation, ticket type).
    Fields that a log doesn't have are NULL."""
    none = F.lit(None)

    def events(rows: DataFrame, kind: str, at: Column, user: str, action: str, asset: Column = none,
               account: Column = none, address: Column = none, ok: Column = none) -> DataFrame:
        return (rows.select(F.lit(kind).alias("kind"), "id", at.alias("at"), norm_key(user).alias("user"),
                            asset.cast("string").alias("asset"), account.cast("string").alias("account"),
                            address.cast("string").alias("address"), F.col(action).alias("action"),
                            ok.cast("boolean").alias("success")).dropDuplicates(["id"]))

    asset, account, remote = asset_key(), F.col("account"), F.col("remote_addr")
    parts = [
        events(logins, "login", F.col("datetime"), "username", "type", address=F.col("ip"), ok=F.col("status") == 1),
        events(sessions, "session", F.col("date_start"), "user", "protocol", asset, account, remote, F.col("is_success")),
        events(commands, "command", F.timestamp_seconds("timestamp"), "user", "input", asset, account),
        events(transfers, "transfer", F.col("date_start"), "user", "operate", asset, account, remote, F.col("is_success")),
        events(tickets, "ticket", F.col("date_created"), "applicant", "type"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.union(part)
    return stacked.withColumn("day", utc_day("at")).select(*TIMELINE_COLUMNS)


def write_timeline(events: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Store `events` partitioned by day, in order of time, replacing what `path` held.

    A day is dealt by id over as many tasks as its rows need, so the busiest day
    doesn't hold up the others, and equal input gives equal files."""
    sizes = events.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files"))
    (events.join(sizes.withColumnRenamed("day", "of"), F.col("day").eqNullSafe(F.col("of")))
     .withColumn("file", F.pmod(F.xxhash64("kind", "id"), F.col("files")))
     .repartition("day", "file").sortWithinPartitions("day", "at", "kind", "id").select(*TIMELINE_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))


# --- access review ----------------------------------------------------------------

def access_review(users: DataFrame, assets: DataFrame, sessions: DataFrame, commands: DataFrame,
                  transfers: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Who reached which asset strictly after M(months), with which accounts and how often.

    One row per user and asset with a session, command or file operation: the
    distinct account texts, counts, the latest access, and whether any user
    account and any asset of that name is active (NULL when there is none).

    The logs are stacked and deduplicated in one shuffle by id; the rest is one
    aggregation, which combines a hot user's rows before they move."""
    cut = month_cutoff(as_of, months)

    def uses(rows: DataFrame, kind: str, at: Column, dangerous: Column = F.lit(False), upload: Column = F.lit(False)):
        return rows.select(F.lit(kind).alias("kind"), "id", norm_key("user").alias("user"), asset_key().alias("asset"),
                           "account", at.alias("at"), dangerous.alias("dangerous"), upload.alias("upload"))

    recent = F.col("date_start") > F.lit(cut)
    stacked = (uses(sessions.where(recent), "session", F.col("date_start"))
               .union(uses(commands.where(F.col("timestamp") > epoch_seconds(cut)), "command",
                           F.timestamp_seconds("timestamp"), dangerous=F.col("risk_level") == DANGEROUS))
               .union(uses(transfers.where(recent), "transfer", F.col("date_start"),
                           upload=norm_key("operate") == "upload")))
    used = stacked.dropDuplicates(["kind", "id"]).groupBy("user", "asset").agg(
        F.array_sort(F.collect_set("account")).alias("accounts"),
        F.count_if(F.col("kind") == "session").alias("sessions"),
        F.count_if(F.col("kind") == "command").alias("commands"),
        F.count_if("dangerous").alias("dangerous_commands"),
        F.count_if("upload").alias("uploads"),
        F.max("at").alias("last_access"))
    known_users = users.groupBy(norm_key("username").alias("user")).agg(F.max("is_active").alias("user_active"))
    known_assets = assets.groupBy(asset_key("name").alias("asset")).agg(F.max("is_active").alias("asset_active"))
    return (used.join(known_users, "user", "left").join(known_assets, "asset", "left")
            .select("user", "asset", "accounts", "sessions", "commands", "dangerous_commands", "uploads",
                    "last_access", "user_active", "asset_active"))


# --- unusual command orders ---------------------------------------------------------

def unusual_command_sequences(commands: DataFrame) -> DataFrame:
    """Sessions scored by how unusual their order of commands is.

    A command's word is its text up to the first white space.  Two commands that
    follow each other in a session make a step from one word to the next.  Its
    share is how often that next word follows the first one anywhere; rare steps
    are surprising (-ln of the share).  ``score`` is a session's mean surprise, and
    the ``rarest_`` columns show its rarest step, the earliest of equal ones.

    Commands are ordered within an hour of a session; the first one there
    follows the last of the hour before it that had any.  The ordered commands are
    stored, so the log is shuffled once by id and once by session and hour, and
    later steps move one row per hour of a session."""
    typed = (commands.withColumn("word", F.regexp_extract("input", WORD, 1)).where(F.col("word") != "")
             .select("id", "session", "user", "word", "timestamp").dropDuplicates(["id"])
             .withColumn("hour", F.floor(F.col("timestamp") / 3600)))
    within = Window.partitionBy("session", "hour").orderBy("timestamp", "id")
    ordered = saved(typed.select("session", "user", "timestamp", "hour", "word", F.row_number().over(within).alias("no"),
                                 F.lag("word").over(within).alias("previous")), "ordered-commands")
    hours = ordered.groupBy("session", "hour").agg(
        F.max_by("word", "no").alias("last"), F.min_by(F.struct("user", "timestamp", "word", "no"), "no").alias("first"))
    before = F.lag("last").over(Window.partitionBy("session").orderBy("hour"))
    steps = (ordered.where("no > 1").select("session", "hour", "user", "timestamp", "word", "no", "previous")
             .union(hours.select("session", "hour", "first.*", before.alias("previous"))).where("hour is not null"))
    pairs = steps.where(F.col("previous").isNotNull()).groupBy("previous", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("previous").agg(F.sum("n").alias("total"))
    # Stored, for Spark then knows that they are few as a rule, and moves no command to its share.
    shares = saved(pairs.join(totals, "previous")
                   .select("previous", "word", (F.col("n") / F.col("total")).alias("share"),
                           F.ln(F.col("total") / F.col("n")).alias("surprise")), "command-shares")
    scored = steps.join(shares, ["previous", "word"], "left")
    rarest = F.min(F.when(F.col("share").isNotNull(), F.struct("share", "timestamp", "no", "previous", "word")))
    return (scored.groupBy("session")
            .agg(F.min_by("user", F.struct("timestamp", "no")).alias("user"), F.count("share").alias("steps"),
                 F.avg("surprise").alias("score"), rarest.alias("rarest"))
            .where(F.col("steps") > 0)
            .select("session", "user", "steps", "score", F.col("rarest.previous").alias("rarest_from"),
                    F.col("rarest.word").alias("rarest_to"), F.timestamp_seconds("rarest.timestamp").alias("rarest_at")))
