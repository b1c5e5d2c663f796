"""How attackers behave over time: shared scripts, surges, the way from connecting to transfers, and returns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.functions.times import iso_week_monday, utc_date
from tarpit.operators.ordering import number_within_groups

BASE_DAYS = 28
STAGES = ((ev.CONNECT,), ev.LOGINS, (ev.LOGIN_OK,), (ev.COMMAND,), ev.TRANSFERS)


def command_template(text: Column) -> Column:
    """A command without what differs from run to run: long keys and payloads become '*', names with digits '#'."""
    keys = F.regexp_replace(text, "[A-Za-z0-9+/=]{40,}+", "*")
    return F.regexp_replace(keys, "[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")


def attack_playbooks(archive: DataFrame) -> DataFrame:
    """Sessions grouped by their script, the command templates in (ts, id) order.

    A script is one text of the result, so a session's commands are put together
    in one place; sources and sensors are counted apart, by a digest of the script.
    """
    commands = archive.filter((F.col("eventid") == ev.COMMAND) & F.col("input").isNotNull() & F.col("session").isNotNull())
    steps = F.array_sort(F.collect_list(F.struct("ts", "id", command_template(F.col("input")).alias("step"))))
    sessions = commands.groupBy("session").agg(
        steps.alias("steps"), F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.collect_set("src_ip").alias("ips"), F.collect_set("sensor").alias("sensors"),
    ).select(F.array_join("steps.step", "\n").alias("script"), "first", "last", "ips", "sensors")
    keyed = sessions.withColumn("key", F.sha2("script", 256))
    books = keyed.groupBy("key").agg(
        F.min("script").alias("script"), F.count(F.lit(1)).alias("sessions"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )

    def places(column: str) -> Column:
        return F.transform(column, lambda v: F.struct(F.lit(column).alias("kind"), v.alias("place")))

    spread = keyed.select("key", F.explode(F.concat(places("ips"), places("sensors"))).alias("p")).distinct().groupBy("key").agg(
        F.count_if(F.col("p.kind") == "ips").alias("prefixes"), F.count_if(F.col("p.kind") == "sensors").alias("sensors")
    )
    return books.join(spread, "key", "left").select(
        "script", "sessions", F.coalesce("prefixes", F.lit(0)).alias("prefixes"), F.coalesce("sensors", F.lit(0)).alias("sensors"), "first_seen", "last_seen"
    )


def attack_surges(archive: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Days on which a value shows up in more sessions than its mean plus three deviations of the 28 days before.

    Days without the value count as 0. All sums are whole numbers, so the
    comparison is exact. The window of a value holds at most one row a day.
    """
    fields = {"country": "geo_country", "technique": "attack_id", "client": "version", "username": "username", "payload": "shasum"}
    values = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in fields.items()]
    values.append(F.struct(F.lit("command").alias("kind"), F.when(F.col("eventid") == ev.COMMAND, F.col("input")).alias("value")))
    day = utc_date(F.col("ts"))
    rows = archive.filter("session is not null").select("session", day.alias("day"), F.explode(F.array(*values)).alias("v"))
    daily = rows.select("v.*", "day", "session").filter("value <> ''").groupBy("kind", "value", "day").agg(F.countDistinct("session").alias("sessions"))
    before = Window.partitionBy("kind", "value").orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    count = F.col("sessions").cast("decimal(19,0)")
    sums = daily.select(
        "*", F.coalesce(F.sum(count).over(before), F.lit(0)).cast("decimal(19,0)").alias("s1"),
        F.coalesce(F.sum(F.col("sessions") * F.col("sessions")).over(before), F.lit(0)).cast("decimal(19,0)").alias("s2"),
    )
    # With n days: c > mean + 3 sd  <=>  n c - s1 > 3 sqrt(n s2 - s1^2).
    above, spread = BASE_DAYS * count - F.col("s1"), BASE_DAYS * F.col("s2") - F.col("s1") * F.col("s1")
    surging = sums.filter((F.col("sessions") >= min_sessions) & (above > 0) & (above * above > 9 * spread))
    start = archive.agg(F.date_add(F.min(day), BASE_DAYS).alias("start"))
    return surging.join(F.broadcast(start), F.col("day") >= F.col("start")).select(
        "kind", "value", "day", "sessions", (F.col("s1").cast("double") / BASE_DAYS).alias("mean"),
        (F.sqrt(spread.cast("double")) / BASE_DAYS).alias("sd"),
    )


def intrusion_funnel(archive: DataFrame) -> DataFrame:
    """Per week and stage: sessions that got so far, their share and the median time since they connected.

    A session reaches a stage with its earliest event of that kind at or after
    the stage before. Each stage is a join and a minimum by session, so no
    session is read as a whole by one task; medians come from positions.
    """
    kinds = F.filter(F.array(*[F.when(F.col("eventid").isin(*types), F.lit(n)) for n, types in enumerate(STAGES, 1)]), lambda s: s.isNotNull())
    rows = archive.filter("session is not null").select("session", "ts", F.explode(kinds).alias("stage"))
    reached = [rows.filter("stage = 1").groupBy("session").agg(F.min("ts").alias("at")).withColumn("start", F.col("at")).checkpoint()]
    for stage in range(2, len(STAGES) + 1):
        earlier = reached[-1].withColumnRenamed("at", "since").hint("shuffle_hash")
        after = rows.filter(F.col("stage") == stage).join(earlier, "session").filter(F.col("ts") >= F.col("since"))
        # Kept, so that a stage is not worked out again for every later one.
        reached.append(after.groupBy("session").agg(F.min("ts").alias("at"), F.first("start").alias("start")).checkpoint())
    every = reduce(DataFrame.unionByName, [r.withColumn("stage", F.lit(n)) for n, r in enumerate(reached, 1)])
    timed = every.select(
        "session", F.struct(iso_week_monday(utc_date(F.col("start"))).alias("week"), "stage").alias("group"),
        (F.unix_micros("at") - F.unix_micros("start")).alias("micros"),
    )
    numbered = number_within_groups(timed, "group", ["micros", "session"], "n").select("group", "n", "micros")
    sizes = numbered.groupBy("group").agg(F.max("n").alias("size"))
    middle = (2 * F.col("n")).between(F.col("size"), F.col("size") + 2)  # one row, or two for an even size
    medians = numbered.join(sizes, "group").filter(middle).groupBy("group").agg(F.first("size").alias("sessions"), (F.avg("micros") / 1e6).alias("median_seconds"))
    # A few rows a week from here on.
    found = medians.select("group.week", "group.stage", "sessions", "median_seconds").checkpoint()
    weeks = found.filter("stage = 1").select("week", F.col("sessions").alias("all"), F.explode(F.sequence(F.lit(1), F.lit(len(STAGES)))).alias("stage"))
    count = F.coalesce("sessions", F.lit(0))
    return weeks.join(found, ["week", "stage"], "left").select("week", "stage", count.alias("sessions"), (count / F.col("all")).alias("share"), "median_seconds")


def returning_sources(archive: DataFrame) -> DataFrame:
    """Per week in which sources were first seen, and per week after it: how many of them were active."""
    week = iso_week_monday(utc_date(F.col("ts")))
    firsts = archive.groupBy("src_ip").agg(F.min(week).alias("cohort"))
    seen = archive.select("src_ip", "session", week.alias("week")).distinct().join(firsts, "src_ip")
    age = (F.datediff("week", "cohort") / 7).cast("int")
    active = seen.groupBy("cohort", age.alias("age")).agg(F.countDistinct("src_ip").alias("active"), F.countDistinct("session").alias("sessions"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("sources"))
    last = archive.agg(F.max(week).alias("last"))  # one row
    ages = F.sequence(F.lit(0), (F.datediff("last", "cohort") / 7).cast("int"))
    grid = sizes.join(F.broadcast(last), F.col("cohort") <= F.col("last")).select("cohort", "sources", F.explode(ages).alias("age"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "age"], "left").select(
        "cohort", "age", "sources", count.alias("active"), (count / F.col("sources")).alias("share"), F.coalesce("sessions", F.lit(0)).alias("sessions")
    )
