"""What is new in the archive, where attackers fetch files from, and which credentials sensors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.functions.times import iso_week_monday, utc_date

# A host follows the scheme directly; what was read as one host may end in the scheme of the next address.
HOST = r"(?i)(?<=https?://|ftp://)[a-z0-9._-]+"


def _week() -> Column:
    return iso_week_monday(utc_date(F.col("ts")))


def weekly_novelties(archive: DataFrame) -> DataFrame:
    """Per command, payload, client banner and username: the week it first appeared in, and its activity in that week.

    Values are counted by week first, with partial sums, so a very common value
    is not one task; its smallest week is then chosen among few rows.
    """
    def value(kind: str, types: tuple[str, ...], column: str) -> Column:
        here = F.col("eventid").isin(*types) if types else F.lit(True)
        return F.struct(F.lit(kind).alias("kind"), F.when(here, F.col(column)).alias("value"))

    values = F.array(
        value("command", (ev.COMMAND,), "input"), value("payload", ev.TRANSFERS, "shasum"),
        value("client", (), "version"), value("username", ev.LOGINS, "username"),
    )
    rows = archive.select("ts", "session", "src_ip", F.explode(values).alias("v")).select("v.*", _week().alias("week"), "ts", "session", "src_ip")
    weekly = rows.filter("value <> ''").groupBy("kind", "value", "week").agg(
        F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("events"),
        F.countDistinct("session").alias("sessions"), F.countDistinct("src_ip").alias("prefixes"),
    )
    first = F.min_by(F.struct("week", "first_seen", "events", "sessions", "prefixes"), "week")
    return weekly.groupBy("kind", "value").agg(first.alias("w")).select("kind", "value", "w.*")


def named_hosts() -> Column:
    """The distinct hosts that an archive row names in its download address or command."""
    def named(column: str) -> Column:
        return F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(HOST), 0)

    return F.array_distinct(F.transform(F.concat(named("url"), named("input")), F.lower))


def payload_hosts(archive: DataFrame) -> DataFrame:
    """Every host named in a download address or a command, with how much activity names it.

    A row counts once for each host, however often it names it.
    """
    mentions = F.col("url").contains("://") | F.col("input").contains("://")
    return archive.filter(mentions).select(F.explode(named_hosts()).alias("host"), "session", "src_ip", "shasum", "ts").groupBy("host").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session").alias("sessions"),
        F.countDistinct("src_ip").alias("prefixes"), F.countDistinct("shasum").alias("payloads"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
    )


def credential_overlap(archive: DataFrame) -> DataFrame:
    """Per week, how many distinct credentials were tried and which share of them on two sensors or more."""
    tried = archive.filter(F.col("eventid").isin(*ev.LOGINS) & F.col("username").isNotNull())
    # Two sensors are enough to know, so no set of sensors is kept.
    pairs = tried.groupBy(_week().alias("week"), "username", "password_hash").agg((F.min("sensor") != F.max("sensor")).alias("both"))
    return pairs.groupBy("week").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("both").alias("shared")).select(
        "week", "pairs", "shared", (F.col("shared") / F.col("pairs")).alias("share")
    )


# DuckDB statements of the three jobs over a view "archive", for tests.
WEEKLY_NOVELTIES_SQL = """
WITH v AS (
  SELECT 'command' AS kind, input AS value, * FROM archive WHERE eventid = 'cowrie.command.input'
  UNION ALL SELECT 'payload', shasum, * FROM archive WHERE eventid IN ('cowrie.session.file_upload', 'cowrie.session.file_download')
  UNION ALL SELECT 'client', version, * FROM archive
  UNION ALL SELECT 'username', username, * FROM archive WHERE eventid IN ('cowrie.login.success', 'cowrie.login.failed')
), w AS (
  SELECT *, CAST(date_trunc('week', ts) AS DATE) AS week, min(ts) OVER (PARTITION BY kind, value) AS first_seen FROM v WHERE value <> ''
)
SELECT kind, value, week, first_seen, count(*), count(DISTINCT session), count(DISTINCT src_ip)
FROM w WHERE week = CAST(date_trunc('week', first_seen) AS DATE) GROUP BY ALL
"""

CREDENTIAL_OVERLAP_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week, username, password_hash, count(DISTINCT sensor) AS sensors
  FROM archive WHERE eventid IN ('cowrie.login.success', 'cowrie.login.failed') AND username IS NOT NULL GROUP BY ALL
)
SELECT week, count(*), count(*) FILTER (sensors > 1), count(*) FILTER (sensors > 1) / count(*) FROM p GROUP BY week
"""
