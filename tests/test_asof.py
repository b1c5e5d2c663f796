"""The as-of join against the lookups built anew for each event's own time."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tarpit.operators import asof
from tarpit.operators import enrich as E
from tarpit.plans import inputs, jobs
from tarpit.sources.tables import read_table

START = datetime(2026, 1, 1)


def day(n):
    return START + timedelta(days=n)


def test_replaced_expired_and_future_answers(spark):
    # Made-up answers: a second one within 30 days is not taken up, a gap has no entry, a city alone is not used.
    geo = "src_ip string, fetched_at timestamp, country string, city string, asn string, isp string, rdns string, cloud string"
    primary = spark.createDataFrame([
        ("a", day(10), "NL", None, None, None, None, None), ("a", day(20), "BE", None, None, None, None, None),
        ("a", day(45), "DE", None, None, None, None, None), ("a", day(100), "FR", None, None, None, None, None),
        ("b", day(10), "", "Oslo", "", None, None, None),
    ], geo)
    fallback = spark.createDataFrame([("a", day(30), "XX", None, "AS1", "AS1", None, None), ("b", day(12), "NO", None, None, None, None, None)], geo)
    reputation = spark.createDataFrame([("a", day(41), 70), ("a", day(43), 90)], "src_ip string, fetched_at timestamp, score int")
    timeline = asof.address_timeline(primary, fallback, reputation)
    asked = [("a", 9, None, None), ("a", 10, "NL", None), ("a", 25, "NL", None), ("a", 39, "NL", None), ("a", 40, "XX", None),
             ("a", 44, "XX", 70), ("a", 45, "DE", 70), ("a", 48, "DE", None), ("a", 75, None, None), ("a", 101, "FR", None),
             ("b", 11, None, None), ("b", 12, "NO", None), ("c", 12, None, None), (None, 12, None, None)]
    events = spark.createDataFrame([(ip, n, day(n)) for ip, n, _, _ in asked], "raw_ip string, n int, ts timestamp")
    for width in (1, 7, 400):
        got = asof.join_as_of(events, timeline, slot_days=width).select("raw_ip", "n", "geo_country", "abuse_score").collect()
        assert sorted(map(tuple, got), key=str) == sorted(asked, key=str)


def test_equals_lookups_of_each_moment(spark, sf001):
    """For events of two moments, the lookups as of the event's own time give the same values."""
    got = jobs.enrich_at_event_time(spark, sf001)
    archive = inputs.archive(spark, sf001)
    assert got.count() == archive.count() and got.exceptAll(got.dropDuplicates(["id"])).count() == 0
    raw = inputs.normalized(spark, sf001, keep_raw_ip=True).select("id", "raw_ip", "source_file", "byte_offset")
    first = raw.groupBy("id").agg(F.min_by("raw_ip", F.struct("source_file", "byte_offset")).alias("src_ip"))
    read = lambda name: read_table(spark, sf001, name)
    primary, fallback = E.geo_from_primary(read("geo_responses")), E.geo_from_fallback(read("geo_fallback_responses"))
    moments = [r[0] for r in got.select("ts").distinct().orderBy(F.xxhash64("ts")).limit(2).collect()]
    for ts in moments:
        at = ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        geo = E.build_geo_lookup(primary, fallback, at).withColumnRenamed("fetched_at", "geo_at")
        rep = E.build_reputation_lookup(E.reputation_from_responses(read("reputation_responses")), at)
        here = got.filter(F.col("ts") == F.lit(ts))
        want = here.select("id").join(first, "id").join(geo, "src_ip", "left").join(rep.select("src_ip", "score", "fetched_at"), "src_ip", "left")
        want = want.select("id", "country", "city", "asn", "isp", "rdns", "cloud", "geo_at", "score", "fetched_at")
        assert want.count() > 0 and here.drop("ts").exceptAll(want).count() == 0


def test_busy_address_is_split_over_tasks(spark):
    """One address holds all events; its rows reach the join in several tasks."""
    events = spark.range(4000).select(F.lit("a").alias("raw_ip"), F.timestamp_micros(F.lit(1_767_225_600_000_000) + F.col("id") * 2_400_000_000).alias("ts"))
    timeline = spark.createDataFrame([("a", day(0), day(200), "NL")], "src_ip string, valid_from timestamp, valid_to timestamp, geo_country string")
    with_plain_joins = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in with_plain_joins}
    try:
        for k, v in with_plain_joins.items():
            spark.conf.set(k, v)
        joined = asof.join_as_of(events, timeline).withColumn("task", F.spark_partition_id())
        assert joined.filter("geo_country = 'NL'").count() == 4000
        assert joined.select("task").distinct().count() > 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
