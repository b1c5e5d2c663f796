"""Lookup construction: expiry walk, fallback choice, reputation bands."""

from datetime import datetime

from pyspark.sql import functions as F

from tarpit.operators import enrich as E

AS_OF = "2026-04-27T00:00:00Z"
GEO_DDL = "src_ip string, fetched_at timestamp, country string, city string, asn string, isp string, rdns string, cloud string"


def test_replace_only_when_expired(spark):
    rows = [("1.1.1.1", datetime(2026, 3, 1), "A", None, None, None, None, None),
            ("1.1.1.1", datetime(2026, 3, 20), "B", None, None, None, None, None),
            ("1.1.1.1", datetime(2026, 4, 5), "C", None, None, None, None, None)]
    primary = spark.createDataFrame(rows, GEO_DDL)
    empty = spark.createDataFrame([], GEO_DDL)
    got = E.build_geo_lookup(primary, empty, AS_OF).collect()
    assert [(r.country, r.source) for r in got] == [("C", "primary")]
    got = E.build_geo_lookup(primary.filter("country != 'C'"), empty, AS_OF).collect()
    assert got == []


def test_city_only_primary_without_fallback_gives_nothing(spark):
    primary = spark.createDataFrame([("2.2.2.2", datetime(2026, 4, 20), "", "Town", None, "", None, None)], GEO_DDL)
    fallback = spark.createDataFrame([("3.3.3.3", datetime(2026, 4, 20), "FR", "Paris", "AS1 X", "AS1 X", None, None)], GEO_DDL)
    got = {r.src_ip: r.source for r in E.build_geo_lookup(primary, fallback, AS_OF).collect()}
    assert got == {"3.3.3.3": "fallback"}


def test_reputation_ioc_bands(spark):
    from tarpit.functions.rules import reputation_ioc

    df = spark.createDataFrame([(s,) for s in (25, 26, 49, 50, 74, 75)], "score int")
    got = [r[0] for r in df.select(reputation_ioc(F.col("score"), F.lit(3)).severity).collect()]
    assert got == [None, "medium", "medium", "high", "high", "critical"]


def test_worklist_batches(spark):
    sources = spark.createDataFrame([(f"9.9.{i // 256}.{i % 256}",) for i in range(250)], "src_ip string")
    lookup = spark.createDataFrame([], "src_ip string")
    got = E.lookup_worklist(sources, lookup).collect()
    counts = {}
    for r in got:
        counts[r.batch] = counts.get(r.batch, 0) + 1
    assert sorted(counts) == [0, 1, 2] and max(counts.values()) <= 100 and len(got) == 250


def test_refresh_keeps_unexpired(spark):
    ddl = "src_ip string, fetched_at timestamp, country string"
    stored = spark.createDataFrame([("a", datetime(2026, 4, 20), "old"), ("b", datetime(2026, 3, 1), "stale")], ddl)
    fetched = spark.createDataFrame([("a", datetime(2026, 4, 26), "new"), ("b", datetime(2026, 4, 26), "fresh"),
                                     ("c", None, "failed")], ddl)
    got = {r.src_ip: r.country for r in E.refresh_lookup(stored, fetched, AS_OF, 30).collect()}
    assert got == {"a": "old", "b": "fresh"}


def test_snapshot_file_round_trip(spark, tmp_path):
    from tarpit.sources.lookups import read_lookup

    # Made-up lookup snapshot for the test.
    (tmp_path / "geo.json").write_text('{"1.2.3.4": {"country": "NL", "city": "Ede"}, "5.6.7.8": null}')
    (tmp_path / "bad.json").write_text("{not json")
    rows = {r.src_ip: (r.failed, r.country) for r in read_lookup(spark, str(tmp_path)).collect()}
    assert rows == {"1.2.3.4": (False, "NL"), "5.6.7.8": (True, None)}


def _lookups(spark):
    """Made-up entries: one address in each lookup alone, one in both."""
    geo = spark.createDataFrame(
        [("1.1.1.1", None, "NL", "Ede", "AS1", "I", None, "aws"), ("2.2.2.2", None, "FR", None, None, None, None, None)], GEO_DDL)
    reputation = spark.createDataFrame([("2.2.2.2", 80, 7), ("3.3.3.3", 10, 1)], "src_ip string, score int, reports int")
    return geo, reputation


def test_events_get_what_each_lookup_knows(spark):
    geo, reputation = _lookups(spark)
    events = spark.createDataFrame([(f"{i}.{i}.{i}.{i}",) for i in (1, 2, 2, 3, 4)] + [(None,)], "raw_ip string")
    got = E.enrich(events, geo, reputation).select("raw_ip", "geo_country", "geo_cloud", "abuse_score", "abuse_reports")
    known = [("2.2.2.2", "FR", None, 80, 7)] * 2
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("1.1.1.1", "NL", "aws", None, None), *known, ("3.3.3.3", None, None, 10, 1),
        ("4.4.4.4", None, None, None, None), (None, None, None, None, None)], key=str)


def test_a_busy_address_is_split_over_tasks(spark):
    geo, reputation = _lookups(spark)
    hot = F.when(F.col("id") % 3 == 0, "2.2.2.2").otherwise(F.concat(F.lit("9.9.9."), F.col("id") % 200))
    events = spark.range(0, 60_000, 1, 8).select(hot.alias("raw_ip"), F.sha2(F.col("id").cast("string"), 256).alias("id"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = E.enrich(events, geo, reputation).repartitionByRange("id")
        assert joined.where("abuse_score = 80").count() == 20_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
