"""Streaming ingest: restart from a checkpoint, replayed and late files, buffer snapshots."""

import uuid

from pyspark.sql import functions as F

from tarpit.plans import inputs
from tarpit.session import checkpoint_root
from tarpit.streaming import ingest as SI


def _landing(spark, sf001):
    """Split the log into two landed files, the second also re-landing some rows of the first."""
    root = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex}"
    log = inputs.log(spark, sf001)
    first = log.filter(F.col("source_file") < "landing/edge-gru")
    second = log.filter(F.col("source_file") >= "landing/edge-gru")
    replay = first.limit(50)
    first.coalesce(1).write.parquet(f"{root}/landing/part1")
    return root, second.unionByName(replay)


def test_stream_buffer_and_state_equal_batch(spark, sf001):
    from tarpit.operators import normalize as N
    from tarpit.plans import jobs
    from tarpit.streaming import jobs as stream_jobs

    streamed = stream_jobs.stream_rolling_buffer(spark, sf001)
    batch = jobs.rolling_buffer(spark, sf001)
    cols = ["id", "ts", "eventid", "session", "src_ip", "sensor", "attack_id"]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    state = stream_jobs.stream_lookup_state(spark, sf001)
    sources = N.distinct_sources(inputs.log(spark, sf001))
    assert state.count() == sources.count()
    geo = inputs.geo_lookup(spark, sf001)
    with_geo = sources.join(geo, "src_ip", "left_semi").count()
    assert state.filter("has_geo").count() == with_geo


def test_key_tables_are_read_for_the_keys_partitions_only(spark, tmp_path, capsys):
    rows = [(0, "x", "s1", 1), (1, "y", "s1", 1), (2, "z", "s1", 2)]
    schema = "bucket int, src_ip string, session string"
    spark.createDataFrame(rows, schema + ", batch_id long").write.partitionBy("bucket", "batch_id").parquet(f"{tmp_path}/keys")
    fresh = SI._not_stored(spark.createDataFrame([(1, "y", "s1"), (1, "y", "s2"), (2, "z", "s1")], schema), f"{tmp_path}/keys", "bucket", 2)
    assert {tuple(r) for r in fresh.collect()} == {(1, "y", "s2"), (2, "z", "s1")}  # batch 2 is being repeated
    fresh.explain("formatted")
    scan = next(x for x in capsys.readouterr().out.splitlines() if "PartitionFilters" in x)
    assert "bucket" in scan and ("IN (1,2)" in scan or "IN (2,1)" in scan)
