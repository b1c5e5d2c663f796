"""Merging small files: the same rows before, during and after, also when a run stops midway."""

import pytest
from pyspark.sql import functions as F

from tarpit.sources import compaction as C
from tarpit.streaming import ingest as SI

SCHEMA = "id BIGINT, note STRING, day INT"


def append(spark, path, first, count, day=None):
    rows = spark.range(first, first + count, 1, 2).select("id", F.lit("x").alias("note"), (F.lit(day) if day is not None else F.col("id") % 3).cast("int").alias("day"))
    rows.write.mode("append").partitionBy("day").parquet(path)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def report(df):
    return {r.day: (r.rows, r.files_before, r.files_after) for r in df.collect()}


def test_many_batches_end_in_few_files(spark, tmp_path):
    path = f"{tmp_path}/t"
    for batch in range(12):
        append(spark, path, batch * 30, 30)
    reader = C.read_live(spark, path, SCHEMA)  # planned before the merge, used after it
    assert report(C.compact(spark, path, SCHEMA, "day", max_rows=1000)) == {d: (120, 24, 1) for d in range(3)}
    assert ids(reader) == ids(C.read_live(spark, path, SCHEMA)) == list(range(360))
    assert C.read_live(spark, path, SCHEMA).filter("day = 1").count() == 120
    # Nothing new: nothing is written. New rows of one day: only that day is merged again.
    assert report(C.compact(spark, path, SCHEMA, "day", max_rows=1000)) == {d: (120, 1, 1) for d in range(3)}
    assert C.latest_commit(spark, path).number == 1
    append(spark, path, 360, 40, day=2)
    assert ids(C.read_live(spark, path, SCHEMA)) == list(range(400))
    assert report(C.compact(spark, path, SCHEMA, "day", max_rows=1000))[2] == (160, 3, 1)
    assert ids(C.read_live(spark, path, SCHEMA)) == list(range(400))
    # The first merge's file of day 2 is replaced too; a limit on rows a file gives several of them.
    append(spark, path, 400, 200, day=2)
    rows, before, after = report(C.compact(spark, path, SCHEMA, "day", max_rows=100))[2]
    assert (rows, before) == (360, 3) and after == 3  # not above what was there, nor above 4


def test_stop_midway_and_two_at_once(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    for batch in range(3):
        append(spark, path, batch * 30, 30)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(C, "_write_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            C.compact(spark, path, SCHEMA, "day")
    assert ids(C.read_live(spark, path, SCHEMA)) == list(range(90))
    # A commit cut short while it was written counts for nothing either.
    folder = tmp_path / "t" / "_merged" / "commits"
    folder.mkdir(parents=True)
    (folder / "1").write_text('{"runs": ["a')
    assert ids(C.read_live(spark, path, SCHEMA)) == list(range(90))
    # Ingest goes on while files are merged, and a second compaction that began at the same time fails as a whole.
    write = C._write_commit

    def meanwhile(spark_, path_, commit):
        append(spark, path, 90, 10)
        write(spark_, path_, commit)
        with pytest.raises(Exception, match="exists"):
            write(spark_, path_, commit)

    with monkeypatch.context() as m:
        m.setattr(C, "_write_commit", meanwhile)
        assert report(C.compact(spark, path, SCHEMA, "day"))[0] == (30, 6, 1)
    assert ids(C.read_live(spark, path, SCHEMA)) == list(range(100))


def test_replaced_files_are_not_opened(spark, tmp_path):
    path = f"{tmp_path}/t"
    for batch in range(4):
        append(spark, path, batch * 30, 30)
    C.compact(spark, path, SCHEMA, "day")
    for file in (tmp_path / "t").glob("day=*/part-*"):
        file.write_bytes(b"made unreadable for this test")
    assert ids(C.read_live(spark, path, SCHEMA)) == list(range(120))


def test_keys_of_the_newest_batch_are_left_alone(spark, tmp_path):
    schema, part = SI.KEY_TABLES["daily_sessions"]
    for batch in range(5):
        keys = spark.createDataFrame([("login", f"s{batch}")], "eventid string, session string").withColumn("day", F.lit("2026-01-05").cast("date"))
        SI._not_stored(keys, f"{tmp_path}/daily_sessions", "day", batch).withColumn("batch_id", F.lit(batch).cast("long")).write.mode("append").partitionBy("day", "batch_id").parquet(f"{tmp_path}/daily_sessions")
    C.compact(spark, f"{tmp_path}/daily_sessions", schema, part, settled=F.col("batch_id") < 4)
    every = keys.drop("session").withColumn("session", F.explode(F.array(*[F.lit(f"s{n}") for n in range(7)]))).select(*keys.columns)
    fresh = lambda batch: {r.session for r in SI._not_stored(every, f"{tmp_path}/daily_sessions", "day", batch).collect()}
    assert fresh(5) == {"s5", "s6"} and fresh(4) == {"s4", "s5", "s6"}
