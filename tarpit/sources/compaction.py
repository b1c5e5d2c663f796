"""Merging the small files of an append-only Parquet table, without touching a stored row.

Merged rows go to a folder below ``_merged``, which plain readers skip. They
count only once a commit names them together with the files that they replace;
the commit is one small file, so a reader sees either all old files or all new
ones. Files are never changed or deleted: readers and writers that started
earlier go on undisturbed, a stop before the commit leaves nothing but unused
files, and files written meanwhile stay as they are. Files that the latest
commit lists as replaced may be removed by the storage's own retention.

    table/day=.../part-*.parquet                     as written by ingest
    table/_merged/rows/__run=<token>/day=.../part-*    merged rows
    table/_merged/commits/<n>                        live runs and replaced files
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROWS = 1_000_000


@dataclass
class Commit:
    number: int = 0
    runs: list[str] = field(default_factory=list)  # those that still hold live rows
    replaced: dict[str, list[str]] = field(default_factory=dict)  # files by run, "" for ingest's own files


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_commit(spark: SparkSession, path: str) -> Commit:
    """The newest complete commit. One cut short by a stop keeps its number and says nothing."""
    folder, fs = _path(spark, f"{path}/_merged/commits")
    numbers = sorted((int(s.getPath().getName()) for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    for number in numbers:
        stream = fs.open(_path(spark, f"{path}/_merged/commits/{number}")[0])
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            return Commit(numbers[0], **json.loads(text))
        except ValueError:
            continue
        finally:
            stream.close()
    return Commit(numbers[0] if numbers else 0)


def _write_commit(spark: SparkSession, path: str, commit: Commit) -> None:
    """Fails if another compaction of the table has taken the number meanwhile."""
    target, fs = _path(spark, f"{path}/_merged/commits/{commit.number}")
    stream = fs.create(target, False)
    stream.write(bytearray(json.dumps({"runs": commit.runs, "replaced": commit.replaced}).encode()))
    stream.close()


def _file() -> Column:
    """What a file is known by: its name and the two folders above it, which tell its partition."""
    return F.substring_index(F.col("_metadata.file_path"), "/", -3)


def _with_files(spark: SparkSession, path: str, schema: str, commit: Commit) -> DataFrame:
    """All live rows with the file and the run ("" for ingest) that hold them. Replaced files are not opened."""
    name = _file()
    replaced = [n for names in commit.replaced.values() for n in names]

    def live(rows: DataFrame) -> DataFrame:
        return (rows.filter(~name.isin(replaced)) if replaced else rows).withColumn("__file", name)

    plain = live(spark.read.schema(schema).parquet(path)).withColumn("__run", F.lit(""))
    if not commit.runs:
        return plain
    merged = spark.read.schema(f"{schema}, __run STRING").parquet(f"{path}/_merged/rows").filter(F.col("__run").isin(commit.runs))
    return plain.unionByName(live(merged))


def read_live(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows, each once, whatever has been merged."""
    commit = latest_commit(spark, path)
    if not commit.runs:
        return spark.read.schema(schema).parquet(path)
    return _with_files(spark, path, schema, commit).drop("__file", "__run")


def compact(
    spark: SparkSession, path: str, schema: str, by: str, max_rows: int = MAX_ROWS, settled: Column | None = None
) -> DataFrame:
    """Merge the files of every partition ``by`` that holds more of them than its rows need.

    A partition ends with at most one file for every ``max_rows`` rows. Files with
    rows that are not ``settled`` are left alone. Returns ``by``, rows, files_before
    and files_after. Without new files nothing is written.
    """
    commit = latest_commit(spark, path)
    live = _with_files(spark, path, schema, commit)
    # One row a file; the driver lists all files of a table it reads anyway.
    ready = F.lit(True) if settled is None else settled
    files = live.groupBy(by, "__run", "__file").agg(F.count(F.lit(1)).alias("rows"), F.bool_and(ready).alias("ready")).collect()
    held: dict[object, list] = {}
    for f in files:
        held.setdefault(f[by], []).append(f)
    wanted, sources = {}, set()
    for value, own in held.items():
        old = [f for f in own if f["ready"]]
        needed = -(-sum(f["rows"] for f in old) // max_rows)
        if len(old) > needed:
            wanted[value] = needed
            sources.update(f["__file"] for f in old)
    after = {value: len(own) for value, own in held.items()}
    if wanted:
        run, kind = uuid.uuid4().hex, live.schema[by].dataType.simpleString()
        # Bounded by the partitions of the table.
        shares = spark.createDataFrame(list(wanted.items()), f"{by} {kind}, __files int")
        rows = live.filter(F.col("__file").isin(list(sources))).join(F.broadcast(shares), by)
        columns = [c for c in live.columns if c not in ("__file", "__run")]
        share = F.pmod(F.xxhash64(*columns), F.col("__files"))
        target = f"{path}/_merged/rows/__run={run}"
        rows.withColumn("__share", share).repartition(by, "__share").select(*columns).write.partitionBy(by).parquet(target)
        new = spark.read.schema(schema).parquet(target).groupBy(by, _file().alias("file")).count().collect()
        if sum(f["count"] for f in new) != sum(f["rows"] for f in files if f["__file"] in sources):
            raise RuntimeError(f"merged rows of {path} differ in number from those they replace")
        for value in wanted:
            after[value] += sum(f[by] == value for f in new) - sum(f["__file"] in sources for f in held[value])
        runs = sorted({f["__run"] for f in files if f["__run"] and f["__file"] not in sources})
        present = {"/".join(name.split("/")[-3:]) for name in spark.read.schema(schema).parquet(path).inputFiles()}
        replaced = {r: set(commit.replaced.get(r, ())) | {f["__file"] for f in files if f["__run"] == r and f["__file"] in sources} for r in ["", *runs]}
        replaced[""] &= present  # others were removed by the storage's retention
        _write_commit(spark, path, Commit(commit.number + 1, [*runs, run], {r: sorted(own) for r, own in replaced.items()}))
    report = [(value, sum(f["rows"] for f in own), len(own), after[value]) for value, own in held.items()]
    return spark.createDataFrame(report, f"{by} {live.schema[by].dataType.simpleString()}, rows long, files_before int, files_after int")
