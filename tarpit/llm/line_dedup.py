"""Removal of lines that many documents share, over levelled sorted runs.

Line totals are kept in runs: tables of (line hash, documents holding it,
largest doc_id holding it), each sorted by hash. A batch of documents adds
one run at level 0; when a level holds ``fanout`` runs they are merged into
one run of the next level, so n batches leave O(log n) runs and each total
is rewritten O(log n) times. Documents are then anti-joined with the runs.
Later batches only add runs; earlier ones are not read again as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.columns import ascii_lower
from tarpit.session import run_folder

MIN_CHARS = 20
MIN_DOCS = 3
WHITE = " \t\n\x0b\f\r"
# Two 64-bit hashes with different seeds name a line in the runs.
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes lines equal: stripped ends and A-Z lower-cased."""
    return F.btrim(ascii_lower(line), F.lit(WHITE))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, h1, h2) of lines whose key is long enough, once per row."""
    keys = F.array_distinct(F.transform(_lines(F.col("text")), line_key))
    return (
        docs.select("doc_id", F.explode(keys).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


class LineRuns:
    """Runs of line totals in one folder, merged level by level."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, totals: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written:05d}"
        self.written += 1
        totals.sortWithinPartitions(*HASH).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of hashed lines as a run, and merge the levels that are full."""
        # Rows repeated under one doc_id are one document; each row without a doc_id is its own.
        rows = F.when(F.col("doc_id").isNull(), F.count("*")).otherwise(1)
        held = lines.groupBy(*HASH, "doc_id").agg(rows.alias("docs"))
        self._write(held.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("doc_id").alias("last_id")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))

    def totals(self) -> DataFrame:
        """One row per line over all runs."""
        return self._merged([p for level in self.levels for p in level])


def without_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = 4, counts: bool = False) -> DataFrame:
    """The documents with shared lines removed; all other columns stay as they are.

    With ``counts`` the columns n_lines and n_dropped are added, in place of any of these names.

    A line whose key has at least ``min_chars`` characters and stands in at
    least ``min_docs`` documents stays only in the largest doc_id that holds
    it. A null or empty text is one empty line; an untouched text stays as it
    is. Rows without a doc_id count as holders but keep their lines.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-runs")
    hashed = hashed_lines(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))
    hashed.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(hashed.schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    # Totals read back from a table are not grouped by line yet, so adaptive
    # execution may split the join where very many documents hold one line.
    runs.totals().where(F.col("docs") >= min_docs).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    drops = (
        lines.join(shared, HASH).where(F.col("doc_id") < F.col("last_id"))
        .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("h1").alias("__drop"))
    )
    joined = docs.join(drops, docs["doc_id"] == F.col("__id"), "left")
    text = docs["text"]
    kept = F.filter(_lines(text), lambda line: ~F.array_contains(F.col("__drop"), F.xxhash64(line_key(line))))
    staged = joined.withColumn("__kept", F.when(F.col("__drop").isNotNull(), kept))
    n_lines = F.size(_lines(text))
    added = {
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce(n_lines - F.array_size("__kept"), F.lit(0)).cast("long"),
    } if counts else {}
    own = [c for c in docs.columns if c not in added]
    return staged.select(
        *[F.coalesce(F.array_join("__kept", "\n"), F.col("text")).alias("text") if c == "text" else F.col(c) for c in own],
        *[column.alias(name) for name, column in added.items()],
    )


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, those removed, and the SHA-256 of the text that stays."""
    return without_shared_lines(docs.select("doc_id", "text"), counts=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
