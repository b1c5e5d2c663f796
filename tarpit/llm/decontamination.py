"""Removal of benchmark passages from training text.

A window is ten consecutive words of a benchmark item (a shorter item is one
window). The windows' word sequences form a hash set that is broadcast to
all tasks while it stays below a stated size and joined by shuffle beyond it.

The scan is exact but does not look up every window. Any run of ``m`` words
holds a block of ``a = (m + 1) // 2`` words that starts at a multiple of
``a``, so only every ``a``-th block of a document is looked up. Documents
with a block in the set are then checked window by window on the words
themselves.

Items shorter than a window would make the blocks short, and the lookups many,
for all documents. As long as they are few, they are looked up apart: all runs
of their length are hashed within the document's row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.llm.columns import ascii_lower

WINDOW = 10
# Everything but digits, a-z and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows up to this number are broadcast (about 100 bytes each).
BROADCAST_WINDOWS = 1_000_000
# Items shorter than a window up to this number are looked up within the row.
FEW_SHORT = 1_000


def words_of(text: Column) -> Column:
    """Normalised words; a null text has none."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def _runs(length: Column | int, step: int = 1, words: Column | str = "words") -> Column:
    """Starts (from 1) of runs of ``length`` words; none if there are fewer."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, n, run): the word runs that mark an item; null or empty items have none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window)))
    return (
        items.withColumn("at", F.explode(_runs(F.col("n"))))
        .select("item_id", "n", F.array_join(F.slice("words", F.col("at"), F.col("n")), " ").alias("run"))
        .distinct()
    )


def _hashes(length: int, step: int = 1, words: Column | str = "words") -> Column:
    """Hashes of the runs of ``length`` words."""
    return F.transform(_runs(length, step, words), lambda i: F.xxhash64(F.slice(words, i, length)))


def _short_items(windows: DataFrame, window: int) -> dict[int, list[int]]:
    """Run hashes of the items below ``window`` words, by length; at most FEW_SHORT in all."""
    found: dict[int, list[int]] = {}
    for r in windows.where(F.col("n") < window).select("n", F.xxhash64(F.split("run", " ")).alias("hash")).distinct().collect():
        found.setdefault(r["n"], []).append(r["hash"])
    return found


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Occurrences of benchmark windows: doc_id, text_hash, start (word, from 1), n (words), item_id.

    ``text_hash`` tells apart rows that share a doc_id; full copies of a row
    share their hits.
    """
    windows = benchmark_windows(benchmark, window)
    sizes = {r["n"]: r["count"] for r in windows.groupBy("n").count().collect()}  # at most `window` rows
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    few = 0 < sum(count for n, count in sizes.items() if n < window) <= FEW_SHORT
    in_blocks = windows.where(F.col("n") == window) if few else windows
    block = ((window if few else min(sizes, default=window)) + 1) // 2

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    blocks = (
        in_blocks.select(F.split("run", " ").alias("words"))
        .select(F.explode(_hashes(block)).alias("block"))
        .distinct()
    )
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.col("text").isNotNull())
    seen = (
        rows.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
        .select("doc_id", "text_hash", F.explode(_hashes(block, block)).alias("block"))
        .join(side(blocks), "block", "left_semi")
        .select(F.col("doc_id").alias("seen_id"), F.col("text_hash").alias("seen_hash"))
    )
    if few:
        short = _short_items(windows, window)

        def holds(words: Column) -> Column:
            return reduce(Column.__or__, [F.arrays_overlap(_hashes(n, words=words), F.lit(hashes)) for n, hashes in short.items()])

        # As the one element of an array a text is split once, not again for each run.
        seen = seen.union(rows.where(F.exists(F.array(words_of(F.col("text"))), holds)).select("doc_id", "text_hash"))
    seen = seen.distinct()
    same = F.col("doc_id").eqNullSafe(F.col("seen_id")) & (F.col("text_hash") == F.col("seen_hash"))
    suspects = rows.join(seen, same, "left_semi").select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))

    def of_length(n: int) -> DataFrame:
        runs = F.transform(_runs(n), lambda i: F.struct(i.alias("start"), F.array_join(F.slice("words", i, n), " ").alias("run")))
        return (
            suspects.select("doc_id", "text_hash", F.inline(runs))
            .join(side(windows.where(F.col("n") == n)), "run")
            .select("doc_id", "text_hash", "start", "n", "item_id")
        )

    return reduce(DataFrame.unionByName, [of_length(n) for n in sorted(sizes) or [window]]).distinct()


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found.

    Null texts have no words. Rows that share a doc_id are judged by their
    own text. Without benchmark items every document is clean.
    """
    hits = find_hits(docs, benchmark, window)
    key = ["doc_id", "text_hash"]
    covered = (
        hits.select(*key, "start", "n").distinct()
        .select(*key, F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("word"))
        .distinct().groupBy(*key).agg(F.count("*").alias("n_hit"))
    )
    items = hits.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = covered.select(F.col("doc_id").alias("c_id"), F.col("text_hash").alias("c_hash"), "n_hit").join(
        items.select(F.col("doc_id").alias("i_id"), F.col("text_hash").alias("i_hash"), "items"),
        F.col("c_id").eqNullSafe(F.col("i_id")) & (F.col("c_hash") == F.col("i_hash")),
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("c_id")) & (F.col("text_hash") == F.col("c_hash")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark window."""
    hit = find_hits(docs, benchmark, window).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left_anti")
