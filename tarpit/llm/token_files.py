"""Range-coded token files: whole texts as ids, in ascending doc_id order.

A file holds segments of whole documents: their ids and lengths beside the
blocks of :mod:`tarpit.llm.range_coder`. Segments are numbered by range
partition and place, so a table of segment totals gives every document's
position in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit.llm.encoding import text_encoder
from tarpit.llm.range_coder import decode_ids, encode_ids

END_ID = 2
# A segment is closed once it holds this many ids; no document is cut.
SEGMENT_IDS = 4_000_000
_ROWS = 256


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text (null: empty), end it with ``end_id`` and write the files below ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        names, texts = [], []

        def closed() -> pd.DataFrame:
            blocks = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
            return pd.DataFrame({"part": [part], "segment": [number], "doc_ids": [names], "lengths": [[len(t) // 4 for t in texts]], "blocks": [blocks]})

        held = 0
        for frame in frames:
            for at in range(0, len(frame), _ROWS):
                rows = frame.iloc[at : at + _ROWS]
                for doc, ids in zip(rows["doc_id"], encoder.encode(rows["text"].tolist())):
                    names.append(None if pd.isna(doc) else int(doc))
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= segment_ids:
                        yield closed()
                        number, names, texts, held = number + 1, [], [], 0
        if names:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(
        segments, "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: part, segment, doc_id, place (ids before it in the segment), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A damaged block raises an error.
    """

    def decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ends = np.cumsum(row.lengths)
                ids = decode_ids(list(row.blocks), int(ends[-1])).tobytes()
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment, "doc_id": pd.array(row.doc_ids, "Int64"), "place": starts,
                    "n_tokens": row.lengths, "ids": [ids[4 * a : 4 * b] for a, b in zip(starts, ends)],
                })

    return spark.read.parquet(path).mapInPandas(
        decoded, "part int, segment int, doc_id bigint, place bigint, n_tokens bigint, ids binary"
    )


def token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, decoded from the files."""
    totals = spark.read.parquet(path).select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))).drop("n").join(parts, "part")
    rows = read_token_files(spark, path).select("part", "segment", "doc_id", "place", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return rows.join(offsets, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
