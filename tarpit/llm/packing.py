"""Best-fit packing of documents into sequences of fixed length.

Texts become token ids, end with an end id and are cut only where they exceed
a sequence. Pieces are then placed longest first, each into the fullest
sequence that still has room. This runs in bulk rounds: pieces of one length
are interchangeable, as are sequences with equal gaps, so a round takes all
pieces of a length at once, sweeps up to the successor gap (the smallest that
fits), gives the i-th piece the i-th such sequence, and moves those sequences
to their new gap. A round handles runs, not rows: the plan depends only on how
many pieces each length has, at most one number per possible length.

The rows themselves stay distributed: each piece gets its rank within its
length and finds its run in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarpit.llm.columns import number_within
from tarpit.llm.encoding import specification, text_encoder

SEQUENCE = 2048
END_ID = 0
# Texts encoded at a time.
_ROWS = 256


def pieces_of(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every piece of every text; null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        for frame in frames:
            for at in range(0, len(frame), _ROWS):
                part = frame.iloc[at : at + _ROWS]
                rows = []
                for doc, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist())):
                    ids += end
                    for n, i in enumerate(range(0, len(ids), 4 * size)):
                        piece = ids[i : i + 4 * size]
                        rows.append((doc, n, i // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def best_fit(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, pieces, first sequence, offset) that place ``counts[length]`` pieces each.

    Piece ``first rank + i`` goes to sequence ``first sequence + i`` at the offset.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (first sequence, sequences)
    gaps: list[int] = []
    plan, opened = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left // (size // length))
                put(size, opened, n)
                opened += n
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            if not runs[gap]:
                gaps.pop(at)
            taken = min(n, left)
            plan.append((length, rank, taken, first, size - gap))
            put(gap, first + taken, n - taken)
            put(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return plan


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its sequence_id and offset.

    Repeated rows are packed as often as they occur. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    pieces = pieces_of(docs, tokenizer or specification("word_bpe_49k.json"), size, end_id).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    plan = spark.createDataFrame(
        best_fit(counts, size), "p_length bigint, p_rank bigint, p_count bigint, p_sequence bigint, offset bigint"
    )
    ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank", buckets=64)
    # The plan is bounded by the sequence length, whatever the corpus holds.
    within = (F.col("length") == F.col("p_length")) & (F.col("rank") >= F.col("p_rank")) & (F.col("rank") < F.col("p_rank") + F.col("p_count"))
    return ranked.join(F.broadcast(plan), within).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("p_sequence") + F.col("rank") - F.col("p_rank")).alias("sequence_id"), "offset",
    )
