"""Corpus jobs over a folder of tables; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm import bpe, decontamination, language, lexical, line_dedup, neighbours, packing, passages, sharding, simhash, token_files
from tarpit.llm import token_counts as pieces
from tarpit.llm.encoding import specification
from tarpit.session import run_folder
from tarpit.sources.tables import read_table


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return pieces.count_tokens(read_table(spark, folder, "documents"), pieces.sentencepiece_vocabulary())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards by the weighted hash tree."""
    return sharding.shard_manifest(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.languages(read_table(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because others share them."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every row whose vec_id is divisible by 20."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as range-coded token files, and what reading them back gives per document."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, specification("byte_bpe_50k.json"))
    return token_files.token_manifest(spark, path)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens, and digests of the ids and of the decoded text."""
    file = specification("word_bpe_49k.json")
    texts = bpe.decode_texts(bpe.encode_texts(read_table(spark, folder, "documents"), file), file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return texts.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
