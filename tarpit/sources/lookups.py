"""Lookup snapshot files: a JSON object mapping raw addresses to records.

A snapshot is one JSON document per file, ``{"<ip>": {...record...} | null}``,
where a null value records a failed lookup. Unreadable files count as
empty. Snapshots are read into one row per address and written back as
Parquet tables keyed by ``src_ip``.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEO_RECORD = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("country", "city", "asn", "isp", "rdns", "cloud")]
)
REPUTATION_RECORD = T.StructType(
    [
        T.StructField("score", T.IntegerType()),
        T.StructField("reports", T.IntegerType()),
        T.StructField("categories", T.ArrayType(T.IntegerType())),
    ]
)


def read_lookup(spark: SparkSession, path: str, record: T.StructType = GEO_RECORD) -> DataFrame:
    """One row per address: src_ip, failed (the snapshot held null), and the record fields."""
    docs = spark.read.option("wholetext", "true").text(path)
    parsed = docs.select(F.from_json("value", T.MapType(T.StringType(), record)).alias("m")).filter(
        F.col("m").isNotNull()
    )
    rows = parsed.select(F.explode("m").alias("src_ip", "r"))
    return rows.select(
        "src_ip", F.col("r").isNull().alias("failed"), *[F.col("r." + f.name).alias(f.name) for f in record.fields]
    )


SNAPSHOT_DDL = (
    "src_ip STRING, geo_found BOOLEAN, country STRING, city STRING, asn STRING, isp STRING, rdns STRING, cloud STRING, "
    "score INT, reports INT"
)


def first_answers(geo_responses: DataFrame, reputation_responses: DataFrame) -> DataFrame:
    """What each provider first answered per address, failures included.

    geo_found is false after a failed lookup and null if there was none. Null
    scores inside a reputation answer count as 0.
    """
    found = F.col("status") == "success"
    place = [F.when(found, c).alias(n) for n, c in {
        "country": F.col("country"), "city": F.col("city"), "asn": F.col("as"), "isp": F.col("isp"), "rdns": F.col("reverse"),
        "cloud": F.when(F.col("hosting"), F.lit("hosting")),
    }.items()]
    geo = geo_responses.groupBy("src_ip").agg(F.min_by(F.struct(F.coalesce(found, F.lit(False)).alias("geo_found"), *place), "fetched_at").alias("g"))
    numbers = [F.coalesce(F.col("data." + c), F.lit(0)).cast("int").alias(n) for c, n in (("abuseConfidenceScore", "score"), ("totalReports", "reports"))]
    reputation = reputation_responses.filter("data is not null").groupBy("src_ip").agg(F.min_by(F.struct(*numbers), "fetched_at").alias("r"))
    return geo.join(reputation, "src_ip", "full").select("src_ip", "g.*", "r.*")


def read_snapshot(spark: SparkSession, path: str | None) -> DataFrame:
    """A stored snapshot (eager); a missing or unreadable one counts as empty."""
    try:
        if path is not None:
            return spark.read.schema(SNAPSHOT_DDL).parquet(path).checkpoint()
    except (AnalysisException, Py4JJavaError):
        pass
    return spark.createDataFrame([], SNAPSHOT_DDL)


def merge_snapshots(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Both snapshots' addresses; where both hold a provider's answer, the earlier one stays whole."""
    names = [c.split()[0] for c in SNAPSHOT_DDL.split(", ")]
    both = earlier.select("src_ip", F.struct(*names[1:]).alias("a")).join(later.select("src_ip", F.struct(*names[1:]).alias("b")), "src_ip", "full")

    def kept(key: str, columns: list[str]) -> list[Column]:
        return [F.when(F.col(f"a.{key}").isNotNull(), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in columns]

    return both.select("src_ip", *kept("geo_found", names[1:8]), *kept("score", names[8:]))


def write_lookup(lookup: DataFrame, path: str) -> None:
    """Save a lookup table as Parquet, failed lookups included, so that nobody asks for them again."""
    lookup.write.mode("errorifexists").parquet(path)
