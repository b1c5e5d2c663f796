"""New versions of the archive: rebuilt from every intake, or reclassified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarpit.functions.rules import IOC_ARRAY, append_ioc, null_if_empty
from tarpit.operators.archive import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA_DDL
from tarpit.operators.classify import PROFILES, classify_attack, match_iocs
from tarpit.session import path_exists
from tarpit.sources.compaction import read_live
from tarpit.sources.sinks import open_files

REBUILT_SCHEMA_DDL = f"{ARCHIVE_SCHEMA_DDL}, origin STRING"


def merge_intakes(intakes: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Store the intakes' rows in one archive at ``path``; returns how many rows each added.

    An id that several intakes hold comes whole from the first of them, and
    ``origin`` names it. Each intake holds an id at most once. Only ids of what
    is stored already are read, so the first and largest intake is written
    without being moved. A second run adds nothing.
    """
    added = {}
    for origin, rows in intakes.items():
        spark = rows.sparkSession
        fresh = rows.select(*ARCHIVE_COLUMNS)
        if path_exists(spark, path):
            # The plan reads the files present now, not those that it is about to write.
            fresh = fresh.join(read_live(spark, path, REBUILT_SCHEMA_DDL).select("id"), "id", "left_anti")
        seen = Observation(origin)
        counted = fresh.withColumn("origin", F.lit(origin)).observe(seen, F.count(F.lit(1)).alias("rows"))
        with open_files(spark):
            counted.write.mode("append").partitionBy("event_date").parquet(path)
        added[origin] = int(seen.get["rows"])
    return added


def _labels(iocs: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(F.coalesce(iocs, F.array().cast(IOC_ARRAY)), lambda i: i["label"])))


def reclassify(archive: DataFrame, profile: str = "live") -> DataFrame:
    """Archive rows with techniques and indicators of the given rule profile, and whether either changed.

    A stored reputation indicator stays, last in the list: it describes the
    source and cannot be derived from the row. The order of indicators is no change.
    """
    attack_rules, signatures = PROFILES[profile]
    kept = archive.select("*", F.col("iocs").alias("__stored_iocs"), F.col("attack_id").alias("__stored_attack")).drop(
        "iocs", "attack_id", "attack_name", "attack_tactic"
    )
    new = match_iocs(classify_attack(kept, attack_rules), signatures)
    reputation = F.get(F.filter("__stored_iocs", lambda i: i["type"] == "reputation"), F.lit(0))
    new = new.withColumn("iocs", append_ioc(F.col("iocs"), reputation)).withColumn("iocs", null_if_empty(F.col("iocs")))
    changed = ~F.col("attack_id").eqNullSafe(F.col("__stored_attack")) | (_labels(F.col("iocs")) != _labels(F.col("__stored_iocs")))
    return new.select(*ARCHIVE_COLUMNS, changed.alias("changed"))
