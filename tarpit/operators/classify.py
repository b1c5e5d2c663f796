"""ATT&CK technique tagging, IoC matching and client classification.

All classifiers are single projections built from the rule catalogues in
:mod:`tarpit.functions.rules`: a CASE chain for the first-match technique
and an array of conditional structs for the all-match IoC list. They stay
in the JVM (no Python UDF) and run per row, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarpit.functions import rules as R
from tarpit.functions.rules import client_class_sql
from tarpit.operators.normalize import NORMALIZE_EVENTS_SQL

PROFILES = {
    "live": (R.LIVE_ATTACK_RULES, R.LIVE_SIGNATURES),
    "backfill": (R.BACKFILL_ATTACK_RULES, R.BACKFILL_SIGNATURES),
}


def classify_attack(events: DataFrame, rules=R.LIVE_ATTACK_RULES) -> DataFrame:
    """Add attack_id, attack_name, attack_tactic from the first matching rule."""
    tech = R.first_technique(rules)
    return (
        events.withColumn("__attack", tech)
        .withColumn("attack_id", F.col("__attack.id"))
        .withColumn("attack_name", F.col("__attack.name"))
        .withColumn("attack_tactic", F.col("__attack.tactic"))
        .drop("__attack")
    )


def match_iocs(events: DataFrame, signatures=R.LIVE_SIGNATURES) -> DataFrame:
    """Add iocs: every matching signature in list order, NULL when none."""
    listed = events.withColumn("__iocs", R.matching_iocs(signatures))
    return listed.withColumn("iocs", R.null_if_empty(F.col("__iocs"))).drop("__iocs")


def add_reputation_ioc(events: DataFrame, score: str = "abuse_score", reports: str = "abuse_reports") -> DataFrame:
    """Append the reputation indicator last when the score exceeds 25."""
    extra = R.reputation_ioc(F.col(score), F.col(reports))
    listed = events.withColumn("__iocs", R.append_ioc(F.col("iocs"), extra))
    return listed.withColumn("iocs", R.null_if_empty(F.col("__iocs"))).drop("__iocs")


def classify(events: DataFrame, profile: str = "live") -> DataFrame:
    """Technique, signature IoCs and reputation IoC under a named profile."""
    rules, signatures = PROFILES[profile]
    out = match_iocs(classify_attack(events, rules), signatures)
    if "abuse_score" in events.columns:
        out = add_reputation_ioc(out)
    return out


def reputation_iocs(events: DataFrame) -> DataFrame:
    """One row per event whose abuse score exceeds 25, with its reputation IoC."""
    ioc = R.reputation_ioc(F.col("abuse_score"), F.col("abuse_reports"))
    return events.select("id", ioc.alias("r")).filter(F.col("r").isNotNull()).select(
        "id", "r.type", "r.label", "r.severity", "r.reports"
    )


def client_classes(events: DataFrame) -> DataFrame:
    """Each distinct non-NULL banner with its client class."""
    return (
        events.filter(F.col("version").isNotNull())
        .select("version")
        .distinct()
        .withColumn("class", R.client_class(F.col("version")))
    )


# DuckDB statement of client_classes over the raw log table, for tests.
CLIENT_CLASSES_SQL = f"""
WITH n AS ({NORMALIZE_EVENTS_SQL})
SELECT version, {client_class_sql("version")} AS class
FROM (SELECT DISTINCT version FROM n WHERE version IS NOT NULL)
"""
