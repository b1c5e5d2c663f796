"""Lookup tables from provider responses, and the enrichment joins.

Provider responses arrive as tables (one row per lookup). The lookups in
force at a time ``as_of`` follow a cache rule: per address, a held entry is
replaced only once it is at least ``ttl`` old; failures are never held.
That walk is a fold over each address's responses in time order, written
with the built-in ``aggregate`` higher-order function so it stays in the
JVM. An address has one response per expiry period at most in practice, so
the per-address list stays small however large the event log grows.

Joins with the event log are left equi-joins on the raw address. Spark
plans them as sort-merge joins; adaptive execution turns them into
broadcast joins when the lookup side proves small at run time and splits
a skewed address (a scanner holding a large share of rows) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions.rules import cloud_case_sql, detect_cloud
from tarpit.functions.times import MICROS_PER_DAY, minus_days, ts_literal
from tarpit.operators.normalize import RAW_IP
from tarpit.operators.ordering import number_within_groups

GEO_TTL_DAYS = 30
REPUTATION_TTL_DAYS = 7
LOOKUP_BATCH = 100

GEO_FIELDS = ["country", "city", "asn", "isp", "rdns", "cloud"]


# ---------------------------------------------------------------------------
# Provider responses -> lookup records
# ---------------------------------------------------------------------------


def cloud_providers(geo_responses: DataFrame) -> DataFrame:
    """Distinct (as, isp) pairs of successful responses with their cloud label."""
    return (
        geo_responses.filter(F.col("status") == "success")
        .select("as", "isp")
        .distinct()
        .withColumn("cloud", detect_cloud(F.col("as"), F.col("isp")))
    )


def geo_from_primary(responses: DataFrame, keep_hosting: bool = False) -> DataFrame:
    """Successful primary responses as lookup records; empty reverse DNS -> NULL.

    ``keep_hosting`` adds the provider's flag for hosting networks.
    """
    return responses.filter(F.col("status") == "success").select(
        "src_ip",
        "fetched_at",
        "country",
        "city",
        F.col("as").alias("asn"),
        "isp",
        F.nullif(F.col("reverse"), F.lit("")).alias("rdns"),
        detect_cloud(F.col("as"), F.col("isp")).alias("cloud"),
        *(["hosting"] if keep_hosting else []),
    )


def geo_from_fallback(responses: DataFrame) -> DataFrame:
    """Fallback responses as lookup records; bogons and echo-less answers dropped."""
    ok = ~F.coalesce(F.col("bogon"), F.lit(False)) & F.col("ip").isNotNull() & (F.col("ip") != "")
    return responses.filter(ok).select(
        "src_ip",
        "fetched_at",
        "country",
        "city",
        F.col("org").alias("asn"),
        F.col("org").alias("isp"),
        F.nullif(F.col("hostname"), F.lit("")).alias("rdns"),
        detect_cloud(F.col("org"), F.col("org")).alias("cloud"),
    )


def geo_from_backfill(responses: DataFrame) -> DataFrame:
    """Primary responses the historical-backfill way: cloud is the hosting flag."""
    return responses.filter(F.col("status") == "success").select(
        "src_ip",
        "fetched_at",
        "country",
        "city",
        F.col("as").alias("asn"),
        "isp",
        F.col("reverse").alias("rdns"),
        F.when(F.col("hosting"), F.lit("hosting")).alias("cloud"),
    )


def reputation_from_responses(responses: DataFrame) -> DataFrame:
    """Score, report count and the first abuse categories per response.

    categories: the category lists of the first 3 reports, concatenated in
    order, first 5 values kept; [] without reports.
    """
    data = F.col("data")
    first_reports = F.slice(F.coalesce(data["reports"], F.array()), 1, 3)
    lists = F.transform(first_reports, lambda r: F.coalesce(r["categories"], F.array().cast("array<int>")))
    return responses.filter(data.isNotNull()).select(
        "src_ip",
        "fetched_at",
        F.coalesce(data["abuseConfidenceScore"], F.lit(0)).cast("int").alias("score"),
        F.coalesce(data["totalReports"], F.lit(0)).cast("int").alias("reports"),
        F.slice(F.flatten(lists), 1, 5).cast("array<int>").alias("categories"),
    )


# ---------------------------------------------------------------------------
# Lookups in force at a time
# ---------------------------------------------------------------------------


def held_entries(entries: DataFrame, as_of: Column, ttl_days: int, key: str = "src_ip") -> DataFrame:
    """The entry each key holds at ``as_of`` under the replace-when-expired rule.

    Entries fetched after ``as_of`` are ignored. Returns one row per key
    that has entries, with ``held_age_ok`` telling whether the held entry
    is younger than ``ttl_days`` at ``as_of``.
    """
    value_cols = [c for c in entries.columns if c not in (key, "fetched_at")]
    ttl = F.lit(int(ttl_days) * MICROS_PER_DAY)
    packed = F.struct(F.col("fetched_at"), *[F.col(c) for c in value_cols]).alias("e")
    lists = (
        entries.filter(F.col("fetched_at") <= as_of)
        .select(F.col(key), packed)
        .groupBy(key)
        .agg(F.array_sort(F.collect_list("e")).alias("es"))
    )
    held = F.aggregate(
        F.col("es"),
        F.element_at(F.col("es"), 1),
        lambda acc, x: F.when(
            F.unix_micros(x["fetched_at"]) - F.unix_micros(acc["fetched_at"]) >= ttl, x
        ).otherwise(acc),
    )
    out = lists.select(F.col(key), held.alias("h"))
    return out.select(
        F.col(key),
        *[F.col("h." + c).alias(c) for c in ["fetched_at", *value_cols]],
        ((F.unix_micros(as_of) - F.unix_micros(F.col("h.fetched_at"))) < ttl).alias("held_age_ok"),
    )


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def build_geo_lookup(
    primary: DataFrame, fallback: DataFrame, as_of: str, ttl_days: int = GEO_TTL_DAYS
) -> DataFrame:
    """Per-address geolocation in force at ``as_of``.

    ``primary`` and ``fallback`` are lookup records (geo_from_primary and
    geo_from_fallback rows). The held primary wins when it is unexpired and
    has a country, AS or ISP; otherwise the whole unexpired fallback record;
    otherwise the address has no row. The primary records' hosting flag is kept
    if they have one; fallback records have null there.
    """
    at = ts_literal(as_of)
    cols = ["src_ip", "fetched_at", *GEO_FIELDS]
    p = held_entries(primary.select(*cols, *[c for c in primary.columns if c == "hosting"]), at, ttl_days).filter("held_age_ok").drop("held_age_ok")
    f = held_entries(fallback.select(*cols), at, ttl_days).filter("held_age_ok").drop("held_age_ok")
    return resolve_geo(p, f)


def is_usable(record: Column) -> Column:
    """True for a primary location record with a country, AS or ISP; one with only a city is not used."""
    return _nonempty(record["country"]) | _nonempty(record["asn"]) | _nonempty(record["isp"])


def resolve_geo(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per address, the primary record when it has a country, AS or ISP, else the whole fallback record.

    A primary with only a city and no fallback gives no row.
    """
    p_ok = primary.filter(is_usable(F.struct("country", "asn", "isp"))).withColumn("source", F.lit("primary"))
    f_only = fallback.join(p_ok.select("src_ip"), "src_ip", "left_anti").withColumn("source", F.lit("fallback"))
    out = p_ok.unionByName(f_only, allowMissingColumns=True)
    return out.select("src_ip", *GEO_FIELDS, "fetched_at", "source", *[c for c in primary.columns if c == "hosting"])


def with_hosting_label(lookup: DataFrame) -> DataFrame:
    """The geolocation lookup as historical backfills use it: cloud is 'hosting' or null.

    Only a primary entry in force says so; every column of an address thus comes from one record.
    """
    flagged = (F.col("source") == "primary") & F.col("hosting")
    return lookup.withColumn("cloud", F.when(flagged, F.lit("hosting"))).drop("hosting")


def build_reputation_lookup(entries: DataFrame, as_of: str, ttl_days: int = REPUTATION_TTL_DAYS) -> DataFrame:
    """Per-address reputation in force at ``as_of`` from reputation_from_responses rows."""
    at = ts_literal(as_of)
    held = held_entries(entries.select("src_ip", "fetched_at", "score", "reports", "categories"), at, ttl_days)
    return held.filter("held_age_ok").select("src_ip", "score", "reports", "categories", "fetched_at")


def refresh_lookup(lookup: DataFrame, fetched: DataFrame, as_of: str, ttl_days: int) -> DataFrame:
    """Stored entries still younger than ``ttl_days`` win; other addresses take the fetched entry.

    Reads never extend an entry's life, and failed lookups (rows without
    fetched_at) are never stored.
    """
    cutoff = minus_days(ts_literal(as_of), ttl_days)
    live = lookup.filter(F.col("fetched_at") > cutoff)
    new = fetched.filter(F.col("fetched_at").isNotNull()).join(live.select("src_ip"), "src_ip", "left_anti")
    return live.unionByName(new.select(*live.columns))


# ---------------------------------------------------------------------------
# Enrichment joins
# ---------------------------------------------------------------------------


def address_entries(geo: DataFrame, reputation: DataFrame) -> DataFrame:
    """One row per address any lookup knows: geo_country .. geo_cloud, abuse_score and abuse_reports."""
    g = geo.select("src_ip", *[F.col(c).alias("geo_" + c) for c in GEO_FIELDS])
    r = reputation.select("src_ip", F.col("score").alias("abuse_score"), F.col("reports").alias("abuse_reports"))
    entries = g.join(r, "src_ip", "full")
    return entries.select("src_ip", *["geo_" + c for c in GEO_FIELDS], "abuse_score", "abuse_reports")


def enrich(events: DataFrame, geo: DataFrame, reputation: DataFrame, ip_col: str = RAW_IP) -> DataFrame:
    """Add the lookups' fields to each event by its raw address; a miss keeps the event.

    The lookups are merged first, so events move once. No later step needs
    them grouped by address, which lets adaptive execution split the
    partition of an address that holds a large share of all rows. Only the
    entries are held, one an address; events stream past them unsorted, so a
    busy address needs no more memory than others.
    """
    entries = address_entries(geo, reputation).withColumnRenamed("src_ip", "__ip").hint("shuffle_hash")
    return events.join(entries, events[ip_col] == entries["__ip"], "left").drop("__ip")


def known_ips(geo_responses: DataFrame, reputation_responses: DataFrame) -> DataFrame:
    """Every address either provider answered for, with which tables hold it."""
    g = geo_responses.select("src_ip").distinct().withColumn("in_geo", F.lit(True))
    r = reputation_responses.select("src_ip").distinct().withColumn("in_reputation", F.lit(True))
    return g.join(r, "src_ip", "full").select(
        "src_ip",
        F.coalesce(F.col("in_geo"), F.lit(False)).alias("in_geo"),
        F.coalesce(F.col("in_reputation"), F.lit(False)).alias("in_reputation"),
    )


def lookup_worklist(sources: DataFrame, geo_lookup: DataFrame, batch_size: int = LOOKUP_BATCH) -> DataFrame:
    """Addresses with no geo entry, split into request batches of at most batch_size."""
    missing = sources.select("src_ip").join(geo_lookup.select("src_ip"), "src_ip", "left_anti")
    numbered = number_within_groups(missing.withColumn("__all", F.lit(0)), "__all", ["src_ip"], "__n")
    return numbered.select("src_ip", F.floor((F.col("__n") - 1) / batch_size).cast("int").alias("batch"))


def repair_missing_geo(
    archive: DataFrame, representatives: DataFrame, geo_responses: DataFrame, as_of: str
) -> DataFrame:
    """Fill country and city of geo-less archive rows from their prefix's representative.

    Returns every archive column with geo_country and geo_city repaired
    where possible, plus ``repaired``. Other columns are unchanged.
    """
    at = ts_literal(as_of)
    latest = (
        geo_responses.filter((F.col("status") == "success") & (F.col("fetched_at") <= at))
        .groupBy("src_ip")
        .agg(F.max_by(F.struct("country", "city"), F.col("fetched_at")).alias("g"))
    )
    fix = representatives.join(latest, representatives["rep_ip"] == latest["src_ip"]).select(
        F.col("prefix").alias("__prefix"), F.col("g.country").alias("__country"), F.col("g.city").alias("__city")
    )
    no_geo = ~_nonempty(F.col("geo_country")) & ~_nonempty(F.col("geo_city"))
    joined = archive.join(fix, archive["src_ip"] == fix["__prefix"], "left")
    repaired = no_geo & F.col("__prefix").isNotNull()
    cols = []
    for c in archive.columns:
        if c == "geo_country":
            cols.append(F.when(repaired, F.col("__country")).otherwise(F.col(c)).alias(c))
        elif c == "geo_city":
            cols.append(F.when(repaired, F.col("__city")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, repaired.alias("repaired"))


# DuckDB statement of known_ips over the provider response tables, for tests.
KNOWN_IPS_SQL = """
WITH g AS (SELECT DISTINCT src_ip FROM geo_responses),
     r AS (SELECT DISTINCT src_ip FROM reputation_responses)
SELECT coalesce(g.src_ip, r.src_ip) AS src_ip,
       g.src_ip IS NOT NULL AS in_geo,
       r.src_ip IS NOT NULL AS in_reputation
FROM g FULL OUTER JOIN r ON g.src_ip = r.src_ip
"""

# DuckDB statement of reputation_from_responses, for tests.
REPUTATION_FROM_RESPONSES_SQL = """
SELECT src_ip, timezone('UTC', fetched_at) AS fetched_at,
       coalesce(data.abuseConfidenceScore, 0) AS score,
       coalesce(data.totalReports, 0) AS reports,
       coalesce(flatten(list_transform(coalesce(data.reports, [])[1:3],
                                       lambda r: coalesce(r.categories, []::INTEGER[])))[1:5], []::INTEGER[]) AS categories
FROM reputation_responses
WHERE data IS NOT NULL
"""

_CLOUD_PRIMARY = cloud_case_sql('"as"', "isp")
_CLOUD_FALLBACK = cloud_case_sql("org", "org")

# DuckDB statements of the provider-response mappings, for tests.
GEO_FROM_PRIMARY_SQL = f"""
SELECT src_ip, timezone('UTC', fetched_at) AS fetched_at, country, city, "as" AS asn, isp,
       nullif(reverse, '') AS rdns, {_CLOUD_PRIMARY} AS cloud
FROM geo_responses WHERE status = 'success'
"""

GEO_FROM_BACKFILL_SQL = """
SELECT src_ip, timezone('UTC', fetched_at) AS fetched_at, country, city, "as" AS asn, isp,
       reverse AS rdns, CASE WHEN hosting THEN 'hosting' END AS cloud
FROM geo_responses WHERE status = 'success'
"""

GEO_FROM_FALLBACK_SQL = f"""
SELECT src_ip, timezone('UTC', fetched_at) AS fetched_at, country, city, org AS asn, org AS isp,
       nullif(hostname, '') AS rdns, {_CLOUD_FALLBACK} AS cloud
FROM geo_fallback_responses
WHERE NOT coalesce(bogon, false) AND ip IS NOT NULL AND ip <> ''
"""

CLOUD_PROVIDERS_SQL = f"""
SELECT "as", isp, {_CLOUD_PRIMARY} AS cloud
FROM (SELECT DISTINCT "as", isp FROM geo_responses WHERE status = 'success')
"""
