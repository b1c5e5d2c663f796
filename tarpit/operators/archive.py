"""The event archive: building it, filtering it, paging it and reshaping it.

The archive holds one row per event id (the first arrival wins) with the
normalized fields, the geolocation and reputation found for the raw
address, the ATT&CK technique and the IoC list. It is stored as Parquet
partitioned by ``event_date``; every read filter on time also constrains
``event_date`` so Spark prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarpit.functions.rules import ATTACK_TYPE, IOC_ARRAY
from tarpit.functions.times import parse_iso, utc_date
from tarpit.operators.classify import classify
from tarpit.operators.enrich import GEO_FIELDS, enrich
from tarpit.operators.normalize import EVENT_COLUMNS, first_arrival_by_day
from tarpit.operators.ordering import number_within_groups

ARCHIVE_COLUMNS = EVENT_COLUMNS + [
    "geo_country",
    "geo_city",
    "geo_asn",
    "geo_isp",
    "geo_rdns",
    "geo_cloud",
    "attack_id",
    "attack_name",
    "attack_tactic",
    "iocs",
    "abuse_score",
]

ARCHIVE_SCHEMA_DDL = (
    "id STRING, ts TIMESTAMP, event_date DATE, eventid STRING, session STRING, src_ip STRING, "
    "protocol STRING, sensor STRING, dst_port INT, duration DOUBLE, version STRING, username STRING, "
    "password_hash STRING, password_len INT, input STRING, filename STRING, shasum STRING, url STRING, "
    "geo_country STRING, geo_city STRING, geo_asn STRING, geo_isp STRING, geo_rdns STRING, "
    "geo_cloud STRING, attack_id STRING, attack_name STRING, attack_tactic STRING, "
    "iocs ARRAY<STRUCT<type: STRING, label: STRING, severity: STRING, reports: INT>>, abuse_score INT"
)

ARRIVAL = ("source_file", "byte_offset")
PAGE_DEFAULT = 100
PAGE_MAX = 1000


def enrich_and_classify(
    events: DataFrame,
    geo: DataFrame,
    reputation: DataFrame,
    profile: str = "live",
) -> DataFrame:
    """Normalized events (with raw_ip) -> archive-shaped rows plus their carry columns."""
    return classify(enrich(events, geo, reputation), profile)


def build_archive(
    normalized: DataFrame,
    geo: DataFrame,
    reputation: DataFrame,
    order: tuple[str, ...] = ARRIVAL,
    profile: str = "live",
) -> DataFrame:
    """Batch archive: first arrival per id, enriched on the raw address, classified.

    ``normalized`` comes from normalize_events(..., keep_raw_ip=True) and
    carries the ``order`` columns. The lookup join runs first (shuffling on
    the raw address when the lookups are too large to broadcast), then the
    first-arrival aggregate range-partitions on (event_date, id), so the
    result leaves each task with a narrow run of days for the
    date-partitioned write. Equal to what the streaming ingest stores after
    consuming the same rows.
    """
    enriched = enrich(normalized, geo, reputation)
    first = first_arrival_by_day(enriched, order)
    return classify(first, profile).select(*ARCHIVE_COLUMNS)


def merge_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Ordered union of two event frames, duplicates kept; missing columns become NULL."""
    return existing.unionByName(incoming, allowMissingColumns=True)


def last_arrivals(events: DataFrame, order: tuple[str, ...], size: int) -> DataFrame:
    """The last ``size`` events by ``order``, found without every task handing on ``size`` rows.

    Events are first counted by all of ``order`` but its last column, such as
    the file they came in. Only the groups that the last ``size`` events come
    from are then sorted, so what one task receives does not grow with the log.
    """
    groups = list(order[:-1])
    if not groups:
        return events.orderBy(F.col(order[0]).desc()).limit(size)
    newest = [F.col(c).desc() for c in groups]
    # Each group holds an event at least, so ``size`` groups are enough; one window numbers them.
    later = Window.orderBy(*newest).rowsBetween(Window.unboundedPreceding, -1)
    last = (
        events.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n")).orderBy(*newest).limit(size)
        .withColumn("__later", F.coalesce(F.sum("__n").over(later), F.lit(0))).filter(F.col("__later") < size)
        .select(*[F.col(c).alias(f"__{c}") for c in groups])
    )
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in groups]
    return events.join(F.broadcast(last), same, "left_semi").orderBy(*[F.col(c).desc() for c in order]).limit(size)


def rolling_buffer(
    normalized: DataFrame,
    geo: DataFrame,
    reputation: DataFrame,
    order: tuple[str, ...] = ARRIVAL,
    size: int = 10_000,
) -> DataFrame:
    """The last ``size`` normalized events by arrival, repeats kept, enriched and classified.

    The cut happens first (a top-k, no global sort), so the lookup joins
    only see ``size`` rows. pos is 1-based in arrival order.
    """
    tail = last_arrivals(normalized, order, size)
    out = enrich_and_classify(tail, geo, reputation)
    w = Window.orderBy(*[F.col(c) for c in order])
    return out.withColumn("pos", F.row_number().over(w).cast("long"))


# ---------------------------------------------------------------------------
# Filters and pages
# ---------------------------------------------------------------------------


def _given(v) -> bool:
    return v is not None and v != ""


def filter_archive(
    events: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    before: str | None = None,
    since: str | None = None,
    eventid: str | None = None,
    sensor: str | None = None,
    src_ip: str | None = None,
    has_ioc: bool = False,
    has_attack: bool = False,
) -> DataFrame:
    """AND of the optional archive filters; empty arguments are absent.

    Dates are inclusive UTC days. The strict cursors ``before`` and
    ``since`` apply only when neither date is given.
    """
    out = events
    if _given(date_from):
        d = F.to_date(F.lit(date_from))
        out = out.filter((F.col("event_date") >= d) & (utc_date(F.col("ts")) >= d))
    if _given(date_to):
        d = F.to_date(F.lit(date_to))
        out = out.filter((F.col("event_date") <= d) & (utc_date(F.col("ts")) <= d))
    if not (_given(date_from) or _given(date_to)):
        if _given(before):
            b = parse_iso(F.lit(before))
            out = out.filter((F.col("ts") < b) & (F.col("event_date") <= utc_date(b)))
        if _given(since):
            s = parse_iso(F.lit(since))
            out = out.filter((F.col("ts") > s) & (F.col("event_date") >= utc_date(s)))
    if _given(eventid):
        out = out.filter(F.col("eventid") == eventid)
    if _given(sensor):
        out = out.filter(F.col("sensor") == sensor)
    if _given(src_ip):
        out = out.filter(F.col("src_ip") == src_ip)
    if has_ioc:
        out = out.filter(F.col("iocs").isNotNull())
    if has_attack:
        out = out.filter(F.col("attack_id").isNotNull())
    return out


def page_size(limit: int | None) -> int:
    if limit is None:
        return PAGE_DEFAULT
    limit = int(limit)
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return min(limit, PAGE_MAX)


def archive_page(events: DataFrame, limit: int | None = PAGE_DEFAULT, **filters) -> DataFrame:
    """Newest-first page of filtered events, with the next-page cursor on each row."""
    n = page_size(limit)
    page = filter_archive(events, **filters).orderBy(F.col("ts").desc(), F.col("id").desc()).limit(n)
    whole = Window.partitionBy()
    full = F.count(F.lit(1)).over(whole) == n
    out = page.withColumn("next_before", F.when(full, F.min("ts").over(whole)))
    return out.orderBy(F.col("ts").desc(), F.col("id").desc())


def archive_pages(events: DataFrame, limit: int | None = PAGE_DEFAULT, **filters) -> DataFrame:
    """All matching rows, newest first, cut into pages: id, ts, page, pos and the cursor (next_ts, next_id).

    The next page starts after that cursor by (ts, id), both descending, so
    events of the same time are neither skipped nor repeated. The last page has
    no cursor if it is short. Rows are numbered in range slices, not in one task.
    """
    n = page_size(limit)
    rows = filter_archive(events, **filters).select("id", "ts", F.lit(0).alias("__all"))
    numbered = number_within_groups(rows, "__all", [F.col("ts").desc(), F.col("id").desc()], "__n").select(
        "id", "ts", (F.floor((F.col("__n") - 1) / n) + 1).alias("page"), ((F.col("__n") - 1) % n + 1).cast("int").alias("pos")
    )
    cursors = numbered.filter(F.col("pos") == n).select("page", F.col("ts").alias("next_ts"), F.col("id").alias("next_id"))
    return numbered.join(cursors, "page", "left").select("id", "ts", "page", "pos", "next_ts", "next_id")


def archive_meta(events: DataFrame, **filters) -> DataFrame:
    """Filtered row count with the time bounds of the whole archive, in one pass."""
    cond = _filter_condition(events, **filters)
    return events.agg(
        F.count_if(cond).alias("total"), F.min("ts").alias("oldest"), F.max("ts").alias("newest")
    )


def _filter_condition(events: DataFrame, **filters) -> Column:
    """filter_archive's predicate as one boolean column (for conditional counts)."""
    cond = F.lit(True)
    f = filters
    if _given(f.get("date_from")):
        cond = cond & (utc_date(F.col("ts")) >= F.to_date(F.lit(f["date_from"])))
    if _given(f.get("date_to")):
        cond = cond & (utc_date(F.col("ts")) <= F.to_date(F.lit(f["date_to"])))
    if not (_given(f.get("date_from")) or _given(f.get("date_to"))):
        if _given(f.get("before")):
            cond = cond & (F.col("ts") < parse_iso(F.lit(f["before"])))
        if _given(f.get("since")):
            cond = cond & (F.col("ts") > parse_iso(F.lit(f["since"])))
    for name in ("eventid", "sensor", "src_ip"):
        if _given(f.get(name)):
            cond = cond & (F.col(name) == f[name])
    if f.get("has_ioc"):
        cond = cond & F.col("iocs").isNotNull()
    if f.get("has_attack"):
        cond = cond & F.col("attack_id").isNotNull()
    return F.coalesce(cond, F.lit(False))


def latest_events(events: DataFrame, n: int = 5) -> DataFrame:
    """Health check: the n newest events and the archive's total row count."""
    total = events.agg(F.count(F.lit(1)).alias("archive_rows"))
    newest = events.select("id", "ts", "eventid", "src_ip").orderBy(F.col("ts").desc(), F.col("id").desc()).limit(n)
    return newest.crossJoin(total).orderBy(F.col("ts").desc(), F.col("id").desc())


# ---------------------------------------------------------------------------
# Shapes
# ---------------------------------------------------------------------------


def nest_events(events: DataFrame) -> DataFrame:
    """Flat archive rows -> nested client form (geo and attack structs)."""

    def blank_to_null(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(""))

    def zero_to_null(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(0))

    geo_any = None
    for g in GEO_FIELDS:
        c = F.col("geo_" + g)
        t = c.isNotNull() & (c != "")
        geo_any = t if geo_any is None else (geo_any | t)
    geo = F.when(geo_any, F.struct(*[F.col("geo_" + g).alias(g) for g in GEO_FIELDS]))
    attack = F.when(
        F.col("attack_id").isNotNull(),
        F.struct(F.col("attack_id").alias("id"), F.col("attack_name").alias("name"), F.col("attack_tactic").alias("tactic")),
    ).otherwise(F.lit(None).cast(ATTACK_TYPE))
    return events.select(
        "id",
        "ts",
        "eventid",
        "session",
        "src_ip",
        "sensor",
        geo.alias("geo"),
        attack.alias("attack"),
        zero_to_null("dst_port").alias("dst_port"),
        F.nullif(F.col("duration"), F.lit(0.0)).alias("duration"),
        blank_to_null("username").alias("username"),
        blank_to_null("password_hash").alias("password_hash"),
        zero_to_null("password_len").alias("password_len"),
        blank_to_null("input").alias("input"),
        F.col("iocs").cast(IOC_ARRAY).alias("iocs"),
    )


_GEO_STRUCT = "struct<country:string,city:string,asn:string,isp:string,rdns:string,cloud:string>"
_ATTACK_STRUCT = "struct<id:string,name:string,tactic:string>"


def flatten_events(elements: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Already-normalized events (all members as text) -> archive columns.

    Elements are flat (geo_country, attack_id, ...) or nested (geo{...},
    attack{...} as JSON text); a non-NULL flat field wins over its nested
    twin. iocs given as an array or as JSON text are parsed; an empty or
    unparseable list becomes NULL. ts is parsed as ISO-8601; values are
    otherwise stored as given.
    """
    geo = F.from_json(F.col("geo"), _GEO_STRUCT)
    attack = F.from_json(F.col("attack"), _ATTACK_STRUCT)
    iocs = F.from_json(F.col("iocs"), IOC_ARRAY)
    ts = parse_iso(F.col("ts"))

    def flat_or_nested(flat: str, nested: Column) -> Column:
        return F.coalesce(F.col(flat), nested)

    return elements.select(
        *carry,
        F.col("id"),
        ts.alias("ts"),
        utc_date(ts).alias("event_date"),
        "eventid",
        "session",
        "src_ip",
        "protocol",
        "sensor",
        F.col("dst_port").try_cast("int").alias("dst_port"),
        F.col("duration").try_cast("double").alias("duration"),
        "version",
        "username",
        "password_hash",
        F.col("password_len").try_cast("int").alias("password_len"),
        "input",
        "filename",
        "shasum",
        "url",
        *[flat_or_nested("geo_" + g, geo[g]).alias("geo_" + g) for g in GEO_FIELDS],
        flat_or_nested("attack_id", attack["id"]).alias("attack_id"),
        flat_or_nested("attack_name", attack["name"]).alias("attack_name"),
        flat_or_nested("attack_tactic", attack["tactic"]).alias("attack_tactic"),
        F.when(F.size(iocs) > 0, iocs).otherwise(F.lit(None).cast(IOC_ARRAY)).alias("iocs"),
        F.col("abuse_score").try_cast("int").alias("abuse_score"),
    )


def require_keys(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a non-empty id and eventid and a parsed ts, and the rest."""
    valid = (
        F.col("id").isNotNull() & (F.col("id") != "") & F.col("eventid").isNotNull() & (F.col("eventid") != "")
        & F.col("ts").isNotNull()
    )
    reason = (
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("missing id"))
        .when(F.col("eventid").isNull() | (F.col("eventid") == ""), F.lit("missing eventid"))
        .otherwise(F.lit("missing or invalid ts"))
    )
    return events.filter(valid), events.filter(~valid).withColumn("reason", reason)


def to_export(events: DataFrame) -> DataFrame:
    """Archive rows with iocs serialized as JSON text, for CSV export."""
    return events.select(*[F.to_json("iocs").alias("iocs") if c == "iocs" else F.col(c) for c in ARCHIVE_COLUMNS])
