"""Raw sensor rows -> masked, typed, per-type event rows.

Normalization drops internal and unmaskable sources, masks the address,
parses the ISO-8601 time, derives a stable id, masks passwords, and keeps
each per-type field only on the event types that own it. It is a few
projections and filters with no shuffle, so it runs inside whole-stage
code and streams without state. The address mask and the parsed time are
computed once in the first projection and reused by the filters and the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.functions.addresses import INTERNAL_PREFIXES, drop_reason, is_internal, mask_ip
from tarpit.functions.times import parse_iso, utc_date

# Columns of a normalized event, in output order.
EVENT_COLUMNS = [
    "id",
    "ts",
    "event_date",
    "eventid",
    "session",
    "src_ip",
    "protocol",
    "sensor",
    "dst_port",
    "duration",
    "version",
    "username",
    "password_hash",
    "password_len",
    "input",
    "filename",
    "shasum",
    "url",
]

# Column holding the unmasked address while enrichment still needs it.
RAW_IP = "raw_ip"

# A JavaScript-style leading float: sign, digits, fraction, exponent.
_LEADING_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def mask_password(password: Column) -> Column:
    """First 2 characters + '***' + last character; NULL for empty or NULL."""
    return F.when(
        password.isNotNull() & (password != ""),
        F.concat(F.substring(password, 1, 2), F.lit("***"), F.substring(password, -1, 1)),
    )


def password_length(password: Column) -> Column:
    """Length in code points; 0 for empty, NULL when absent."""
    return F.length(password)


def leading_number(text: Column) -> Column:
    """The leading decimal number of text as a double ('12s' -> 12.0), else NULL."""
    trimmed = F.ltrim(text.cast("string"))
    return F.nullif(F.regexp_extract(trimmed, _LEADING_NUMBER, 0), F.lit("")).try_cast("double")


def fallback_id(masked_fields: list[Column]) -> Column:
    """Deterministic id from masked fields, for events without a sensor uuid.

    Hashing masked values (never the raw password or address) keeps the id
    from revealing secrets; rows identical after masking share an id.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in masked_fields]
    return F.concat(F.lit("anon-"), F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 32))


def _only_on(types: tuple[str, ...], value: Column) -> Column:
    return F.when(F.col("eventid").isin(*types), value)


def normalize_events(
    raw: DataFrame,
    carry: list[str] | tuple[str, ...] = ("source_file", "byte_offset"),
    keep_raw_ip: bool = False,
    prefixes=INTERNAL_PREFIXES,
) -> DataFrame:
    """Normalize raw log rows; one output row per surviving input row.

    ``raw`` has the log fields (uuid, timestamp, eventid, session, src_ip,
    protocol, sensor, dst_port, duration, version, username, password,
    input, filename, shasum, url) as text. ``carry`` names arrival-order
    columns passed through unchanged. With ``keep_raw_ip`` the unmasked
    address is kept as ``raw_ip`` for the lookup joins; callers drop it
    before anything is stored.
    """
    ip = F.col("src_ip")
    # Stage 1: mask and parse once, then filter on the computed columns.
    staged = raw.select(
        "*", mask_ip(ip).alias("__mip"), parse_iso(F.col("timestamp")).alias("__ts")
    ).filter(
        ~F.coalesce(is_internal(ip, prefixes), F.lit(False))
        & F.col("__mip").isNotNull()
        & F.col("eventid").isNotNull()
        & (F.col("eventid") != "")
        & F.col("__ts").isNotNull()
    )
    # Stage 2: per-type projection.
    fields = {
        "dst_port": _only_on((ev.CONNECT,), F.col("dst_port").cast("string").try_cast("int")),
        "duration": _only_on((ev.CLOSED,), leading_number(F.col("duration"))),
        "version": _only_on((ev.VERSION,), F.col("version")),
        "username": _only_on(ev.LOGINS, F.col("username")),
        "password_hash": _only_on(ev.LOGINS, mask_password(F.col("password"))),
        "password_len": _only_on(ev.LOGINS, password_length(F.col("password"))),
        "input": _only_on(ev.COMMANDS, F.col("input")),
        "filename": _only_on((ev.UPLOAD,), F.col("filename")),
        "shasum": _only_on(ev.TRANSFERS, F.col("shasum")),
        "url": _only_on((ev.DOWNLOAD,), F.col("url")),
    }
    common = {
        "eventid": F.col("eventid"),
        "session": F.col("session"),
        "src_ip": F.col("__mip"),
        "protocol": F.coalesce(F.col("protocol"), F.lit(ev.DEFAULT_PROTOCOL)),
        "sensor": F.coalesce(F.col("sensor"), F.lit(ev.DEFAULT_SENSOR)),
    }
    extra = [F.col(c) for c in carry]
    if keep_raw_ip:
        extra.append(ip.alias(RAW_IP))
    typed = staged.select(
        F.col("uuid").alias("__uuid"),
        F.col("timestamp").alias("__text_ts"),
        F.col("__ts").alias("ts"),
        *[v.alias(k) for k, v in common.items()],
        *[v.alias(k) for k, v in fields.items()],
        *extra,
    )
    # Stage 3: the id, from the already-masked columns.
    uuid = F.col("__uuid")
    keyed = F.concat_ws("-", uuid, F.col("eventid"), F.col("__text_ts"))
    anon = fallback_id([F.col("eventid"), F.col("__text_ts"), *[F.col(k) for k in common], *[F.col(k) for k in fields]])
    ident = F.when(uuid.isNotNull() & (uuid != ""), keyed).otherwise(anon)
    out_cols = [ident.alias("id"), F.col("ts"), utc_date(F.col("ts")).alias("event_date")]
    out_cols += [F.col(k) for k in common] + [F.col(k) for k in fields]
    out_cols += [F.col(c) for c in carry]
    if keep_raw_ip:
        out_cols.append(F.col(RAW_IP))
    return typed.select(*out_cols)


def rejected_sources(raw: DataFrame, prefixes=INTERNAL_PREFIXES) -> DataFrame:
    """Rows dropped for their source address, counted per (sensor, reason).

    sample_ip is the smallest address text of the group, NULL first.
    """
    ip = F.col("src_ip")
    reasons = raw.select(F.col("sensor"), ip, drop_reason(ip, prefixes).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return reasons.groupBy("sensor", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count(F.lit(1)) > F.count(ip), F.lit(None).cast("string")).otherwise(F.min(ip)).alias("sample_ip"),
    )


def distinct_sources(raw: DataFrame, prefixes=INTERNAL_PREFIXES) -> DataFrame:
    """Distinct raw addresses ingest would look up, with their row counts.

    Addresses are exact text: non-NULL, non-empty, not on the block list.
    """
    ip = F.col("src_ip")
    return (
        raw.filter(ip.isNotNull() & (ip != "") & ~is_internal(ip, prefixes))
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def representative_ips(raw: DataFrame, order: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """First raw address, in arrival order, for each masked prefix.

    Only the 192.168/16 block is skipped here; other internal ranges count.
    Uses ``min_by`` so the aggregation combines map-side before the shuffle,
    which keeps a prefix holding a large share of rows cheap.
    """
    ip = F.col("src_ip")
    prefix = mask_ip(ip)
    rows = raw.filter(~F.coalesce(ip.startswith("192.168."), F.lit(False))).select(
        prefix.alias("prefix"), ip, F.struct(*[F.col(c) for c in order]).alias("__arrival")
    ).filter(F.col("prefix").isNotNull())
    return rows.groupBy("prefix").agg(
        F.min_by("src_ip", "__arrival").alias("rep_ip"), F.count(F.lit(1)).alias("rows")
    )


def first_arrival(
    events: DataFrame, order: list[str] | tuple[str, ...], key: str | list[str] | tuple[str, ...] = "id"
) -> DataFrame:
    """One row per key: the row with the smallest arrival-order tuple.

    Implemented as an aggregate of ``min(struct(order..., rest...))`` so that
    replays collapse map-side (partial aggregation) before the shuffle on the
    key, instead of sorting every row in a window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in events.columns if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = events.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return out.select(*[F.col(k) for k in keys], *[F.col("__first." + c).alias(c) for c in list(order) + rest]).select(
        *events.columns
    )


def first_arrival_by_day(events: DataFrame, order: list[str] | tuple[str, ...], partitions: int | None = None) -> DataFrame:
    """first_arrival for generated ids, clustered by (event_date, id).

    A generated id embeds the event's timestamp text, so equal ids always
    share ``event_date``. Range-partitioning on (event_date, id) satisfies
    the aggregate's clustering, splits a busy day across tasks, and leaves
    each task with a narrow run of days, so a date-partitioned write makes
    few files per task.
    """
    # Without an explicit count adaptive execution may merge small ranges.
    ranged = (
        events.repartitionByRange(partitions, "event_date", "id")
        if partitions
        else events.repartitionByRange("event_date", "id")
    )
    return first_arrival(ranged, order, key=["event_date", "id"])


def dedup_events(events: DataFrame, order: tuple[str, ...] = ("source_file", "byte_offset")) -> DataFrame:
    """First arrival per id with the number of later copies discarded."""
    keep = [*order, "ts", "eventid", "session"]
    out = events.groupBy("id").agg(
        F.min(F.struct(*[F.col(c) for c in keep])).alias("__first"),
        (F.count(F.lit(1)) - 1).alias("copies"),
    )
    return out.select("id", *[F.col("__first." + c).alias(c) for c in keep], "copies")


# DuckDB statement of distinct_sources over the raw log table, for tests.
DISTINCT_SOURCES_SQL = """
SELECT src_ip, count(*) AS rows
FROM honeypot_events
WHERE src_ip IS NOT NULL AND src_ip <> ''
  AND NOT (starts_with(src_ip, '192.168.') OR starts_with(src_ip, '127.') OR starts_with(src_ip, '10.')
           OR starts_with(src_ip, '172.16.') OR starts_with(src_ip, '::1'))
GROUP BY src_ip
"""

# DuckDB statement of rejected_sources over the raw log table, for tests.
REJECTED_SOURCES_SQL = """
WITH r AS (
  SELECT sensor, src_ip,
    CASE
      WHEN starts_with(src_ip, '192.168.') OR starts_with(src_ip, '127.') OR starts_with(src_ip, '10.')
           OR starts_with(src_ip, '172.16.') OR starts_with(src_ip, '::1') THEN 'internal'
      WHEN src_ip IS NULL OR src_ip = ''
           OR (NOT contains(src_ip, ':') AND len(string_split(src_ip, '.')) <> 4) THEN 'unmaskable'
    END AS reason
  FROM honeypot_events
)
SELECT sensor, reason, count(*) AS rows,
       CASE WHEN count(*) > count(src_ip) THEN NULL ELSE min(src_ip) END AS sample_ip
FROM r WHERE reason IS NOT NULL
GROUP BY sensor, reason
"""

# DuckDB statement of normalize_events over the raw log table, for tests.
# Rows without a sensor uuid get a NULL id here (their id is a hash).
NORMALIZE_EVENTS_SQL = r"""
WITH s AS (
  SELECT *,
    CASE WHEN src_ip IS NULL OR src_ip = '' THEN NULL
         WHEN contains(src_ip, ':') THEN split_part(src_ip, ':', 1) || ':x:x:x:x:x:x:x'
         WHEN len(string_split(src_ip, '.')) = 4
           THEN split_part(src_ip, '.', 1) || '.' || split_part(src_ip, '.', 2) || '.x.x'
    END AS mip,
    CASE WHEN regexp_full_match(timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                            ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS tsz
  FROM honeypot_events
)
SELECT
  CASE WHEN uuid IS NOT NULL AND uuid <> '' THEN uuid || '-' || eventid || '-' || timestamp END AS id,
  timezone('UTC', tsz) AS ts,
  CAST(timezone('UTC', tsz) AS DATE) AS event_date,
  eventid, session, mip AS src_ip,
  coalesce(protocol, 'ssh') AS protocol,
  coalesce(sensor, 'honeypot-pi') AS sensor,
  CASE WHEN eventid = 'cowrie.session.connect' THEN TRY_CAST(dst_port AS INTEGER) END AS dst_port,
  CASE WHEN eventid = 'cowrie.session.closed'
       THEN TRY_CAST(nullif(regexp_extract(ltrim(duration), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE)
  END AS duration,
  CASE WHEN eventid = 'cowrie.client.version' THEN version END AS version,
  CASE WHEN eventid IN ('cowrie.login.success', 'cowrie.login.failed') THEN username END AS username,
  CASE WHEN eventid IN ('cowrie.login.success', 'cowrie.login.failed') AND password IS NOT NULL AND password <> ''
       THEN substr(password, 1, 2) || '***' || right(password, 1) END AS password_hash,
  CASE WHEN eventid IN ('cowrie.login.success', 'cowrie.login.failed') THEN CAST(length(password) AS INTEGER) END AS password_len,
  CASE WHEN eventid IN ('cowrie.command.input', 'cowrie.command.failed') THEN input END AS input,
  CASE WHEN eventid = 'cowrie.session.file_upload' THEN filename END AS filename,
  CASE WHEN eventid IN ('cowrie.session.file_upload', 'cowrie.session.file_download') THEN shasum END AS shasum,
  CASE WHEN eventid = 'cowrie.session.file_download' THEN url END AS url,
  source_file, byte_offset
FROM s
WHERE NOT coalesce(starts_with(src_ip, '192.168.') OR starts_with(src_ip, '127.') OR starts_with(src_ip, '10.')
                   OR starts_with(src_ip, '172.16.') OR starts_with(src_ip, '::1'), false)
  AND mip IS NOT NULL AND eventid IS NOT NULL AND eventid <> '' AND tsz IS NOT NULL
"""

# DuckDB statement of representative_ips over the raw log table, for tests.
REPRESENTATIVE_IPS_SQL = """
WITH m AS (
  SELECT src_ip, source_file, byte_offset,
    CASE WHEN src_ip IS NULL OR src_ip = '' THEN NULL
         WHEN contains(src_ip, ':') THEN split_part(src_ip, ':', 1) || ':x:x:x:x:x:x:x'
         WHEN len(string_split(src_ip, '.')) = 4
           THEN split_part(src_ip, '.', 1) || '.' || split_part(src_ip, '.', 2) || '.x.x'
    END AS prefix
  FROM honeypot_events
  WHERE NOT coalesce(starts_with(src_ip, '192.168.'), false)
), r AS (
  SELECT prefix, src_ip, count(*) OVER (PARTITION BY prefix) AS rows,
         row_number() OVER (PARTITION BY prefix ORDER BY source_file, byte_offset) AS k
  FROM m WHERE prefix IS NOT NULL
)
SELECT prefix, src_ip AS rep_ip, rows FROM r WHERE k = 1
"""
