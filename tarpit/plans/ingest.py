"""Batch ingest jobs: posted request batches, normalized imports, historical backfill.

Each job has a DataFrame form (what it would store) and a run form that
writes the archive, buffer and side tables under an output folder and
returns their paths. Writes are insert-if-absent on the event id, so a
rerun inserts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarpit.functions.addresses import keep_source
from tarpit.operators import archive as A
from tarpit.operators import enrich as E
from tarpit.operators.normalize import EVENT_COLUMNS, first_arrival, first_arrival_by_day, normalize_events
from tarpit.operators.ordering import running_total
from tarpit.sources import sinks
from tarpit.sources.parsers import parse_envelopes, parse_log_lines

REQUEST_ORDER = ("received_at", "request_id", "pos")
LIVE_ROUTE = "/ingest"
ARCHIVE_ONLY_ROUTE = "/ingest-d1"
BACKFILL_ROUTE = "/backfill"


@dataclass
class Lookups:
    geo: DataFrame
    reputation: DataFrame


# ---------------------------------------------------------------------------
# Posted raw batches
# ---------------------------------------------------------------------------


def request_events(requests: DataFrame, routes=(LIVE_ROUTE, ARCHIVE_ONLY_ROUTE)) -> DataFrame:
    """Normalized elements of the given routes, in request order, raw address kept."""
    parsed = parse_envelopes(requests).rows.filter(F.col("route").isin(*routes))
    return normalize_events(parsed, carry=("received_at", "request_id", "pos", "route"), keep_raw_ip=True)


def ingest_requests_archive(requests: DataFrame, lookups: Lookups) -> DataFrame:
    """The archive after ingesting the live and archive-only routes into an empty archive."""
    events = request_events(requests)
    return A.build_archive(events, lookups.geo, lookups.reputation, order=REQUEST_ORDER)


def ingest_requests_buffer(requests: DataFrame, lookups: Lookups, size: int = 10_000) -> DataFrame:
    """The rolling buffer fed by the live route only, repeats kept."""
    events = request_events(requests, routes=(LIVE_ROUTE,))
    return A.rolling_buffer(events, lookups.geo, lookups.reputation, order=REQUEST_ORDER, size=size)


def run_ingest_requests(requests: DataFrame, lookups: Lookups, out: str) -> dict[str, str]:
    """Ingest posted batches: rejects, archive, live buffer and a per-request report.

    Further batches go to the same archive, rejects and report. Each run writes
    a new version of the buffer, which starts from the latest one.
    """
    parsed = parse_envelopes(requests)
    paths = {k: f"{out}/{k}" for k in ("rejects", "archive", "report")}
    parsed.rejects.write.mode("append").parquet(paths["rejects"])
    # Parsed elements feed the archive, the buffer and the report; they are
    # kept for the duration of this run only.
    elements = parsed.rows.persist()
    events = normalize_events(
        elements.filter(F.col("route").isin(LIVE_ROUTE, ARCHIVE_ONLY_ROUTE)),
        carry=REQUEST_ORDER + ("route",),
        keep_raw_ip=True,
    )
    # First arrivals and the rows actually inserted are materialized once:
    # the archive write and the per-request report both read them.
    first = first_arrival_by_day(events, REQUEST_ORDER).checkpoint()
    archive = A.enrich_and_classify(first, lookups.geo, lookups.reputation)
    fresh = sinks.new_rows(archive, paths["archive"]).checkpoint()
    sinks.write_rows(fresh, paths["archive"])
    buffer = A.rolling_buffer(
        events.filter(F.col("route") == LIVE_ROUTE), lookups.geo, lookups.reputation, order=REQUEST_ORDER
    )
    paths["buffer"] = sinks.write_buffer(buffer.select("pos", *A.ARCHIVE_COLUMNS), f"{out}/buffer")
    read = elements.groupBy("request_id").agg(F.count(F.lit(1)).alias("events_read"))
    inserted = first.join(fresh.select("id"), "id", "left_semi").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows_inserted")
    )
    report = requests.select("request_id", "route").join(read, "request_id", "left").join(inserted, "request_id", "left")
    report.select(
        "request_id",
        "route",
        F.coalesce("events_read", F.lit(0)).alias("events_read"),
        F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
    ).write.mode("append").parquet(paths["report"])
    elements.unpersist()
    return paths


# ---------------------------------------------------------------------------
# Already-normalized imports
# ---------------------------------------------------------------------------

def import_normalized(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backfill-route elements as archive rows (first arrival per id) and rejected elements."""
    rows = parse_envelopes(requests).rows.filter(F.col("route") == BACKFILL_ROUTE)
    staged = A.flatten_events(rows, carry=REQUEST_ORDER)
    valid, invalid = A.require_keys(staged)
    kept = first_arrival(valid, REQUEST_ORDER)
    return kept.select(*A.ARCHIVE_COLUMNS), invalid.select("request_id", "pos", "reason")


def run_import_normalized(requests: DataFrame, out: str) -> dict[str, str]:
    rows, rejected = import_normalized(requests)
    paths = {"archive": f"{out}/archive", "rejects": f"{out}/rejects"}
    rejected.write.mode("append").parquet(paths["rejects"])
    sinks.append_archive(rows, paths["archive"], any_day=True)
    return paths


# ---------------------------------------------------------------------------
# Historical backfill
# ---------------------------------------------------------------------------

LINE_ORDER = ("n", "source_file", "line_no")


def run_backfill(
    lines: DataFrame, lookups: Lookups, out: str, offset: int | None = None, max_lines: int = 0
) -> dict[str, object]:
    """Resumable backfill into ``out/archive``; progress is kept in ``out/progress``.

    Lines ``offset < n <= max_lines`` (0 = no cap) are read, parsed once and
    classified with the backfill rule profile; ``lookups.geo`` needs the hosting
    flag. With ``offset=None`` the run resumes after the last saved offset.
    Lines whose addresses have no geo entry are recorded in a worklist
    before enrichment. A rerun over the same lines inserts nothing.
    """
    spark = lines.sparkSession
    progress = f"{out}/progress"
    if offset is None:
        offset = 0
        if sinks._exists(spark, progress):
            last = spark.read.parquet(progress).agg(F.max("offset")).first()[0]
            offset = int(last or 0)
    parsed = parse_log_lines(lines, offset, max_lines)
    # A line listed twice is skipped once, and a resumed run starts after the lines it has seen.
    skipped = parsed.rejects.dropDuplicates(["source_file", "line_no"])
    skipped.write.mode("append").parquet(f"{out}/skipped")
    once = parsed.rows.dropDuplicates(["source_file", "line_no"])
    events = normalize_events(once, carry=LINE_ORDER, keep_raw_ip=True)
    sources = events.groupBy(F.col("raw_ip").alias("src_ip")).agg(F.count(F.lit(1)).alias("rows"))
    E.lookup_worklist(sources, lookups.geo).write.mode("append").parquet(f"{out}/worklist")
    first = first_arrival_by_day(events, LINE_ORDER)
    rows = A.enrich_and_classify(first, E.with_hosting_label(lookups.geo), lookups.reputation, "backfill")
    inserted = sinks.append_archive(rows, f"{out}/archive")
    bad = skipped.agg(F.count(F.lit(1)), F.max("n")).first()
    reached = parsed.rows.agg(F.max("n")).first()[0]
    new_offset = max(offset, int(reached or 0), int(bad[1] or 0))
    spark.createDataFrame([(new_offset, inserted, bad[0])], "offset long, inserted long, skipped long").write.mode("append").parquet(progress)
    return {"archive": f"{out}/archive", "offset": new_offset, "inserted": inserted, "skipped": bad[0]}


# ---------------------------------------------------------------------------
# Per-file run report
# ---------------------------------------------------------------------------


def ingest_run_report(raw: DataFrame, buffer_size: int = 10_000) -> DataFrame:
    """Per landed file, processed in file-name order over an empty archive.

    Rows are kept if their source address may be stored, and submitted if they
    also have an event type and a readable time.
    """
    lines = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(keep_source(F.col("src_ip"))).alias("kept")
    )
    events = normalize_events(raw)
    submitted = events.groupBy("source_file").agg(F.count(F.lit(1)).alias("submitted"))
    firsts = events.groupBy("id").agg(F.min(F.struct("source_file", "byte_offset")).alias("f"))
    inserted = firsts.groupBy(F.col("f.source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("inserted"))
    per_file = lines.join(submitted, "source_file", "left").join(inserted, "source_file", "left").select(
        "source_file",
        "lines",
        "kept",
        F.coalesce("submitted", F.lit(0)).alias("submitted"),
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
    )
    with_total = running_total(per_file, "source_file", "submitted", "__running")
    return with_total.select(
        "source_file",
        "lines",
        "kept",
        "submitted",
        "inserted",
        (F.col("submitted") - F.col("inserted")).alias("skipped"),
        F.least(F.lit(buffer_size).cast("long"), F.col("__running")).alias("buffer_size"),
    )


__all__ = [
    "EVENT_COLUMNS",
    "Lookups",
    "import_normalized",
    "ingest_requests_archive",
    "ingest_requests_buffer",
    "ingest_run_report",
    "run_backfill",
    "run_import_normalized",
    "run_ingest_requests",
]
