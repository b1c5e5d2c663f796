"""End-to-end jobs: each reads a folder of input tables and returns a DataFrame.

Every function takes ``(spark, folder)`` plus keyword parameters with the
defaults the service uses. Jobs over "the archive" derive it from the raw
log with :func:`tarpit.plans.inputs.archive`, which is the batch form of
what the streaming ingest stores; a deployment that keeps the stored
archive passes it to the operator functions directly instead.

Jobs that must write (stream sinks, table versions, exports, posts) write
under a fresh folder below ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit import DEFAULT_AS_OF
from tarpit.operators import archive as A
from tarpit.operators import asof
from tarpit.operators import campaigns as C
from tarpit.operators import classify as K
from tarpit.operators import enrich as E
from tarpit.operators import fact_check
from tarpit.operators import feed as FD
from tarpit.operators import normalize as N
from tarpit.operators import novelty, patterns, release
from tarpit.operators import posts as P
from tarpit.operators import search as S
from tarpit.operators import sessions as SS
from tarpit.operators import stats as ST
from tarpit.operators import trends as TR
from tarpit.operators import wordlists
from tarpit.plans import ingest as IG
from tarpit.plans import inputs as I
from tarpit.plans import rebuild
from tarpit.session import bounded_tasks, run_folder
from tarpit.sources import lookups, sinks
from tarpit.sources.parsers import Parsed
from tarpit.sources.parsers import parse_envelopes as _parse_envelopes
from tarpit.sources.parsers import parse_log_lines as _parse_log_lines
from tarpit.sources.tables import read_table

# Search texts the service uses as its example queries.
DEFAULT_PHRASE = "authorized keys"
DEFAULT_SUBSTRING = "unam"


def _lookups(spark: SparkSession, folder: str, as_of: str) -> IG.Lookups:
    return IG.Lookups(I.geo_lookup(spark, folder, as_of), I.reputation_lookup(spark, folder, as_of))


# ---------------------------------------------------------------------------
# Normalization and parsing
# ---------------------------------------------------------------------------


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    return I.normalized(spark, folder).select(*N.EVENT_COLUMNS, "source_file", "byte_offset")


def _with_side_tables(parsed: Parsed, out: str) -> DataFrame:
    parsed.rejects.write.parquet(f"{out}/rejects")
    parsed.counts.write.parquet(f"{out}/counts")
    return parsed.rows


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of all log lines; skipped lines and counts are written beside the job's other output."""
    return _with_side_tables(_parse_log_lines(read_table(spark, folder, "log_lines")), run_folder(spark, "log-lines"))


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per posted element; rejected bodies and counts are written beside the job's other output."""
    parsed = _parse_envelopes(read_table(spark, folder, "ingest_requests"))
    rows = _with_side_tables(parsed, run_folder(spark, "envelopes"))
    return rows.select(
        "request_id", "pos", "route", "received_at", "uuid", "timestamp", "eventid", "session", "src_ip",
        "sensor", "input", "username", "password",
    )


def rejected_sources(spark: SparkSession, folder: str) -> DataFrame:
    return N.rejected_sources(I.log(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    return N.dedup_events(I.normalized(spark, folder))


def distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    return N.distinct_sources(I.log(spark, folder))


def representative_ips(spark: SparkSession, folder: str) -> DataFrame:
    return N.representative_ips(I.log(spark, folder))


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------


def _first_events(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival per id of the normalized log: the archive's normalized columns."""
    return I.archive(spark, folder).select(*N.EVENT_COLUMNS)


def classify_attacks_live(spark: SparkSession, folder: str) -> DataFrame:
    ev = _first_events(spark, folder)
    return K.classify_attack(ev, K.PROFILES["live"][0]).select("id", "attack_id", "attack_name", "attack_tactic")


def classify_attacks_backfill(spark: SparkSession, folder: str) -> DataFrame:
    ev = _first_events(spark, folder)
    return K.classify_attack(ev, K.PROFILES["backfill"][0]).select("id", "attack_id", "attack_name", "attack_tactic")


def match_iocs_live(spark: SparkSession, folder: str) -> DataFrame:
    ev = _first_events(spark, folder)
    return K.match_iocs(ev, K.PROFILES["live"][1]).select("id", "iocs")


def match_iocs_backfill(spark: SparkSession, folder: str) -> DataFrame:
    ev = _first_events(spark, folder)
    return K.match_iocs(ev, K.PROFILES["backfill"][1]).select("id", "iocs")


def reputation_iocs(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rep = I.reputation_lookup(spark, folder, as_of)
    # The address is all that the indicator needs of an event, so little is moved.
    events = I.normalized(spark, folder, keep_raw_ip=True).select("id", N.RAW_IP, *A.ARRIVAL)
    ev = N.first_arrival(events, A.ARRIVAL)
    r = rep.select(F.col("src_ip").alias("raw_ip"), F.col("score").alias("abuse_score"), F.col("reports").alias("abuse_reports"))
    return K.reputation_iocs(ev.join(r, "raw_ip"))


def client_classes(spark: SparkSession, folder: str) -> DataFrame:
    return K.client_classes(I.normalized(spark, folder))


# ---------------------------------------------------------------------------
# Lookups and enrichment
# ---------------------------------------------------------------------------


def cloud_providers(spark: SparkSession, folder: str) -> DataFrame:
    return E.cloud_providers(read_table(spark, folder, "geo_responses"))


def geo_from_primary(spark: SparkSession, folder: str) -> DataFrame:
    return E.geo_from_primary(read_table(spark, folder, "geo_responses"))


def geo_from_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return E.geo_from_fallback(read_table(spark, folder, "geo_fallback_responses"))


def geo_from_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return E.geo_from_backfill(read_table(spark, folder, "geo_responses"))


def reputation_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    return E.reputation_from_responses(read_table(spark, folder, "reputation_responses"))


def build_geo_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return I.geo_lookup(spark, folder, as_of)


def build_reputation_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return I.reputation_lookup(spark, folder, as_of)


def enrich_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The archive's enrichment columns: one row per id, lookups joined on the raw address."""
    return I.archive(spark, folder, as_of).select("id", *["geo_" + g for g in E.GEO_FIELDS], "abuse_score")


def enrich_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with the location and reputation that its source had at the time, not those known today."""
    timeline = asof.address_timeline(
        E.geo_from_primary(read_table(spark, folder, "geo_responses")),
        E.geo_from_fallback(read_table(spark, folder, "geo_fallback_responses")),
        E.reputation_from_responses(read_table(spark, folder, "reputation_responses")),
    )
    # The join needs three columns only, so little is moved.
    events = I.normalized(spark, folder, keep_raw_ip=True).select("id", "ts", N.RAW_IP, *A.ARRIVAL)
    first = N.first_arrival(events, A.ARRIVAL).select("id", "ts", N.RAW_IP)
    return asof.join_as_of(first, timeline).select(
        "id", "ts", *["geo_" + g for g in E.GEO_FIELDS], "geo_fetched_at", "abuse_score", "rep_fetched_at"
    )


def known_ips(spark: SparkSession, folder: str) -> DataFrame:
    return E.known_ips(read_table(spark, folder, "geo_responses"), read_table(spark, folder, "reputation_responses"))


def lookup_snapshot(spark: SparkSession, folder: str, earlier: str | None = None) -> DataFrame:
    """Saves what the providers answered per address, on top of an ``earlier`` snapshot, and returns what was saved."""
    answers = lookups.first_answers(read_table(spark, folder, "geo_responses"), read_table(spark, folder, "reputation_responses"))
    path = run_folder(spark, "lookup-snapshot")
    lookups.write_lookup(lookups.merge_snapshots(lookups.read_snapshot(spark, earlier), answers), path)
    return spark.read.schema(lookups.SNAPSHOT_DDL).parquet(path)


def lookup_worklist(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.lookup_worklist(N.distinct_sources(I.log(spark, folder)), I.geo_lookup(spark, folder, as_of))


def repair_missing_geo(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Writes the repaired archive as a new version and returns its repair columns."""
    repaired = E.repair_missing_geo(
        I.archive(spark, folder, as_of),
        N.representative_ips(I.log(spark, folder)),
        read_table(spark, folder, "geo_responses"),
        as_of,
    )
    path = run_folder(spark, "archive-repaired")
    sinks.write_version(repaired, path, partition_by="event_date")
    return spark.read.parquet(path).select("id", "geo_country", "geo_city", "repaired")


# ---------------------------------------------------------------------------
# Archive reads
# ---------------------------------------------------------------------------


def nest_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.nest_events(I.archive(spark, folder))


def archive_page(spark: SparkSession, folder: str, limit: int = 100, **filters) -> DataFrame:
    return A.archive_page(I.archive(spark, folder), limit, **filters)


def archive_pages(spark: SparkSession, folder: str, limit: int = 100, **filters) -> DataFrame:
    return A.archive_pages(I.archive(spark, folder), limit, **filters)


def archive_meta(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return A.archive_meta(I.archive(spark, folder), **filters)


def archive_search_phrase(spark: SparkSession, folder: str, text: str = DEFAULT_PHRASE, limit: int = 100, **filters) -> DataFrame:
    return S.search_phrase(I.archive(spark, folder), text, limit=limit, **filters)


def archive_search_phrase_params(
    spark: SparkSession, folder: str, text: str = DEFAULT_PHRASE, date_from: str = "2026-02-01", date_to: str = "2026-03-31", has_ioc: bool = True
) -> DataFrame:
    """Every event with the phrase in a span of days that carries an indicator, with its relevance."""
    return S.search_every_hit(I.archive(spark, folder), text, date_from=date_from, date_to=date_to, has_ioc=has_ioc)


def archive_search_substring(spark: SparkSession, folder: str, text: str = DEFAULT_SUBSTRING, limit: int = 100, **filters) -> DataFrame:
    return S.search_substring(I.archive(spark, folder), text, limit=limit, **filters)


def latest_events_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_events(I.archive(spark, folder))


def export_filtered_csv(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Writes the filtered archive as CSV and returns the exported rows read back."""
    rows = A.to_export(A.filter_archive(I.archive(spark, folder), **filters))
    path = run_folder(spark, "export-csv")
    sinks.export_csv(rows, path)
    schema = A.ARCHIVE_SCHEMA_DDL.replace(
        "iocs ARRAY<STRUCT<type: STRING, label: STRING, severity: STRING, reports: INT>>", "iocs STRING"
    )
    return sinks.read_csv_export(spark, path, schema)


# ---------------------------------------------------------------------------
# Dashboard
# ---------------------------------------------------------------------------


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ST.overall_stats(I.archive(spark, folder))


def _window(spark, folder, as_of, days):
    return ST.trailing_window(I.archive(spark, folder, as_of), as_of, days)


def window_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return ST.window_summary(_window(spark, folder, as_of, days))


def daily_volume(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7, n: int = 90) -> DataFrame:
    return ST.daily_volume(_window(spark, folder, as_of, days), n)


def top_sources(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7, n: int = 10) -> DataFrame:
    return ST.top_sources(_window(spark, folder, as_of, days), n)


def top_talkers_by_asn(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return ST.top_talkers_by_asn(_window(spark, folder, as_of, days))


def login_release(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ST.login_release(I.archive(spark, folder, as_of))


def top_commands(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7, n: int = 10) -> DataFrame:
    return ST.top_commands(_window(spark, folder, as_of, days), n)


def top_credentials(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7, n: int = 12) -> DataFrame:
    return ST.top_credentials(_window(spark, folder, as_of, days), n)


def client_versions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7, n: int = 50) -> DataFrame:
    return ST.client_versions(_window(spark, folder, as_of, days), n)


def bot_vs_human(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return ST.bot_vs_human(ST.client_versions(_window(spark, folder, as_of, days)))


def dashboard_snapshot(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return ST.dashboard_snapshot(I.archive(spark, folder, as_of), as_of, days)


def stats_with_fallback(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ST.stats_with_fallback(I.archive(spark, folder, as_of), I.buffer(spark, folder, as_of))


# ---------------------------------------------------------------------------
# Buffer and feed
# ---------------------------------------------------------------------------


def rolling_buffer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return I.buffer(spark, folder, as_of).select(
        "pos", "id", "ts", "eventid", "session", "src_ip", "sensor", "attack_id", "iocs"
    )


def live_feed(spark: SparkSession, folder: str, since: str | None = None, limit: int = 100) -> DataFrame:
    return FD.live_feed(I.buffer(spark, folder), since, limit)


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_rows(I.buffer(spark, folder))


def feed_by_session(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_by_session(I.buffer(spark, folder))


# ---------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------


def session_rollup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return SS.session_rollup(I.archive(spark, folder, as_of), as_of, days)


def candidate_sessions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return SS.candidate_sessions(SS.session_rollup(I.archive(spark, folder, as_of), as_of))


def session_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    archive = I.archive(spark, folder, as_of)
    return SS.session_events(archive, SS.candidate_sessions(SS.session_rollup(archive, as_of)))


def session_scores(spark: SparkSession, folder: str) -> DataFrame:
    return SS.session_scores(I.archive(spark, folder))


def session_iocs(spark: SparkSession, folder: str) -> DataFrame:
    return SS.session_iocs(I.archive(spark, folder))


def drop_reported_sessions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cands = SS.candidate_sessions(SS.session_rollup(I.archive(spark, folder, as_of), as_of))
    return SS.drop_reported(cands, read_table(spark, folder, "posts")).select("session", "rank")


def weekly_notable_sessions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Digests of the week's most notable sessions, written for the drafting step and returned."""
    path = f"{run_folder(spark, 'weekly-digests')}/digests"
    SS.weekly_digest(I.archive(spark, folder, as_of), read_table(spark, folder, "posts"), as_of).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Posts
# ---------------------------------------------------------------------------


def list_posts(spark: SparkSession, folder: str) -> DataFrame:
    return P.list_posts(read_table(spark, folder, "posts")).drop("__order")


def post_index(spark: SparkSession, folder: str) -> DataFrame:
    """All published posts by id, date and title."""
    return P.post_index(read_table(spark, folder, "posts"))


def posts_by_tag(spark: SparkSession, folder: str, tag: str = "commands") -> DataFrame:
    return P.posts_by_tag(P.list_posts(read_table(spark, folder, "posts")), tag)


def post_cards(spark: SparkSession, folder: str) -> DataFrame:
    return P.post_cards(P.list_posts(read_table(spark, folder, "posts")))


def post_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return P.post_blocks(P.list_posts(read_table(spark, folder, "posts")))


def post_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the sessions that posts cite did what the posts say."""
    return fact_check.post_fact_check(read_table(spark, folder, "posts"), I.archive(spark, folder))


def post_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the activity that each post reports goes on."""
    return fact_check.post_followup(read_table(spark, folder, "posts"), I.archive(spark, folder))


def publish_drafts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Appends published drafts to the posts table at ``table`` and returns the published rows.

    Without a path the stored posts are first copied to a table of this run.
    """
    published, quarantine = P.publish_drafts(read_table(spark, folder, "post_drafts"))
    out = run_folder(spark, "publish-drafts")
    if table is None:
        table = f"{out}/posts"
        read_table(spark, folder, "posts").write.parquet(table)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    published.write.mode("errorifexists").parquet(f"{out}/published")
    back = spark.read.parquet(f"{out}/published")
    sinks.append_posts(back, table)
    return back.select("draft_id", "id", "created_at", "date", "tags", "title", "lede", "session_ids")


# ---------------------------------------------------------------------------
# Ingest jobs (batch)
# ---------------------------------------------------------------------------


def ingest_requests_batch(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    paths = IG.run_ingest_requests(read_table(spark, folder, "ingest_requests"), _lookups(spark, folder, as_of), run_folder(spark, "ingest-requests"))
    return sinks.read_archive(spark, paths["archive"])


def import_normalized_requests(spark: SparkSession, folder: str) -> DataFrame:
    paths = IG.run_import_normalized(read_table(spark, folder, "ingest_requests"), run_folder(spark, "import-normalized"))
    return sinks.read_archive(spark, paths["archive"])


def backfill_log_lines(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, offset: int = 0, max_lines: int = 0) -> DataFrame:
    lookups = IG.Lookups(I.geo_lookup(spark, folder, as_of, keep_hosting=True), I.reputation_lookup(spark, folder, as_of))
    lines = read_table(spark, folder, "log_lines")
    return sinks.read_archive(spark, IG.run_backfill(lines, lookups, run_folder(spark, "backfill"), offset, max_lines)["archive"])


def rebuild_archive(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One archive from all intakes; what they reject stays beside their own archives, with a reason."""
    path = f"{run_folder(spark, 'archive-rebuilt')}/archive"
    with bounded_tasks(spark):
        rebuild.merge_intakes({
            "log": I.archive(spark, folder, as_of),
            "request": ingest_requests_batch(spark, folder, as_of),
            "import": import_normalized_requests(spark, folder),
            "history": backfill_log_lines(spark, folder, as_of),
        }, path)
    return spark.read.schema(rebuild.REBUILT_SCHEMA_DDL).parquet(path).select(*A.ARCHIVE_COLUMNS, "origin")


def reclassify_history(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Backfilled events under the live rules, written as a new version of their archive."""
    path = run_folder(spark, "history-reclassified")
    sinks.write_version(rebuild.reclassify(backfill_log_lines(spark, folder, as_of)), path, partition_by="event_date")
    stored = spark.read.schema(f"{A.ARCHIVE_SCHEMA_DDL}, changed BOOLEAN").parquet(path)
    return stored.select("id", "attack_id", "attack_name", "attack_tactic", "iocs", "changed")


def ingest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    return IG.ingest_run_report(I.log(spark, folder))


# ---------------------------------------------------------------------------
# Campaigns and trends
# ---------------------------------------------------------------------------


def post_quantum_clients(spark: SparkSession, folder: str) -> DataFrame:
    return C.post_quantum_clients(C.kex_rows(I.log(spark, folder)))


def fingerprint_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return C.fingerprint_clusters(C.kex_rows(I.log(spark, folder)))


def campaign_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.campaign_profile(C.kex_rows(I.log(spark, folder)), I.archive(spark, folder))


def campaign_match(spark: SparkSession, folder: str, **params) -> DataFrame:
    return C.campaign_match(C.kex_rows(I.log(spark, folder)), I.archive(spark, folder), **params)


def campaign_components(spark: SparkSession, folder: str) -> DataFrame:
    return C.campaign_components(I.archive(spark, folder))


def credential_reuse(spark: SparkSession, folder: str, min_sources: int = 2) -> DataFrame:
    return C.credential_reuse(I.archive(spark, folder), min_sources)


def payload_spread(spark: SparkSession, folder: str) -> DataFrame:
    return C.payload_spread(I.archive(spark, folder))


def technique_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.technique_weekly_trend(I.archive(spark, folder))


def weekly_novelties(spark: SparkSession, folder: str) -> DataFrame:
    return novelty.weekly_novelties(I.archive(spark, folder))


def payload_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return novelty.payload_hosts(I.archive(spark, folder))


def credential_dictionary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return novelty.credential_overlap(I.archive(spark, folder))


def attack_playbooks(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.attack_playbooks(I.archive(spark, folder))


def attack_surges(spark: SparkSession, folder: str, min_sessions: int = 5) -> DataFrame:
    return patterns.attack_surges(I.archive(spark, folder), min_sessions)


def intrusion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.intrusion_funnel(I.archive(spark, folder))


def returning_sources(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.returning_sources(I.archive(spark, folder))


def shared_wordlists(spark: SparkSession, folder: str, min_credentials: int = 5, min_overlap: float = 0.3) -> DataFrame:
    """Pairs of sources that work from overlapping credential lists."""
    return wordlists.shared_wordlists(I.archive(spark, folder), min_credentials, min_overlap)


def indicator_feed(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return release.indicator_feed(I.archive(spark, folder), as_of)


def public_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the archive for the public as a table of its own and returns it."""
    path = run_folder(spark, "archive-public")
    rows = release.public_archive(I.archive(spark, folder))
    sinks.write_version(rows, path, partition_by="event_date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def command_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return TR.command_transitions(I.archive(spark, folder))


def sensor_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sensor_daily_coverage(I.archive(spark, folder))


def ioc_severity_daily(spark: SparkSession, folder: str) -> DataFrame:
    return TR.ioc_severity_daily(I.archive(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return TR.late_arrivals(I.log(spark, folder))


def country_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return TR.country_dwell_time(I.archive(spark, folder))


def approx_daily_sources(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_daily_sources(I.log(spark, folder))


def approx_top_commands(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_top_commands(I.archive(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_duration_quantiles(I.archive(spark, folder))


# ---------------------------------------------------------------------------
# Behavioural models
# ---------------------------------------------------------------------------


def session_behavior_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    from tarpit.operators import behaviour

    return behaviour.session_behavior_clusters(I.archive(spark, folder), k)


def bot_session_model(spark: SparkSession, folder: str) -> DataFrame:
    from tarpit.operators import behaviour

    return behaviour.bot_session_model(I.archive(spark, folder))
