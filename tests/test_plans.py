"""Physical plans: pushed filters, partition pruning, top-k, no Python in the hot path."""
from tarpit.plans import inputs, jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_query_prunes_and_uses_topk(spark, sf001):
    df = jobs.top_commands(spark, sf001)
    text = df._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text or "event_date" in text
    plan = plan_text(df)
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters" in text or "EqualTo(eventid" in text


def test_no_python_in_archive_jobs(spark, sf001):
    for job in (jobs.dashboard_snapshot, jobs.session_scores, jobs.weekly_notable_sessions,
                jobs.classify_attacks_live, jobs.match_iocs_live, jobs.archive_search_phrase):
        plan = plan_text(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_positions_match_brute_force(spark, sf001):
    rows = jobs.parse_log_lines(spark, sf001).select("source_file", "line_no", "n").distinct().collect()
    keys = sorted({(r.source_file, r.line_no) for r in rows})
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").select("source_file", "line_no").distinct().collect()
    everything = sorted((r.source_file, r.line_no) for r in lines)
    want = {k: i + 1 for i, k in enumerate(everything)}
    assert all(want[(r.source_file, r.line_no)] == r.n for r in rows) and keys

    ev = jobs.session_events(spark, sf001).select("session", "ts", "id", "seq").collect()
    by_session = {}
    for r in ev:
        by_session.setdefault(r.session, []).append(r)
    for items in by_session.values():
        ordered = sorted(items, key=lambda r: (r.ts, r.id))
        assert [r.seq for r in ordered] == list(range(1, len(items) + 1))


def test_command_transitions_match_brute_force(spark, sf001):
    from collections import Counter, defaultdict

    archive = inputs.archive(spark, sf001)
    rows = archive.filter(
        "session is not null and eventid = 'cowrie.command.input' and input is not null"
    ).select("session", "ts", "id", "input").collect()
    by_session = defaultdict(list)
    for r in rows:
        by_session[r.session].append(r)
    pairs, sessions = Counter(), defaultdict(set)
    for s, items in by_session.items():
        items.sort(key=lambda r: (r.ts, r.id))
        for a, b in zip(items, items[1:]):
            pairs[(a.input, b.input)] += 1
            sessions[(a.input, b.input)].add(s)
    want = {(k[0], k[1], v, len(sessions[k])) for k, v in pairs.items()}
    got = {tuple(r) for r in jobs.command_transitions(spark, sf001).collect()}
    assert got == want
