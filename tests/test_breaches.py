"""Breach alerts: files in any order, late, replayed and after a restart give what one walk over all rows gives."""

import random

import pytest
from helpers import log_rows
from pyspark.sql import functions as F

from tarpit.plans import inputs
from tarpit.streaming import breaches as B
from tarpit.streaming import jobs

LOGIN, COMMAND = "cowrie.login.success", "cowrie.command.input"
# Made up for the test: one command with a critical indicator, one with a harmless text.
BAD, PLAIN = "echo ssh-rsa AAAA mdrfckr >> ~/.ssh/authorized_keys", "ls"


def made_up_rows(seed):
    """Events of a few sessions, many of which share an id with an event of another session."""
    draw, rows = random.Random(seed), []
    for n in range(160):
        kind = draw.choice([LOGIN, COMMAND, COMMAND])
        rows.append({
            "source_file": f"landing/f{n // 40}", "byte_offset": n % 40 * 10, "uuid": f"u{draw.randint(0, 2)}", "eventid": kind,
            "timestamp": f"2026-04-{draw.randint(20, 22)}T10:00:{draw.randint(0, 20):02}Z",
            "session": draw.choice(["s1", "s2", "s3", "s4", "s5", None]), "src_ip": f"203.{draw.randint(1, 3)}.0.9",
            "input": draw.choice([BAD, PLAIN, PLAIN]) if kind == COMMAND else None,
        })
    return rows


def walk(rows):
    """The expected alerts: first row per id in log order, then one pass per session."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["byte_offset"])):
        first.setdefault((r["uuid"], r["eventid"], r["timestamp"]), r)
    out = {}
    for session in {r["session"] for r in first.values()} - {None}:
        own = [r for r in first.values() if r["session"] == session]
        logins = [r["timestamp"] for r in own if r["eventid"] == LOGIN]
        bad = [r["timestamp"] for r in own if logins and r["input"] == BAD and r["timestamp"] >= min(logins)]
        if bad:
            out[session] = (max(r["src_ip"] for r in own).rsplit(".", 2)[0] + ".x.x", min(logins), min(bad))
    return out


def found(spark, out):
    text = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    rows = B.current_alerts(spark, out).select("session", "src_ip", F.date_format("login_at", text), F.date_format("alert_at", text), "labels").collect()
    assert all(r.labels for r in rows) and len({r.session for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:4] for r in rows}


@pytest.mark.parametrize("order", [[3, 1, 0, 2]])
def test_any_order_restart_and_replay(spark, tmp_path, order):
    rows = made_up_rows(sum(order[:2]))
    want = walk(rows)
    assert len(want) >= 2
    log = log_rows(spark, rows)
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for step, n in enumerate(order):
        log.filter(F.col("source_file") == f"landing/f{n}").coalesce(1).write.parquet(f"{landing}/{step}")
        jobs.run_breach_alerts(spark, f"{landing}/*/*.parquet", out)  # each time a restart from the checkpoint
        if step == 2:
            B.compact_alerts(spark, out)
    assert found(spark, out) == want
    # The last batch is tried again, as after a stop before its offset was stored, and an old file lands once more.
    last = log.filter(F.col("source_file") == f"landing/f{order[-1]}")
    B.BreachAlertsBatch(out)(last, 3)
    B.BreachAlertsBatch(out)(log.filter(F.col("source_file") == "landing/f0"), 4)
    assert found(spark, out) == want


def test_whole_log_equals_the_archive(spark, sf001):
    got = jobs.stream_breach_alerts(spark, sf001)
    archive = inputs.archive(spark, sf001).filter("session is not null")
    logins = archive.filter(F.col("eventid") == LOGIN).groupBy("session").agg(F.min("ts").alias("login_at"))
    deeds = archive.select("session", "ts", F.explode("iocs").alias("i")).filter("i.severity = 'critical' and i.type <> 'reputation'")
    alerts = deeds.join(logins, "session").filter("ts >= login_at").groupBy("session", "login_at").agg(
        F.min("ts").alias("alert_at"), F.array_sort(F.collect_set("i.label")).alias("labels"))
    want = alerts.join(archive.groupBy("session").agg(F.max("src_ip").alias("src_ip")), "session").select(*got.columns)
    assert want.count() > 0 and got.count() == want.count() and got.exceptAll(want).count() == 0
