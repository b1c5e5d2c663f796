"""Checking published posts against the archive, and following up what they report.

A post cites sessions by the beginning of their id. The first eight characters
serve as join key and the whole citation is compared afterwards, so no post is
compared with every session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.operators.posts import decode_body, decode_findings
from tarpit.operators.search import ascii_lower
from tarpit.session import bounded_tasks

CITED_CHARS = 8
# Commands at least this long are particular enough to recognise an attacker by.
LONG_COMMAND_CHARS = 40
# Tasks that share the sessions or sources which posts are followed up in.
SHARES = 200


def post_claims(posts: DataFrame) -> DataFrame:
    """id, kind ('command' or 'technique'), claim and cited (lower-case session id or its beginning), each claim once."""
    body = decode_body(F.col("body").cast("string"))

    def listed(block: str, members: str, field: str) -> Column:
        blocks = F.filter("__body", lambda b: b["type"] == block)
        return F.flatten(F.transform(blocks, lambda b: F.coalesce(F.transform(b[members], lambda m: m[field]), F.array().cast("array<string>"))))

    def claims(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("claim")))

    every = F.concat(claims("command", listed("commands", "lines", "cmd")), claims("technique", listed("attacks", "attacks", "id")))
    cited = ascii_lower(decode_findings(F.col("findings").cast("string"))["session_id"])
    return (
        posts.select("id", cited.alias("cited"), body.alias("__body")).select("id", "cited", F.explode(every).alias("c"))
        .select("id", "c.kind", "c.claim", "cited").filter("claim <> ''").distinct()
    )


def post_fact_check(posts: DataFrame, archive: DataFrame) -> DataFrame:
    """Per distinct claim of a post: whether a cited session is archived, and whether one of them supports the claim.

    A command is supported by a command-input event with exactly that text, a
    technique by any event tagged with it. Citations of fewer than eight
    characters cite nothing.
    """
    claims = post_claims(posts)
    start = F.substring("cited", 1, CITED_CHARS)
    cited = claims.filter(F.length("cited") >= CITED_CHARS).select("cited", start.alias("__start")).distinct()

    def seen(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("claim"))

    shown = F.array(seen("session", F.lit("")), seen("command", F.when(F.col("eventid") == ev.COMMAND, F.col("input"))), seen("technique", F.col("attack_id")))
    sessions = archive.select(ascii_lower(F.col("session")).alias("__session"), "eventid", "input", "attack_id")
    # Only events of cited sessions go on, each distinct deed once.
    deeds = (
        sessions.join(cited, (F.substring("__session", 1, CITED_CHARS) == F.col("__start")) & F.col("__session").startswith(F.col("cited")))
        .select("cited", F.explode(shown).alias("s")).select("cited", "s.*").filter("claim is not null").distinct()
    )
    found = deeds.filter("kind = 'session'").select("cited", F.lit(True).alias("found"))
    supported = deeds.filter("kind <> 'session'").withColumn("supported", F.lit(True))
    out = claims.join(found, "cited", "left").join(supported, ["cited", "kind", "claim"], "left")
    return out.select(
        "id", "kind", "claim", F.coalesce("found", F.lit(False)).alias("session_found"), F.coalesce("supported", F.lit(False)).alias("supported")
    )


def _traits() -> Column:
    """What an archive row can be recognised by: its payload and its long command."""
    long = (F.col("eventid") == ev.COMMAND) & (F.length("input") >= LONG_COMMAND_CHARS)
    both = F.array(
        F.struct(F.lit("payload").alias("kind"), F.col("shasum").alias("value")),
        F.struct(F.lit("command").alias("kind"), F.when(long, F.col("input")).alias("value")),
    )
    return F.filter(both, lambda t: t["value"].isNotNull())


def post_followup(posts: DataFrame, archive: DataFrame) -> DataFrame:
    """Per post with an archived session: sessions, sources and latest time of later activity with the same traits.

    Events are summed up by trait, session and source before they meet the
    posts, so a payload that half the archive carries stays cheap. The posts'
    traits are few beside the archive and go to every task, and sessions are
    dealt to many tasks, so the sessions of a common payload never meet in one.
    """
    cited = ascii_lower(decode_findings(F.col("findings").cast("string"))["session_id"])
    cites = posts.select("id", "created_at", cited.alias("cited")).filter(F.length("cited") >= CITED_CHARS).withColumn(
        "__start", F.substring("cited", 1, CITED_CHARS)
    )
    named = archive.filter("session is not null").withColumn("__session", ascii_lower(F.col("session")))
    match = (F.substring("__session", 1, CITED_CHARS) == F.col("__start")) & F.col("__session").startswith(F.col("cited"))
    own = named.select("__session", "session", _traits().alias("traits")).join(cites.select("id", "cited", "__start"), match)
    held = own.select("id", "session", F.explode_outer("traits").alias("t")).select("id", "session", "t.*").distinct().checkpoint()
    sessions = held.select("id", "session").distinct()
    traits = held.filter("kind is not null").select("id", "kind", "value").distinct()
    active = (
        named.select("session", "src_ip", "ts", F.explode(_traits()).alias("t")).select("session", "src_ip", "ts", "t.*")
        .join(traits.select("kind", "value").distinct(), ["kind", "value"], "left_semi")
        .groupBy("kind", "value", "session", "src_ip").agg(F.max("ts").alias("ts"))
    )
    with bounded_tasks(archive.sparkSession):
        active = active.checkpoint()
    wanted = traits.join(posts.select("id", "created_at"), "id")

    def later(by: str, name: str) -> DataFrame:
        """Per post how many values of ``by`` show its traits later, and the latest time."""
        met = active.repartition(SHARES, by).join(F.broadcast(wanted), ["kind", "value"]).filter(F.col("ts") > F.col("created_at"))
        others = met.join(F.broadcast(sessions), ["id", "session"], "left_anti")
        return others.groupBy("id", by).agg(F.max("ts").alias("ts")).groupBy("id").agg(F.count(by).alias(name), F.max("ts").alias("last_seen"))

    found = later("session", "sessions").join(later("src_ip", "prefixes").drop("last_seen"), "id")
    out = sessions.select("id").distinct().join(traits.groupBy("id").agg(F.count(F.lit(1)).alias("traits")), "id", "left").join(found, "id", "left")
    return out.select("id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("traits", "sessions", "prefixes")], "last_seen")
