"""What is published: the weekly indicator feed, and an archive without any full address or short password."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions.addresses import IPV4_MASK_TAIL, IPV6_MASK_TAIL
from tarpit.functions.times import minus_days, ts_literal
from tarpit.operators.novelty import named_hosts
from tarpit.operators.stats import strict_password_hint

FEED_DAYS = 30
SSH_KEY = r"(?<=ssh-rsa |ssh-ed25519 )[A-Za-z0-9+/=]+"
FREE_TEXT = ("version", "username", "input", "filename", "url")
_IPV4 = r"(?<![0-9])([0-9]++\.[0-9]++)\.[0-9]++\.[0-9]++"


def _ipv6_pattern() -> str:
    """A whole run of hex digits and colons that is an IPv6 address; group 1 is its part before the first colon.

    Either eight groups, or at most seven with one '::' anywhere.
    """
    group, chars = "[0-9A-Fa-f]{1,4}", "[0-9A-Fa-f:]"
    forms = [f"(?::{group}){{7}}"]
    forms += [f"(?::{group}){{{left}}}::(?:{group}(?::{group}){{0,{5 - left}}})?" for left in range(6)] + [f"(?::{group}){{6}}::"]
    alone = f"::(?:{group}(?::{group}){{0,6}})?"
    return f"(?<!{chars})(?:({group})(?:{'|'.join(forms)})|{alone})(?!{chars})"


def mask_addresses(text: Column) -> Column:
    """Mask IPv4 and then IPv6 addresses wherever they stand in a text."""
    return F.regexp_replace(F.regexp_replace(text, _IPV4, f"$1{IPV4_MASK_TAIL}"), _ipv6_pattern(), f"$1{IPV6_MASK_TAIL}")


def public_archive(archive: DataFrame) -> DataFrame:
    """The archive with addresses masked inside its texts too, and without reverse names, which can spell them out."""
    masked = {c: mask_addresses(F.col(c)) for c in FREE_TEXT}
    return archive.withColumns(masked | {"password_hash": strict_password_hint()}).drop("geo_rdns")


def indicator_feed(archive: DataFrame, as_of: str, feed_days: int = FEED_DAYS, since_days: int = 7) -> DataFrame:
    """Payload hashes, download hosts and planted SSH keys named in the last ``feed_days`` days, against the feed ``since_days`` ago."""
    def named(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    keys = F.array_distinct(F.regexp_extract_all(F.coalesce("input", F.lit("")), F.lit(SSH_KEY), 0))
    payload = F.filter(F.array("shasum"), lambda v: v.isNotNull() & (v != ""))
    now = ts_literal(as_of)
    earlier = minus_days(now, since_days)
    rows = archive.filter(F.col("ts") < now).select(
        F.explode(F.concat(named("payload", payload), named("host", named_hosts()), named("ssh_key", keys))).alias("i"), "ts", "session", "src_ip"
    )
    found = rows.groupBy("i.kind", "i.value").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.countDistinct("session").alias("sessions"), F.countDistinct("src_ip").alias("prefixes"),
        F.bool_or(F.col("ts") >= minus_days(now, feed_days)).alias("__now"),
        F.bool_or((F.col("ts") < earlier) & (F.col("ts") >= minus_days(now, feed_days + since_days))).alias("__before"),
    )
    status = F.when(~F.col("__before"), F.lit("new")).when(~F.col("__now"), F.lit("expired")).otherwise(F.lit("kept"))
    return found.filter("__now or __before").select("kind", "value", status.alias("status"), "first_seen", "last_seen", "sessions", "prefixes")
