"""Property checks: masking and password rules against plain Python versions of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarpit.functions.addresses import INTERNAL_PREFIXES, mask_ip
from tarpit.operators.normalize import mask_password


def py_mask(ip):
    if ip is None or ip == "" or any(ip.startswith(p) for p in INTERNAL_PREFIXES):
        return None
    if ":" in ip:
        return ip.split(":")[0] + ":x:x:x:x:x:x:x"
    parts = ip.split(".")
    return f"{parts[0]}.{parts[1]}.x.x" if len(parts) == 4 else None


def py_password(pw):
    return None if not pw else pw[:2] + "***" + pw[-1]


address_text = st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{1,3}(\.[0-9]{1,3}){2,4}", fullmatch=True),
    st.from_regex(r"[0-9a-f]{0,4}(:[0-9a-f]{0,4}){1,7}", fullmatch=True),
    st.text(alphabet=" .:0123456789abcx-", max_size=12),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(address_text, min_size=1, max_size=60))
def test_mask_matches_rule(spark, ips):
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "k int, ip string")
    keep = ~F.coalesce(
        F.col("ip").startswith("192.168.") | F.col("ip").startswith("127.") | F.col("ip").startswith("10.")
        | F.col("ip").startswith("172.16.") | F.col("ip").startswith("::1"),
        F.lit(False),
    )
    got = {r.k: r.m for r in df.select("k", F.when(keep, mask_ip(F.col("ip"))).alias("m")).collect()}
    assert got == {i: py_mask(ip) for i, ip in enumerate(ips)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=60))
def test_password_mask_matches_rule(spark, passwords):
    # Made-up passwords for the test.
    df = spark.createDataFrame([(i, p) for i, p in enumerate(passwords)], "k int, p string")
    got = {r.k: r.m for r in df.select("k", mask_password(F.col("p")).alias("m")).collect()}
    assert got == {i: py_password(p) for i, p in enumerate(passwords)}
