"""Source-address rules: the internal block list and the /16 mask.

Addresses are not validated. The block list is a list of text prefixes, so
``172.17.0.1`` passes and ``::1234`` is blocked, and the mask keeps the
first two dot-parts of any four-part text (``a.b.c.d`` becomes ``a.b.x.x``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text prefixes of addresses that are never looked up or stored.
INTERNAL_PREFIXES = ("192.168.", "127.", "10.", "172.16.", "::1")

# The mask's fixed tails for IPv6-like (contains ':') and dotted addresses.
IPV6_MASK_TAIL = ":x:x:x:x:x:x:x"
IPV4_MASK_TAIL = ".x.x"


def is_internal(ip: Column, prefixes=INTERNAL_PREFIXES) -> Column:
    """True when the text starts with a blocked prefix; NULL stays NULL."""
    cond = None
    for p in prefixes:
        c = ip.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def mask_ip(ip: Column) -> Column:
    """Masked address, or NULL when the text cannot be masked.

    Text with a ':' keeps what precedes the first ':' and gets seven 'x'
    groups. Text of exactly four '.'-separated parts keeps the first two.
    Anything else, empty or NULL, gives NULL.
    """
    parts = F.split(ip, r"\.")
    return (
        F.when(ip.isNull() | (ip == ""), F.lit(None).cast("string"))
        .when(ip.contains(":"), F.concat(F.substring_index(ip, ":", 1), F.lit(IPV6_MASK_TAIL)))
        .when(
            F.size(parts) == 4,
            F.concat(parts.getItem(0), F.lit("."), parts.getItem(1), F.lit(IPV4_MASK_TAIL)),
        )
    )


def keep_source(ip: Column, prefixes=INTERNAL_PREFIXES) -> Column:
    """True for rows whose address survives the block list and the mask."""
    return F.coalesce(~is_internal(ip, prefixes), F.lit(False)) & mask_ip(ip).isNotNull()


def drop_reason(ip: Column, prefixes=INTERNAL_PREFIXES) -> Column:
    """'internal', 'unmaskable' or NULL for rows that are kept."""
    return F.when(F.coalesce(is_internal(ip, prefixes), F.lit(False)), F.lit("internal")).when(
        mask_ip(ip).isNull(), F.lit("unmaskable")
    )
