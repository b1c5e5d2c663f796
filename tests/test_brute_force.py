"""Classification of the sf0.01 log checked against a row-by-row Python version.

The Python side restates each catalogue with the standard re module in
ASCII mode (so \\b sees only ASCII word characters), evaluates it per row
on the driver, and must agree with the Spark expressions on every event.
"""

import re

import pytest

from tarpit.functions import rules as R
from tarpit.plans import inputs
from tarpit.operators import archive as A
from tarpit.operators import classify as K
from tarpit.operators.normalize import first_arrival

JS_SPACE = "[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
JS_DOT = "[^\n\r\u2028\u2029]"


def py_pattern(js: str, flags: str) -> re.Pattern:
    text = js.replace("\\s", JS_SPACE).replace("\\/", "/").replace(".*", JS_DOT + "*")
    return re.compile(text, re.ASCII | (re.IGNORECASE if "i" in flags else 0))


def field(row, name):
    if name == "file_or_url":
        v = row["filename"] if row["filename"] is not None else row["url"]
        return "" if v is None else v
    v = row[name]
    return "" if v is None else v


def passes(test: R.Test, row) -> bool:
    if test.kind == "always":
        return True
    if test.kind == "equals":
        return row[test.field] == test.pattern
    if test.kind == "mask_prefix":
        h = row["password_hash"]
        return row["username"] == (None if h is None else h[:2])
    return py_pattern(test.pattern, test.flags).search(field(row, test.field)) is not None


def py_attack(row, rules):
    for r in rules:
        if row["eventid"] in r.types and passes(r.test, row):
            return r.technique_id
    return None


def py_iocs(row, sigs):
    out = [s.label for s in sigs if (s.types is None or row["eventid"] in s.types) and passes(s.test, row)]
    return out or None


@pytest.mark.parametrize("profile", ["live", "backfill"])
def test_classification_matches_row_by_row(spark, sf001, profile):
    rules, sigs = K.PROFILES[profile]
    events = first_arrival(inputs.normalized(spark, sf001), A.ARRIVAL)
    got = K.match_iocs(K.classify_attack(events, rules), sigs).select(
        "eventid", "input", "username", "password_hash", "filename", "url", "version", "attack_id", "iocs"
    ).collect()
    assert got
    for row in got:
        d = row.asDict()
        assert d["attack_id"] == py_attack(d, rules), d
        labels = [i.label for i in d["iocs"]] if d["iocs"] else None
        assert labels == py_iocs(d, sigs), d
