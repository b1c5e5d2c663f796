"""Archive search: ranked phrase search and wildcard substring search.

Both scan ``input``, ``username`` and ``version``. The phrase search
tokenizes like a full-text index (runs of letters and digits, case and
Latin accents folded, ``_`` separates) and ranks hits with BM25's term
saturation for a single phrase; the 500 best hits are chosen before the
archive filters, as the index would. The substring search is an uncapped
ASCII-case-insensitive LIKE.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.operators.archive import archive_page, filter_archive

SEARCH_COLUMNS = ("input", "username", "version")
PHRASE_CAP = 500
BM25_K1 = 1.2
BM25_B = 0.75
TOKEN = r"[\p{L}\p{N}]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _accent_table(*blocks: range) -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, from Unicode decomposition."""
    src, dst = [], []
    for cp in chain(*blocks):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


# Latin-1 to Latin Extended-B, and Latin Extended Additional.
_ACCENTED, _BASES = _accent_table(range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def fold(text: Column) -> Column:
    """Lower-case and strip Latin diacritics.

    Diacritics go first: the lower case of some letters ends in a mark of its own.
    """
    return F.lower(F.translate(text, _ACCENTED, _BASES))


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(fold(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)


def phrase_count(toks: Column, phrase: Column) -> Column:
    """Occurrences of the token sequence ``phrase`` inside ``toks``."""
    k = F.size(phrase)
    starts = F.sequence(F.lit(1), F.size(toks) - k + 1)
    hits = F.filter(starts, lambda i: F.slice(toks, i, k) == phrase)
    return F.when((k > 0) & (F.size(toks) >= k), F.size(hits)).otherwise(F.lit(0))


def phrase_hits(events: DataFrame, text: str, cap: int | None = PHRASE_CAP) -> DataFrame:
    """Ranked ids of rows containing the phrase; the ``cap`` best, ties by id.

    Token counts for the length normalization use ``regexp_count`` on every
    row; exact phrase matching (token arrays) runs only on rows whose folded
    text contains every phrase token as a substring.
    """
    spark = events.sparkSession
    # Tokens of the query text itself, computed with the same expression.
    words = spark.range(1).select(tokens(F.lit(text.strip())).alias("t")).first()["t"]
    if not words:
        return spark.createDataFrame([], "id string, rank double")
    phrase = F.array(*[F.lit(w) for w in words])
    folded = {c: fold(F.coalesce(F.col(c), F.lit(""))) for c in SEARCH_COLUMNS}
    length = sum((F.regexp_count(v, F.lit(TOKEN)) for v in folded.values()), F.lit(0))
    candidate = None
    for w in words:
        has = None
        for v in folded.values():
            t = v.contains(w)
            has = t if has is None else (has | t)
        candidate = has if candidate is None else (candidate & has)
    lens = events.select("id", *SEARCH_COLUMNS, length.alias("len"), candidate.alias("__cand"))
    avg_len = lens.agg(F.avg("len").alias("avg_len"))
    f = sum((phrase_count(tokens(F.col(c)), phrase) for c in SEARCH_COLUMNS), F.lit(0))
    scored = lens.filter("__cand").select("id", "len", f.alias("f")).filter(F.col("f") > 0)
    rank = F.col("f") / (F.col("f") + BM25_K1 * ((1 - BM25_B) + BM25_B * F.col("len") / F.col("avg_len")))
    hits = scored.crossJoin(avg_len).select("id", rank.alias("rank"))
    if cap:
        hits = hits.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(cap)
    return hits


def search_phrase(events: DataFrame, text: str, cap: int | None = PHRASE_CAP, limit: int | None = 100, **filters) -> DataFrame:
    """Phrase search: the capped ranked hits, then archive filters and paging."""
    ids = phrase_hits(events, text, cap).select("id")
    # The hit list is at most ``cap`` rows, so broadcasting it is bounded.
    side = F.broadcast(ids) if cap else ids
    matched = events.join(side, "id", "left_semi")
    return archive_page(matched, limit, **filters).select(
        "id", "ts", "eventid", "input", "username", "version"
    )


def search_every_hit(events: DataFrame, text: str, **filters) -> DataFrame:
    """Every row that holds the phrase and passes the archive filters, with its rank over the whole archive."""
    hits = phrase_hits(events, text, cap=None)
    return filter_archive(events, **filters).join(hits, "id").select("id", "ts", "eventid", "input", "username", "version", "rank")


def like_pattern(text: str) -> str:
    """'%' + text + '%' with backslashes escaped; '%' and '_' stay wildcards."""
    return "%" + text.replace("\\", "\\\\") + "%"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, _UPPER, _LOWER)


def substring_match(text: str) -> Column:
    folded = text.strip().translate(str.maketrans(_UPPER, _LOWER))
    pattern = like_pattern(folded)
    cond = None
    for c in SEARCH_COLUMNS:
        t = F.coalesce(ascii_lower(F.col(c)).like(pattern), F.lit(False))
        cond = t if cond is None else (cond | t)
    return cond


def search_substring(events: DataFrame, text: str, limit: int | None = 100, **filters) -> DataFrame:
    """Substring search (uncapped), then archive filters and paging."""
    matched = events.filter(substring_match(text))
    return archive_page(matched, limit, **filters).select(
        "id", "ts", "eventid", "input", "username", "version"
    )
