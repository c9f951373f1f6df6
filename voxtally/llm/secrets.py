"""Credentials left in texts: known forms, and strings too random to be words.

Passwords after their names, cloud access keys and long hexadecimal strings have a form.
Other keys only show by their randomness: a window slides over each long string of letters
and digits, and its Shannon entropy follows from counts that change by one character in
and one out. Only SQL functions are used, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
"""Per kind: its pattern, the group that must be long enough, and its least length."""

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
WINDOW = 20
HEX_BITS = 3.0
MIXED_BITS = 3.7
"""Least entropy in bits of a window of hexadecimal digits, and of any others."""

ALLOWED = r"(?i)example|sample|dummy|placeholder|^[a-z/_=+-]+$|^[0-9/_=+-]+$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
"""Strings that aren't secrets: stand-ins, plain words or paths, plain numbers, UUIDs."""


def pattern_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs (``start``, ``end``, ``kind``, ``found``).

    Offsets count code points, end exclusive. Texts without a match cost one search.
    """
    whole, parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(whole.alias("whole"), part.alias("part"), F.slice(parts, 1, F.size(whole)).alias("before"))
    span = "struct<start:int,end:int,kind:string,found:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.length(piece["whole"])
        item = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["whole"].alias("found"))
        spans = F.when(F.length(piece["part"]) >= least, F.concat(done["spans"], F.array(item))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(pieces, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def highest_entropy(string: Column) -> Column:
    """Highest Shannon entropy (bits) of any ``WINDOW`` neighbouring characters of ``string``.

    The sum of ``c * log2(c)`` over the counts ``c`` is kept up to date as the window moves.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def place(at: Column) -> Column:
        return F.call_function("locate", F.call_function("substr", string, at, F.lit(1)), F.lit(ALPHABET))

    def step(state: Column, at: Column) -> Column:
        new = place(at)
        old = F.when(at > WINDOW, place(at - WINDOW)).otherwise(0)
        counts = state["counts"]
        more, less = F.get(counts, new), F.get(counts, old)
        total = state["total"] + F.when(new == old, 0.0).otherwise(
            weight(more + 1) - weight(more) + F.when(old > 0, weight(less - 1) - weight(less)).otherwise(0.0)
        )
        moved = F.transform(counts, lambda n, k: n + (k == new).cast("int") - (k == old).cast("int"))
        bits = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        best = F.when(at >= WINDOW, F.greatest(state["best"], bits)).otherwise(state["best"])
        return F.struct(moved.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step, lambda state: state["best"])


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``secrets``: the spans of credentials in each whole text, in order.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (``assign``,
    ``access``, ``hex`` or ``entropy``) and the string ``found``. Strings found by their
    entropy are left out where the allow-list knows them or a known form covers them.

    Null and empty texts have none. An existing ``secrets`` column is replaced; all rows
    and other columns come back.
    """
    docs = docs.drop("secrets")
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.concat(*(pattern_spans(text, kind, *rule) for kind, rule in KINDS.items()))
    rows = docs.select(F.struct("*").alias("row"), known.alias("known"), pattern_spans(text, "entropy", CANDIDATE).alias("strings"))

    def random(span: Column) -> Column:
        least = F.when(span["found"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
        covered = F.exists("known", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
        return F.when(covered | span["found"].rlike(ALLOWED), False).otherwise(highest_entropy(span["found"]) >= least)

    order = F.array(*(F.lit(kind) for kind in [*KINDS, "entropy"]))
    spans = F.concat("known", F.filter("strings", random))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))))
    return rows.select("row.*", F.transform(ranked, lambda s: s["span"]).alias("secrets"))
