"""Boilerplate lines: lines that many sites share, found by distinct-site sketches.

How often a line occurs says little, as one site may repeat its footer on every page. What
counts is how many sites use it. A HyperLogLog sketch per line estimates that number in a
few bytes and merges while rows are shuffled; only lines near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.sources.storage import materialize

MIN_SITES = 12
NEAR = 0.1
"""Estimates within this share of the limit are replaced by exact counts."""


def line_key(line: Column) -> Column:
    """Hash of a line without its case and outer white space; null for a blank line."""
    bare = F.lower(F.trim(line, F.lit(" \t\r\x0b\x0c")))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` hashes found on at least ``min_sites`` distinct ``site`` values."""
    spread = lines.where("site IS NOT NULL").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"))
    spread = materialize(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line").unionByName(exact.where(F.col("sites") >= min_sites).select("line"))


def remove_boilerplate(
    docs: DataFrame, text_column: str = "text", site_column: str = "source", min_sites: int = MIN_SITES, max_own: float = 0.1
) -> DataFrame:
    """Remove lines that ``min_sites`` or more sites share, and count them in ``removed_lines``.

    Lines are compared without case and outer white space; blank ones stay. Only copies of
    whole texts stay as they are, for deduplication of documents: texts where lines of their
    own make up at most ``max_own`` of the characters (a repeated line counts once), and
    whose shared lines all stand together in such texts of ``min_sites`` or more sites. From
    any other page the lines go, however little is left.

    All rows and columns come back, in no set order. Null texts stay null, rows without a
    site don't count as one, and repeated rows are treated alike. An existing
    ``removed_lines`` column is replaced.
    """
    docs = docs.drop("removed_lines")
    text, site = F.col(text_column), F.col(site_column).cast("string")
    cut = F.split(text, "\n", -1)
    parts = F.array_distinct(F.transform(cut, lambda line: F.struct(line_key(line).alias("line"), F.length(F.trim(line, F.lit(" \t\r\x0b\x0c"))).alias("size"))))
    parts = F.filter(parts, lambda part: part["line"].isNotNull())
    # texts are cut and hashed once; what follows reads the hashes
    texts = materialize(docs.where(text.isNotNull()).select(F.xxhash64(text).alias("key"), site.alias("site"), parts.alias("parts")), "line-hashes")
    lines = texts.select("key", "site", F.aggregate("parts", F.lit(0), lambda total, part: total + part["size"]).alias("total"), F.inline("parts"))
    found = materialize(widespread_lines(lines.select("line", "site"), min_sites), "boilerplate-lines")
    marked = lines.join(found, "line").groupBy("key").agg(F.collect_set(F.struct("line", "size")).alias("parts"), F.first("total").alias("total"))
    shared = F.aggregate("parts", F.lit(0), lambda total, part: total + part["size"])
    marked = materialize(marked.select("key", F.array_sort("parts.line").alias("drop"), (F.col("total") - shared <= max_own * F.col("total")).alias("bare")), "marked-texts")

    bare = marked.where("bare").select("key", F.xxhash64("drop").alias("line"))
    copied = widespread_lines(texts.select("key", "site").join(bare, "key").select("line", "site"), min_sites)
    marked = marked.join(bare.join(copied, "line", "left_semi"), "key", "left_anti").select("key", "drop")

    # each row travels once, with its text, whatever the number of marked texts; null texts spread out
    key = F.when(text.isNotNull(), F.xxhash64(text)).otherwise(F.monotonically_increasing_id())
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    joined = rows.join(marked.hint("merge"), "key", "left")
    whole = F.col("row")[text_column]
    cut = F.split(whole, "\n", -1)
    kept = F.filter(cut, lambda line: ~F.coalesce(F.array_contains("drop", line_key(line)), F.lit(False)))
    new = F.when(F.col("drop").isNotNull(), F.struct(F.array_join(kept, "\n").alias("text"), (F.size(cut) - F.size(kept)).alias("lines")))
    joined = joined.select("row", new.alias("new"))
    columns = [F.coalesce("new.text", whole).alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns]
    return joined.select(*columns, F.coalesce("new.lines", F.lit(0)).alias("removed_lines"))
