"""Near-duplicate documents by Jaccard similarity of word shingles: a grouped prefix join.

Two sets can only reach the wanted similarity if they share one of their first few
elements in a common order. The join therefore looks at these prefixes alone:

1. Every shingle is counted in a table of fixed size; frequent ones go last in the order,
   so prefixes hold rare shingles and boilerplate makes no candidates.
2. Documents with the same prefix and size collapse into one group. Only groups that share
   a prefix shingle meet, and filters on size, position and common prefix drop most pairs.
3. Groups are expanded and their members compared, first on one bit per few shingles, which
   proves most pairs too different, then on whole sets. Each member first meets one pivot of
   its group or shingle. Only pairs not yet connected by that are compared after it, so a
   large group of copies costs its size, not its square, and no link between components is
   lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.components import connected_components
from voxtally.llm.counters import sum_counters
from voxtally.llm.textblocks import shingle_hashes, text_blocks, word_hashes
from voxtally.sources.storage import materialize

COUNTERS = 1 << 22
"""Counters of the frequency table: 4 MB as broadcast, whatever the corpus."""
BROADCAST_ROWS = 2_000_000
"""Tables of numbers are broadcast up to so many rows, and shuffled beyond."""
SETS_AT_ONCE = 200
"""Whole sets that a Python task holds before it passes them on."""


def _document_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_blocks(column):
        words, bounds = word_hashes(data, offsets)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingle_hashes(words[begin:end], size))


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Frequency class per counter: 0 for the usual load, more for every doubling above it.

    The classes only order shingles, so shingles that share a counter cost time, never a
    link.
    """

    def buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for shingles in _document_sets(batch.column(0), size):
            yield (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)

    counts = sum_counters(docs.select("text"), buckets, COUNTERS)
    usual = float(np.median(counts))
    above = counts / (usual + 5 * np.sqrt(usual) + 8)
    return np.ceil(np.log2(np.maximum(above, 1))).astype(np.uint8)


def _digest(*parts: bytes) -> bytes:
    digest = hashlib.blake2b(digest_size=16)
    for part in parts:
        digest.update(part)
    return digest.digest()


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Two to four bits per shingle: whether an odd number of shingles falls on each.

    Every shingle that only one of two sets has flips one bit, so the sets differ in at
    least as many shingles as their parities differ in bits.
    """
    slots = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=slots) & 1).astype(bool))


def _least_difference(x: bytes, y: bytes) -> int:
    """The number of differing bits of two parities, the longer one folded to fit."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(long) > len(short):
        half = len(long) // 2
        long = long[:half] ^ long[half:]
    return int(np.bitwise_count(short ^ long).sum())


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, digest of its set, digest of its group, its prefix and parities."""
    classes = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = classes.value
        for batch in batches:
            sizes, nodes, groups, prefixes, parities = [], [], [], [], []
            for shingles in _document_sets(batch.column(1), size):
                n = len(shingles)
                sizes.append(n)
                if not n:
                    nodes.append(None), groups.append(None), prefixes.append(None), parities.append(None)
                    continue
                length = n - -(-percent * n // 100) + 1
                order = np.argsort(table[shingles & np.uint64(COUNTERS - 1)], kind="stable")
                prefix = shingles[order[:length]].view(np.int64)
                nodes.append(_digest(shingles.tobytes()))
                groups.append(_digest(prefix.tobytes(), n.to_bytes(8, "little")))
                prefixes.append(prefix)
                parities.append(_parities(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(groups, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(parities, pa.binary())],
                ["id", "n", "node", "key", "prefix", "parities"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    signed = docs.mapInArrow(sign, f"id {kind}, n bigint, node binary, key binary, prefix array<bigint>, parities binary")
    return signed.withColumn("row", F.monotonically_increasing_id())


def _reachable(percent: int, common: str, left: str, right: str) -> str:
    """SQL: ``common`` shingles and the rest after positions ``left``, ``right`` can suffice."""
    return f"{100 + percent} * ({common} + least(x.n - {left}, y.n - {right})) >= {percent} * (x.n + y.n)"


def _alike_prefixes(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Drop pairs of groups (``x``, ``y``) whose prefixes have too little in common to link.

    Shingles after the last common one of both prefixes can't make up for those missed
    before it, which prefixes, a fraction of the sets, tell exactly.
    """
    pairs = _small(materialize(pairs.distinct(), "group-pairs"))
    whole = groups.select(F.struct("group", "n", "prefix").alias("side"))
    both = pairs.join(whole.withColumnRenamed("side", "left"), F.col("x") == F.col("left.group"))
    both = both.join(whole.withColumnRenamed("side", "right"), F.col("y") == F.col("right.group"))
    both = both.select(F.col("left").alias("x"), F.col("right").alias("y"), F.array_intersect("left.prefix", "right.prefix").alias("common")).where("size(common) > 0")
    both = both.withColumn("last", F.element_at("common", -1))
    fits = _reachable(percent, "size(common)", "array_position(x.prefix, last)", "array_position(y.prefix, last)")
    return materialize(both.where(fits).select(F.col("x.group").alias("x"), F.col("y.group").alias("y")), "close-groups")


def _alike_parities(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs ``a``, ``b`` of sets whose parities prove them too different to link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, left, right = (batch.column(k).to_pylist() for k in (2, 3, 4))
            fits = [(100 + percent) * _least_difference(x, y) <= (100 - percent) * n for n, x, y in zip(total, left, right, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(fits, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    sides = signed.join(_small(ends), "row", "left_semi")
    both = sides.select(F.col("row").alias("a"), F.col("n").alias("x"), F.col("parities").alias("left")).join(_small(pairs), "a")
    both = both.join(sides.select(F.col("row").alias("b"), F.col("n").alias("y"), F.col("parities").alias("right")), "b")
    return materialize(both.select("a", "b", F.expr("x + y"), "left", "right").mapInArrow(compare, "a bigint, b bigint"), "close-pairs")


def _verified(pairs: DataFrame, docs: DataFrame, signed: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs ``a``, ``b`` of sets that reach the similarity, compared on whole sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SETS_AT_ONCE):
                found = list(_document_sets(batch.column(0).slice(at, SETS_AT_ONCE), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(x.tobytes()) for x in found], pa.binary()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                    ["node", "shingles"],
                )

    pairs = _alike_parities(pairs, signed, percent)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    owners = materialize(placed.join(_small(ends), "row").select("id", "node", F.col("row").alias("set")), "wanted-sets")
    whole = docs.join(_small(owners.select("id").distinct()), "id", "left_semi").select("text").mapInArrow(sets, "node binary, shingles array<bigint>")
    whole = materialize(whole.join(_small(owners.select("node", "set")), "node").select("set", "shingles"), "sets")
    left = whole.select(F.col("set").alias("a"), F.col("shingles").alias("left")).join(_small(pairs), "a")
    both = left.join(whole.select(F.col("set").alias("b"), F.col("shingles").alias("right")), "b")
    common = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"), (F.size("left") + F.size("right")).alias("total"))
    return materialize(common.where(f"100 * common >= {percent} * (total - common)").select("a", "b"), "links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents linked by near-equal text.

    A document's set holds its distinct runs of ``shingle_words`` words (lower-cased A-Z,
    cut at ASCII white space); a shorter text is one run. Two documents link when their
    sets' Jaccard similarity is at least ``min_percent`` / 100 (1 to 100).

    Returns one row per input row: the id column, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to. Null texts and texts without words have no shingles and
    their own id. Repeated rows are copies of each other; an empty table gives no rows.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = materialize(_signatures(docs, shingle_words, min_percent), "signatures")

    # equal sets are one set, known by its first row; sets of equal prefix and size one group
    rows = signed.select("row", "id", "n", "node", "key")
    first = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("row").alias("set"))
    placed = materialize(rows.join(first, "node", "left"), "placed-documents")
    sets = placed.where("row = set").select("set", "n", "key")
    leads = sets.groupBy("key").agg(F.min("set").alias("group"), F.count("*").alias("size"))
    members = materialize(sets.join(leads, "key").select("set", "group", "n", "size"), "group-members")
    groups = materialize(signed.join(_small(members.where("set = group").select(F.col("set").alias("row"))), "row", "left_semi").select(F.col("row").alias("group"), "n", "prefix"), "groups")

    heads = groups.select("group", "n", F.posexplode("prefix").alias("pos", "shingle"))
    shared = heads.groupBy("shingle").count().where("count > 1").select("shingle")
    heads = materialize(heads.join(shared, "shingle"), "shared-shingles")
    sizes = f"100 * least(x.n, y.n) >= {min_percent} * greatest(x.n, y.n)"
    fits = f"{sizes} AND {_reachable(min_percent, '0', 'x.pos', 'y.pos')}"

    # every group meets the pivot of each of its shingles, every set the first of its group
    pivots = heads.groupBy("shingle").agg(F.min(F.struct("pos", "n", "group")).alias("y"))
    stars = heads.select("shingle", F.struct("pos", "n", "group").alias("x")).join(pivots, "shingle").where(f"x.group <> y.group AND {fits}")
    stars = stars.select(F.least("x.group", "y.group").alias("x"), F.greatest("x.group", "y.group").alias("y"))
    tried = _alike_prefixes(stars, groups, min_percent).select(F.col("x").alias("a"), F.col("y").alias("b"))
    tried = materialize(tried.unionByName(members.where("set <> group").select(F.col("group").alias("a"), F.col("set").alias("b"))), "first-pairs")
    links = _verified(tried, docs, signed, placed, shingle_words, min_percent)
    labels = connected_components(links)

    # then those that are still apart meet, groups first, then their members
    members = members.join(labels, F.col("set") == F.col("node"), "left").select("set", "group", "n", "size", F.coalesce("component", "set").alias("component"))
    members = materialize(members, "labelled-members")
    spans = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    heads = materialize(heads.join(spans, "group"), "labelled-shingles")
    apart = heads.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high").select("shingle")
    heads = heads.join(apart, "shingle", "left_semi")
    met = heads.alias("x").join(heads.alias("y"), F.expr(f"x.shingle = y.shingle AND x.group < y.group AND least(x.low, y.low) <> greatest(x.high, y.high) AND {fits}"))
    close = _alike_prefixes(met.select(F.col("x.group").alias("x"), F.col("y.group").alias("y")), groups, min_percent)
    split = spans.where("low <> high").select(F.col("group").alias("x"), F.col("group").alias("y"))
    left, right = (members.select(F.col("group").alias(side), F.struct("set", "component").alias(name)) for side, name in (("x", "left"), ("y", "right")))
    rest = close.unionByName(split).join(left, "x").join(right, "y").where("left.component <> right.component")
    rest = rest.select(F.least("left.set", "right.set").alias("a"), F.greatest("left.set", "right.set").alias("b")).distinct()
    rest = materialize(rest.join(tried, ["a", "b"], "left_anti"), "other-pairs")
    if not rest.isEmpty():
        labels = connected_components(links.unionByName(_verified(rest, docs, signed, placed, shingle_words, min_percent)))

    placed = placed.join(labels.withColumnRenamed("node", "label"), F.col("set") == F.col("label"), "left")
    placed = placed.select("id", "n", F.coalesce("component", "set").alias("component"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )
