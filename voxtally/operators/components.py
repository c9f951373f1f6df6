"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Name the group of every node in ``links`` (columns ``a``, ``b``) after its smallest node.

    Returns ``node`` and ``component``. Links are turned into stars: each node's larger
    neighbours, then its smaller ones, are tied to the smallest node it knows instead of to
    itself. The number of links never grows, a hub's neighbours are reduced to a minimum
    within each task first, and long chains shorten by a multiple per pass. A pass is written
    to the shared folder, so a lost executor costs a re-read.
    """
    stars = materialize(_rooted(links.where("a <> b")), "links")
    known = _checksum(stars)
    while known[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _tied(both, "b > a")
        closer = materialize(_rooted(_tied(_rooted(wide), "true")), "links")
        before, known, stars = known, _checksum(closer), closer
        if known == before:
            break
    return _named(stars)


def _checksum(links: DataFrame) -> tuple[int, int]:
    """The number of links and a digest of them all, which changes when any of them does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _rooted(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _tied(links: DataFrame, chosen: str) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` that are ``chosen``, and ``a``, to the smallest of them all."""
    roots = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
    tied = links.where(chosen).join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return tied.unionByName(roots.select("a", F.col("root").alias("b")))


def _named(stars: DataFrame) -> DataFrame:
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
