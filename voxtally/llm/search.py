"""Ranked lexical search: the documents that score highest for each of many queries, exactly.

A document is a sparse vector with one whole number per query term it holds, and a score is
its inner product with the query's. Each task arranges its vectors in ball trees. No vector
in a ball can score higher than the ball's centre plus the query's length times the radius
(or, often less, plus the ball's reach along each query term), so a search opens the most
promising ball first and stops where no ball can still reach the results. Only the vectors
in opened leaves are scored, in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from voxtally.llm.textblocks import text_blocks, word_hashes
from voxtally.session import ship_package
from voxtally.sources.storage import materialize

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
"""A term is a run of ASCII letters, digits and all other characters beyond ASCII."""

QUERY_BYTES = 1 << 18
"""Queries are answered in blocks of about this much text, so their terms fit into every task."""
TREE_NUMBERS = 1 << 23
"""Vector components in one tree, which bounds a task's memory."""
LEAF_ROWS = 32


class BallTree:
    """Rows of ``points``, split in two by far-apart rows until a part has ``LEAF_ROWS`` or fewer."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.members: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        centers, reach, radii, waiting = [], [], [], [(np.arange(len(points)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            node = len(centers)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            inside = points[rows]
            center = inside.mean(axis=0, dtype=np.float64).astype(np.float32)
            apart = np.abs(inside - center)
            distance = np.linalg.norm(apart, axis=1)
            centers.append(center)
            reach.append(apart.max(axis=0))
            radii.append(float(distance.max()))
            leaf = len(rows) <= LEAF_ROWS
            self.members.append(rows if leaf else None)
            self.children.append(None)
            if not leaf:
                one = inside[distance.argmax()]
                other = inside[np.linalg.norm(inside - one, axis=1).argmax()]
                along = inside @ (other - one)
                side = along > (one + other) @ (other - one) / 2
                if not len(rows) <= 16 * side.sum() <= 15 * len(rows):  # a few rows apart, or all alike
                    side = np.argsort(np.argsort(along)) < len(rows) // 2
                waiting += [(rows[side], node), (rows[~side], node)]
        self.centers, self.reach, self.radii = np.array(centers), np.array(reach), np.array(radii)

    def search(self, terms: np.ndarray, weights: np.ndarray, names: list, best: list, k: int) -> None:
        """Merge the rows with the highest inner products above 0 into ``best``, a heap of up to ``k``.

        ``terms`` are columns of the points and ``weights`` their whole-number weights. Equal
        products rank by name. ``best`` holds ``(product, reversed name, name)``, worst first.
        """
        exact = weights.astype(np.float64)
        spread = np.minimum(self.radii * float(np.linalg.norm(exact)), self.reach[:, terms] @ exact)
        # the added part is far more than single precision can lose, so the bounds always hold
        bounds = (self.centers[:, terms] @ exact + spread) * (1 + 1e-4) + 1
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= (best[0][0] if len(best) == k else 1):
            node = heapq.heappop(queue)[1]
            rows = self.members[node]
            if rows is None:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            products = self.points[np.ix_(rows, terms)].astype(np.int64) @ weights
            least = best[0][0] if len(best) == k else 1
            for at in np.flatnonzero(products >= least):
                name = names[rows[at]]
                entry = (int(products[at]), _Last(name), name)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


class _Last:
    """A name that compares the other way round; no name comes before all names."""

    def __init__(self, name: object):
        self.key = (name is not None, name)

    def __eq__(self, other: object) -> bool:
        return self.key == other.key

    def __lt__(self, other: _Last) -> bool:
        return self.key > other.key


def _term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document ``n`` (its terms with repeats) and how often it holds each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                hashes, bounds = word_hashes(data, offsets, SEPARATORS)
                place = np.searchsorted(known, hashes)
                found = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == hashes)
                text = np.searchsorted(bounds, found, "right") - 1
                keys, times = np.unique(text * len(known) + place[found], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(bounds)) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(bounds) - 1),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(keys % len(known), pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
                    ],
                    ["id", "n", "terms", "times"],
                )

    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string("n bigint, terms array<int>, times array<bigint>").fields])
    return docs.select("id", "text").mapInArrow(count, schema)


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """The ``k`` best documents of each task for every item of a block; none if nothing has terms."""
    column = pa.array([item["text"] for item in items], pa.large_string())
    terms_of = [hashes[low:high] for _, data, offsets in text_blocks(column) for hashes, bounds in [word_hashes(data, offsets, SEPARATORS)] for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(terms_of)) if terms_of else np.array([], np.uint64)
    if not len(vocabulary):
        return None
    vectors = materialize(_term_vectors(docs, vocabulary), "term-vectors")
    holding, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not holding:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * holding + 2) / (2 * held + 1)))
    queries = []
    for item, hashes in zip(items, terms_of, strict=True):
        terms, times = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
        queries.append((item["number"], terms, times * weights[terms]))
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    width, id_type = len(vocabulary), to_arrow_type(vectors.schema["id"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {number: [] for number, _, _ in shared.value}
        lot = max(LEAF_ROWS, TREE_NUMBERS // width)
        for batch in batches:
            for at in range(0, batch.num_rows, lot):
                part = batch.slice(at, lot)
                length = part.column(1).to_numpy()
                lists, times = part.column(2), part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                slack = 100 - 25 + 25 * length * holding // total
                points = np.zeros((part.num_rows, width), np.float32)
                # below a million, hence exact in single precision
                points[row, lists.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 12 * slack[row])
                tree, names = BallTree(points), part.column(0).to_pylist()
                for number, terms, weight in shared.value:
                    tree.search(terms, weight, names, best[number], k)
        rows = [(number, name, score) for number, found in best.items() for score, _, name in found]
        numbers, names, scores = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(names, id_type), pa.array(scores, pa.int64())], ["number", "id", "score"])

    schema = T.StructType([T.StructField("number", T.LongType()), vectors.schema["id"], T.StructField("score", T.LongType())])
    return vectors.where(F.size("terms") > 0).mapInArrow(search, schema)


def search_documents(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", query_column: str = "item_id", text_column: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query, out of all documents.

    A query term in ``df`` of N documents weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``;
    a document that holds it ``tf`` times gains ``10**9 * tf div (1000 * tf + 12 * m)`` times
    that weight, where ``m`` grows from 75 with the document's length. Letters A-Z count as
    a-z. Terms are compared by 64-bit hashes.

    Returns the query column, ``rank`` from 1, the id column and ``score``, always above 0.
    Equal scores rank by ascending id, null ids first. Null texts have no terms, on either
    side; repeated rows are documents, or queries, of their own; empty tables give no rows.
    """
    session = docs.sparkSession
    ship_package(session)
    queries = queries.select(F.col(query_column).alias("query"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("number"))
    queries = materialize(queries, "search-queries")
    blocks = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = session.createDataFrame([], T.StructType([T.StructField("number", T.LongType()), docs.schema["id"], T.StructField("score", T.LongType())]))
    for block in range(blocks):
        part = _search_block(docs, queries.where(f"pmod(xxhash64(number), {blocks}) = {block}").collect(), k)
        found = found if part is None else found.unionByName(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(queries.select("number", "query"), "number").select(F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")
