"""Language-model scores of documents, from the word pairs of the whole corpus.

The model is a bigram with stupid backoff over every word of the corpus. All counts are
exact, and the pairs of a document are scored where their counts lie:

1. Pairs of two very frequent words are counted in a table of fixed size, as their rows
   would crowd single tasks.
2. Pairs of other frequent words travel as packed numbers, split by hash into parts of
   bounded size. Each part counts and scores its pairs.
3. Pairs with a rarer word are joined to tables of pair and word counts.

The sums of all three are added up per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.counters import sum_counters
from voxtally.llm.textblocks import mix, text_blocks, word_hashes
from voxtally.sources.storage import materialize

NUMBERED = 1 << 20
"""At most so many frequent words get numbers, which are broadcast; the others are joined."""
FREQUENT = 1024
LEAST_PARTS = 64
"""A small corpus is dealt to as many parts as a cluster has tasks to count them."""
PART_PAIRS = 4_000_000
BACKOFF = 0.4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """The frequent words by hash; a word's number is its place plus one, and 0 means any other."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    """Per number, 0 to ``FREQUENT`` - 1 for the most frequent words, ``FREQUENT`` for others."""
    total: int

    def blocks(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word hashes, word numbers and the texts' bounds, block by block."""
        for _, data, offsets in text_blocks(column):
            words, bounds = word_hashes(data, offsets)
            at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
            yield words, np.where(self.hashes[at] == words, at + 1, 0), bounds

    def score(self, before: np.ndarray, after: np.ndarray, together: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Log scores of pairs, from counts without the document's ``own`` uses of the pair."""
        seen = together - own
        known = seen / np.maximum(self.counts[before] - own, 1)
        return np.log(np.where(seen > 0, known, BACKOFF * self.alone(after, own)))

    def alone(self, word: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Share of a word in all words, without its own uses; half a use if no other is left."""
        return np.maximum(self.counts[word] - own, 0.5) / max(self.total, 1)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (its hash) and ``uses``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                found, times = np.unique(word_hashes(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())], ["word", "uses"])

    counts = docs.select("text").mapInArrow(count, "word bigint, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))
    return materialize(counts, "word-counts")


def number_words(counts: DataFrame, most: int = NUMBERED) -> Vocabulary:
    """Number the most frequent words, as many whole classes of frequency as ``most`` holds."""
    level = F.floor(F.log2("uses") * 64)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("uses").alias("uses")).orderBy(F.desc("level")).collect()
    sizes = np.cumsum([row["words"] for row in levels])
    fit = int(np.searchsorted(sizes, most, "right"))
    chosen = counts.where(level >= levels[fit - 1]["level"] if fit else F.lit(False)).toArrow()
    hashes, uses = np.asarray(chosen["word"], np.int64).view(np.uint64), np.asarray(chosen["uses"], np.int64)
    if not len(hashes):
        hashes, uses = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    order = np.argsort(hashes)
    hashes, uses = hashes[order], np.concatenate([[0], uses[order]])
    ranks = np.full(len(uses), FREQUENT, np.int16)
    top = np.argsort(-uses[1:], kind="stable")[:FREQUENT] + 1
    ranks[top] = np.arange(len(top))
    return Vocabulary(hashes, uses, ranks, sum(row["uses"] for row in levels))


def _pairs(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct neighbouring numbered words per text: text number, both words, and how often."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = (texts[1:] == texts[:-1]) & (numbers[1:] > 0) & (numbers[:-1] > 0)
    pairs, texts = (numbers[:-1][inside] << 21) | numbers[1:][inside], texts[1:][inside]
    keys, times = np.unique((texts << 42) | pairs, return_counts=True)
    return keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF, times


def _joined_scores(docs: DataFrame, words: DataFrame, shared, total: int) -> DataFrame:
    """Scores of pairs with a word that has no number; ``before`` is null for a text's first word."""
    kind = docs.schema["id"].dataType.simpleString()

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, numbers, bounds in shared.value.blocks(batch.column(1)):
                texts = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(bounds))
                first = np.zeros(len(hashes), bool)
                first[bounds[:-1][np.diff(bounds) > 0]] = True
                row += len(bounds) - 1
                rare = np.flatnonzero((numbers == 0) | (~first & (np.roll(numbers, 1) == 0)))
                before = np.where(first, 0, np.roll(hashes, 1))[rare]
                pairs = mix(before * _FACTOR + hashes[rare])
                order = np.lexsort((pairs, texts[rare]))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(texts[rare][order]) != 0) | (pairs[order][1:] != pairs[order][:-1])
                some, own = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
                place = rare[some]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts[place])), pa.array(pairs[some].view(np.int64)), pa.array(before[some].view(np.int64), mask=first[place]),
                     pa.array(hashes[place].view(np.int64)), pa.array(own, pa.int64())],
                    ["id", "pair", "before", "after", "own"],
                )

    found = materialize(docs.mapInArrow(explode, f"id {kind}, pair bigint, before bigint, after bigint, own bigint"), "rare-pairs")
    counts = found.groupBy("pair").agg(F.min("before").alias("before"), F.min("after").alias("after"), F.sum("own").alias("times"))
    counts = counts.join(words.select(F.col("word").alias("after"), F.col("uses").alias("n_after")), "after")
    counts = counts.join(words.select(F.col("word").alias("before"), F.col("uses").alias("n_before")), "before", "left")
    pairs = found.select("id", "pair", "own").join(counts.select("pair", "times", "n_before", "n_after"), "pair")
    alone = F.greatest(F.col("n_after") - F.col("own"), F.lit(0.5)) / max(total, 1)
    followed = (F.col("times") - F.col("own")) / F.greatest(F.col("n_before") - F.col("own"), F.lit(1))
    share = F.when(F.col("n_before").isNull(), alone).when(F.col("times") > F.col("own"), followed).otherwise(BACKOFF * alone)
    return pairs.select("id", F.lit(0).cast("bigint").alias("n_words"), (F.col("own") * F.log(share)).alias("score"))


def score_fluency(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", numbered: int = NUMBERED) -> DataFrame:
    """Score every document by how well the rest of the corpus predicts its word pairs.

    Each word scores the share of its predecessor's uses that it follows, or
    ``BACKOFF`` times its own share of all words where no other text has the pair. A text's
    first word scores its share of all words. Uses by the document itself don't count.
    Words are lower-cased (A-Z) and cut at white space. ``numbered`` (``NUMBERED`` at most)
    only decides which words are joined; it changes no score.

    Returns one row per id: the id, ``n_words``, ``log_score`` (the sum of log scores) and
    ``mean_score`` (per word; null without words). Null and empty texts have no words; the
    scores of rows that share an id are added up. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    context = docs.sparkSession.sparkContext
    words = count_words(docs)
    vocabulary = number_words(words, min(numbered, NUMBERED))
    shared = context.broadcast(vocabulary)

    def frequent_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ranks = shared.value.ranks
        for _, numbers, bounds in shared.value.blocks(batch.column(0)):
            inside = np.ones(len(numbers), bool)
            inside[bounds[:-1][np.diff(bounds) > 0]] = False
            rank = np.where(numbers > 0, ranks[numbers], FREQUENT).astype(np.int64)
            both = inside[1:] & (rank[1:] < FREQUENT) & (rank[:-1] < FREQUENT)
            yield rank[:-1][both] * FREQUENT + rank[1:][both]

    table = context.broadcast(sum_counters(docs.select("text"), frequent_pairs, FREQUENT * FREQUENT))
    parts = max(LEAST_PARTS, vocabulary.total // PART_PAIRS)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            sums, sizes = [np.empty(0)], [np.empty(0, np.int64)]
            for _, numbers, bounds in model.blocks(batch.column(1)):
                texts, before, after, times = _pairs(numbers, bounds)
                both = np.maximum(model.ranks[before], model.ranks[after]) < FREQUENT
                texts, before, after, times = texts[both], before[both], after[both], times[both]
                together = table.value[model.ranks[before].astype(np.int64) * FREQUENT + model.ranks[after]]
                total = np.bincount(texts, model.score(before, after, together, times) * times, len(bounds) - 1).astype(float)
                some = np.flatnonzero(np.diff(bounds) > 0)
                some = some[numbers[bounds[some]] > 0]
                total[some] += np.log(model.alone(numbers[bounds[some]], np.ones(len(some))))
                sums.append(total), sizes.append(np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums))], ["id", "n_words", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    frequent = docs.mapInArrow(score_frequent, f"id {kind}, n_words bigint, score double")

    def deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, names = shared.value, ["part", "ids", "sizes", "pairs", "times"]
        for batch in batches:
            row = 0
            for _, numbers, bounds in model.blocks(batch.column(1)):
                ids = batch.column(0).slice(row, len(bounds) - 1)
                row += len(bounds) - 1
                texts, before, after, times = _pairs(numbers, bounds)
                rest = np.maximum(model.ranks[before], model.ranks[after]) == FREQUENT
                texts, pairs, times = texts[rest], (before[rest] << 21) | after[rest], times[rest]
                part = (mix(pairs.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for number in np.flatnonzero(np.diff(cuts)):
                    some = order[cuts[number] : cuts[number + 1]]
                    owners, sizes = np.unique(texts[some], return_counts=True)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number], pa.int32()), pa.array([ids.take(pa.array(owners)).to_pylist()], pa.list_(ids.type)),
                        pa.array([sizes], pa.list_(pa.int32())), pa.array([pairs[some]], pa.list_(pa.int64())), pa.array([times[some]], pa.list_(pa.int32())),
                    ], names)

    def score_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches)).combine_chunks()
        ids = held["ids"].combine_chunks().flatten()
        sizes, pairs, times = (np.asarray(held[name].combine_chunks().flatten()).astype(np.int64) for name in ("sizes", "pairs", "times"))
        _, inverse = np.unique(pairs, return_inverse=True)
        together = np.bincount(inverse, times)[inverse]
        scores = shared.value.score(pairs >> 21, pairs & 0x1FFFFF, together, times) * times
        sums = np.add.reduceat(scores, np.cumsum(sizes) - sizes)
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.zeros(len(sums), np.int64)), pa.array(sums)], ["id", "n_words", "score"])

    dealt = docs.mapInArrow(deal_out, f"part int, ids array<{kind}>, sizes array<int>, pairs array<bigint>, times array<int>")
    packed = dealt.groupBy("part").applyInArrow(score_part, f"id {kind}, n_words bigint, score double")
    scores = frequent.unionByName(packed).unionByName(_joined_scores(docs, words, shared, vocabulary.total))
    result = scores.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
    return result.select(F.col("id").alias(id_column), "n_words", "log_score", F.expr("log_score / nullif(n_words, 0)").alias("mean_score"))
