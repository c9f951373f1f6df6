"""Find benchmark passages in documents with an Aho-Corasick automaton.

Benchmark items are cut into windows of consecutive words. One automaton holds every
window, so each text is scanned once, however many windows there are. Texts are compared
by their words alone (lower-cased A-Z; ASCII punctuation and white space separate), and
hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.sources.storage import materialize

WINDOW_WORDS = 13
AUTOMATON_BYTES = 16 << 20
"""Window text per automaton; a larger benchmark is scanned for in several passes."""

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def benchmark_windows(items: DataFrame, words: int) -> DataFrame:
    """Distinct windows of the items: ``window`` and the sorted ``items`` that contain it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, windows = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = _words(text.as_py())
                for at in range(min(len(found), 1) if len(found) < words else len(found) - words + 1):
                    names.append(name)
                    windows.append(b" ".join(found[at : at + words]))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(windows, pa.binary())], ["item", "window"])

    return items.mapInArrow(cut, "item string, window binary").groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def _automaton(windows: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, items in windows:
        automaton.add_word(f" {window.decode('latin-1')} ", (len(window) + 2, items))
    automaton.make_automaton()
    return automaton


def _scan(docs: DataFrame, windows: list[tuple[bytes, list[str]]]) -> DataFrame:
    """Per document: its number of words, the hit word ranges and the items found."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value) if shared.value else None
        for batch in batches:
            counts, ranges, spans, items = [], [], [], []
            for text in batch.column(1):
                text = text.as_py()
                words = _words(text)
                counts.append(len(words))
                plain = f" {b' '.join(words).decode('latin-1')} "
                hits = [(end + 1 - length, end, names) for end, (length, names) in automaton.iter(plain)] if automaton else []
                runs = _merged(plain, hits)
                ranges.append([{"first": a, "last": b} for a, b in runs])
                spans.append(_original_spans(text, runs))
                items.append(sorted({name for _, _, names in hits for name in names}))
            pair = lambda a, b: pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ranges, pair("first", "last")), pa.array(spans, pair("start", "end")), pa.array(items, pa.list_(pa.string()))],
                ["row", "n_words", "ranges", "spans", "items"],
            )

    kind = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(
        scan, f"row {kind}, n_words bigint, ranges array<struct<first:bigint,last:bigint>>, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    )


def _merged(plain: str, hits: list[tuple[int, int, list[str]]]) -> list[tuple[int, int]]:
    """Hit character ranges of the normalized text as disjoint ranges of word numbers."""
    runs: list[list[int]] = []
    for start, end, _ in sorted(hits, key=lambda hit: hit[:2]):
        if runs and start < runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    result, word, seen = [], 0, 0
    for start, end in runs:
        word += plain.count(" ", seen, start)
        last = word + plain.count(" ", start + 1, end)
        result.append((word, last))
        seen, word = end, last + 1
    return result


def _original_spans(text: str | None, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of ranges of word numbers."""
    if not runs:
        return []
    words = [match.span() for match in _WORD.finditer(text)]
    return [{"start": words[first][0], "end": words[last][1]} for first, last in runs]


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", window_words: int = WINDOW_WORDS, min_share: int = 20,
) -> DataFrame:
    """Mark the words of documents that occur in a window of a benchmark item.

    A window is ``window_words`` consecutive words of an item, or all of a shorter one. A
    document is contaminated when at least one in ``min_share`` of its words is hit.

    Returns one row per input row: the id column, ``n_words``, ``n_hit``, ``spans`` (hit
    character ranges of the original text, end exclusive), ``items`` (sorted ids, as
    strings, of the items found) and ``contaminated``. Null and wordless texts have no
    words and no hits; null or wordless items are never found, and an item without an id
    marks words but isn't listed. Repeated rows are judged alike; other columns are ignored.
    """
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    windows = materialize(benchmark_windows(items, window_words), "benchmark-windows")
    total = windows.agg(F.sum(F.length("window") + 2)).first()[0] or 0
    passes = -(-total // AUTOMATON_BYTES) or 1
    docs = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    part = F.pmod(F.xxhash64("window"), F.lit(passes))

    def windows_of(number: int) -> list[tuple[bytes, list[str]]]:
        rows = windows.where(part == number) if passes > 1 else windows
        return [(bytes(row["window"]), row["items"]) for row in rows.collect()]

    if passes == 1:
        found = _scan(docs, windows_of(0))
    else:
        found = _in_passes(docs, windows_of, passes)
    n_hit = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    found = found.select(F.col("row").alias(id_column), "n_words", n_hit.alias("n_hit"), "spans", "items")
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 AND {min_share} * n_hit >= n_words"))


def _in_passes(docs: DataFrame, windows_of, passes: int) -> DataFrame:
    """Scan for one part of the windows after another and unite each document's hits."""
    keyed = materialize(docs.withColumn("key", F.monotonically_increasing_id()), "numbered-documents")
    texts = keyed.select(F.struct("key", "row").alias("row"), "text")
    parts = [materialize(_scan(texts, windows_of(number)), "hits") for number in range(passes)]
    every = parts[0]
    for found in parts[1:]:
        every = every.unionByName(found)
    grouped = every.groupBy("row").agg(
        F.first("n_words").alias("n_words"),
        *(F.array_sort(F.flatten(F.collect_list(name))).alias(name) for name in ("ranges", "spans")),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return grouped.select(F.col("row.row").alias("row"), "n_words", _united("ranges", "first", "last").alias("ranges"), _united("spans", "start", "end").alias("spans"), "items")


def _united(column: str, low: str, high: str) -> F.Column:
    """Join overlapping ranges of a sorted array column."""

    def add(done, item):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last[low].alias(low), F.greatest(last[high], item[high]).alias(high))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (item[low] <= last[high]), joined).otherwise(F.concat(done, F.array(item)))

    empty = F.slice(F.col(column), 1, 0)
    return F.aggregate(column, empty, add)
