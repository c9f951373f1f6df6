"""Rules that tell usable documents from junk, by their own words and by shared lines.

Short and repetitive texts fail by themselves. A page can also look fine and still hold
nothing but the menus and notices of its host, so lines that many documents of one host
share are counted across documents, removed, and the document judged by what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.llm.boilerplate import line_key
from voxtally.sources.storage import materialize

SPACE = " \t\n\x0b\x0c\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LINE_DOCUMENTS = 50
LEAST_LEFT = 0.2


def text_measures(docs: DataFrame, text_column: str) -> DataFrame:
    """Add word, symbol and repetition counts of the whole text to each row.

    Repeated words are those inside three-word windows that occur twice or more. Windows
    are hashed, and their positions put into the low bits, so that one sort per text brings
    equal windows together; a text of any length costs n log n.
    """
    bare = F.trim(F.coalesce(F.col(text_column), F.lit("")), F.lit(SPACE))
    rows = docs.withColumn("words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BETWEEN_WORDS)))
    lines = F.filter(F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1), lambda line: F.trim(line, F.lit(SPACE)) != "")
    windows = F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    rows = rows.select(
        *docs.columns,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.ceil(F.log2(F.size("words") + 1)).cast("int").alias("bits"),
        windows.alias("windows"),
    )
    placed = F.expr("sort_array(transform(windows, (h, i) -> shiftleft(shiftright(h, bits), bits) | i))")
    rows = rows.withColumn("placed", placed)
    again = F.expr("""sort_array(transform(
        filter(placed, (p, j) -> shiftright(p, bits) = shiftright(get(placed, j - 1), bits) OR shiftright(p, bits) = shiftright(get(placed, j + 1), bits)),
        p -> p - shiftleft(shiftright(p, bits), bits)))""")
    rows = rows.withColumn("again", again)
    covered = F.expr("aggregate(again, named_struct('n', 0L, 'end', 0L), (s, p) -> named_struct('n', s.n + p + 3 - greatest(s.end, p), 'end', p + 3)).n")
    return rows.withColumn("n_repeat_words", covered).drop("bits", "windows", "placed", "again")


def frequent_lines(docs: DataFrame, text_column: str, host_column: str, min_documents: int) -> DataFrame:
    """Per ``page`` (a text on a host), the characters of lines frequent on its host.

    A line is frequent when at least ``min_documents`` different texts of the host have it.
    """
    page: Column = F.xxhash64(host_column, text_column)
    split = F.transform(F.split(text_column, "\n", -1), lambda line: F.struct(line_key(line).alias("line"), F.length(line).alias("size")))
    lines = docs.where(F.col(text_column).isNotNull()).select(F.col(host_column).alias("host"), page.alias("page"), F.explode(split).alias("found"))
    lines = lines.where("found.line IS NOT NULL").groupBy("host", "page", "found.line").agg(F.max("found.size").alias("size"), F.count("*").alias("times"))
    lines = materialize(lines, "lines-by-page")
    frequent = lines.groupBy("host", "line").count().where(F.col("count") >= min_documents)
    frequent = frequent.select(F.col("host").alias("on"), F.col("line").alias("common"))
    shared = lines.join(frequent, F.col("host").eqNullSafe(F.col("on")) & (F.col("line") == F.col("common")))
    # copies of a page repeat its lines, so sizes count once
    return shared.groupBy("page").agg(F.sum("size").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))


def judge_quality(
    docs: DataFrame, text_column: str = "text", host_column: str = "source", min_documents: int = LINE_DOCUMENTS, least_left: float = LEAST_LEFT, with_text: bool = False
) -> DataFrame:
    """Add measures and a verdict to every document.

    ``base_failed`` marks texts of under 50 words or with over half their words in repeated
    windows. A document is ``kept`` unless that holds or lines frequent on its host leave
    less than ``least_left`` of its characters. ``removed_chars`` counts those lines'
    characters; with ``with_text``, ``clean_text`` is the text without them.

    Null texts count as empty and fail. Rows without a host form one of their own, copies of
    a text count as one document, and all rows and columns come back.
    """
    page = F.xxhash64(host_column, text_column)
    removed = frequent_lines(docs, text_column, host_column, min_documents).withColumnRenamed("page", "on_page")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"), page.alias("page"))
    rows = text_measures(rows, "text").drop("words").withColumn("size", F.length("text"))
    rows = rows if with_text else rows.drop("text")
    rows = rows.join(removed, F.col("page") == F.col("on_page"), "left").withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0).cast("bigint")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_chars"]
    left = F.filter(F.split("text", "\n", -1), lambda line: ~F.coalesce(F.array_contains("removed_lines", line_key(line)), F.lit(False)))
    clean = [F.array_join(left, "\n").alias("clean_text")] if with_text else []
    return rows.select(
        *(F.col("row")[name].alias(name) for name in docs.columns if name not in measures),
        *measures, *clean, failed.alias("base_failed"), (~failed & (F.col("size") - F.col("removed_chars") >= least_left * F.col("size"))).alias("kept"),
    )
