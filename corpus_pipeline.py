"""Clean a document corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
columns of ``documents``; the last one adds their tokens. ``run`` writes every stage as
Parquet and reads it back, so a failure costs one stage, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.boilerplate import remove_boilerplate
from voxtally.llm.bpe import encode_texts
from voxtally.llm.decontaminate import find_contamination
from voxtally.llm.jobs import read_table, toxicity_model, word_vocabulary
from voxtally.llm.near_duplicates import near_duplicates
from voxtally.llm.toxicity import score_toxicity
from voxtally.sources.storage import intermediates_removed, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model holds for toxic."""
    model = toxicity_model(docs, read_table(spark, tables, "labels"))
    scored = score_toxicity(docs, model, score_column="toxicity_score")
    return scored.where("toxicity_score < 0.5").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines shared by many sites; ``n_chars`` follows the new text."""
    cleaned = remove_boilerplate(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal ones."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = find_contamination(docs, read_table(spark, tables, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each document's token ids and the text they decode to."""
    return encode_texts(docs, word_vocabulary(), decoded_column="decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediates_removed(spark):
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
