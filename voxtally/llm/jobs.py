"""Jobs over a folder of tables: each takes (spark, tables_folder) and returns its result."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.boilerplate import remove_boilerplate
from voxtally.llm.bpe import WordBpe, load_vocabulary
from voxtally.llm.decontaminate import find_contamination
from voxtally.llm.fluency import score_fluency
from voxtally.llm.language import learn_languages, predict_language
from voxtally.llm.manifest import dataset_manifest, fold_proof, proof_digest, record_digest
from voxtally.llm.near_duplicates import near_duplicates
from voxtally.llm.packing import pack_documents
from voxtally.llm.passages import shared_passages
from voxtally.llm.quality import judge_quality
from voxtally.llm.search import search_documents
from voxtally.llm.secrets import KINDS, find_secrets
from voxtally.llm.toxicity import FactorizationMachine, learn_toxicity, score_toxicity


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds))


def word_vocabulary() -> WordBpe:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles, with each group's smallest id."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, min_percent=90)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the number of its tokens and digests of their ids and of the decoded text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(word_vocabulary())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for ids, bounds in bpe.encode(batch.column(1)):
                for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                    counts.append(int(end - begin))
                    of_ids.append(sha256(ids[begin:end].astype("<u4")).hexdigest())
                    of_texts.append(sha256(bpe.decode(ids[begin:end]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words benchmark passages cover, and of which items."""
    found = find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn toxicity from all labels outside the held-out fifth."""
    return learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and verdict of every document; a fifth of the labels is held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, read_table(spark, tables, "labels")), score_column="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def boilerplate_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return remove_boilerplate(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return judge_quality(docs).drop("source", "text")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its credentials: counts of the known forms, their digest, and all spans."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out."""
    docs = read_table(spark, tables, "documents")
    model = learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = predict_language(docs.select("doc_id", "text"), model, score_column="score")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def fluency_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return score_fluency(read_table(spark, tables, "documents"))


def passage_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 or more words that documents share, listed for either document."""
    found = shared_passages(read_table(spark, tables, "documents"))
    sides = F.array(
        F.struct("doc_id", "start_word", "end_word", "other_id", "other_start", "other_end"),
        F.struct(
            F.col("other_id").alias("doc_id"), F.col("other_start").alias("start_word"), F.col("other_end").alias("end_word"),
            F.col("doc_id").alias("other_id"), F.col("start_word").alias("other_start"), F.col("end_word").alias("other_end"),
        ),
    )
    return found.select(F.explode(sides).alias("side"), "common_words").select("side.*", "common_words")


def manifest_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof in the dataset's manifest, checked against a copy of the documents.

    The copy stands for one that came back from elsewhere: a third of its texts have lost
    their capitals, which the check must notice.
    """
    record = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, tables, "documents").select(*record)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(fold("doc_id", 3) == 0, lowered).otherwise(F.col("text"))
    docs = docs.withColumn("received", record_digest(*[F.col(name) for name in record[:-1]], received))
    found = dataset_manifest(docs, value_columns=record, keep=["received"])
    folded = found.withColumn("folded_root", fold_proof(F.col("received"), F.col("siblings")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of up to 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        packed = pack_documents(read_table(spark, tables, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item in wording."""
    return search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
