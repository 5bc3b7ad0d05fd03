"""Prepare a corpus for training: stages that each read what the one before them kept.

    from corpus_pipeline import run
    tokens = run(spark, "/folder/with/documents.parquet")

The folder also holds `labels.parquet` and `benchmark.parquet`. Each stage's result is
stored as Parquet in the session's shared checkpoint folder before the next stage reads it,
so an executor that is lost costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import sentencepiece_tokens, toxicity
from transitlake.llm.decontamination import find_contamination
from transitlake.llm.near_duplicates import group_near_duplicates
from transitlake.llm.personal_data import redact_personal_data
from transitlake.llm.queries import tokenizer_file
from transitlake.llm.rows import packed, unpacked
from transitlake.llm.words import join_documents
from transitlake.plans.workspace import new_folder
from transitlake.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic more likely than not, as the labels teach it."""
    model = toxicity.train(docs, read_source(spark, sf_dir, "labels"))
    return unpacked(toxicity.score_toxicity(packed(docs), model).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near copies.

    Rows are told apart by numbers of their own, so copies that repeat an id or have none go
    too. Rows with a NULL or empty text all stay.
    """
    folder = new_folder(spark, "numbered")  # stored, so that a row keeps its number
    packed(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), percent=80)
    placed = rows.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = placed.groupBy("component_id").agg(smallest.alias("first")).select("first.row")
    return unpacked(rows.join(kept, "row", "left_semi"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark item."""
    found = find_contamination(docs, read_source(spark, sf_dir, "benchmark")).where("n_hit > 0")
    leaked = found.select("doc_id", "text_key", F.lit(True).alias("leaked")).distinct()
    return unpacked(join_documents(packed(docs).withColumn("text_key", F.xxhash64("text")), leaked).where("leaked IS NULL"), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    hidden = redact_personal_data(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its SentencePiece ids, checked against the original library."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return sentencepiece_tokens.encode_documents(docs, model).select("doc_id", "ids", "round_trip", "parity")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return what the last one made."""
    folder = new_folder(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
