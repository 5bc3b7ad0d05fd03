"""The corpus queries: each takes a SparkSession and the folder of the corpus tables.

They apply one operator of this package, with production settings, to every row and every
whole text of `documents.parquet`, and return one row per document.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import fingerprints, language, personal_data, secrets, sentencepiece_tokens, token_store, toxicity
from transitlake.llm.decontamination import find_contamination
from transitlake.llm.licenses import license_templates, scan_licenses
from transitlake.llm.near_duplicates import group_near_duplicates
from transitlake.llm.periodic_runs import add_periodic_runs
from transitlake.llm.similar_vectors import group_similar_vectors
from transitlake.llm.tokenizer_alignment import align_tokenizers
from transitlake.plans.workspace import new_folder
from transitlake.sources.tables import read_source


def _remainder(n: int) -> Column:
    """A document's part of `n`, by the checksum of its id; 1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(1))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items, and which items."""
    found = find_contamination(read_source(spark, root, "documents"), read_source(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the places of license names and the labels of all license notices."""
    found = scan_licenses(read_source(spark, root, "documents"), license_templates(spark))
    named = F.filter("notices", lambda n: n["exact"])
    starts = F.transform(named, lambda n: n["first_word"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its language as its text shows; a quarter of the ids is never learned from."""
    docs = read_source(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", _remainder(4) == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its toxicity and offending sentences; a fifth of the ids is never learned from."""
    docs = read_source(spark, root, "documents").select("doc_id", "text").withColumn("held_out", _remainder(5) == 0)
    model = toxicity.train(docs.where(~F.col("held_out")), read_source(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def _listed(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document, how many spans of each of the plain `kinds`, their digest, and all spans."""
    found_kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    plain = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets in it and where they are."""
    found = secrets.scan_secrets(read_source(spark, root, "documents").select("doc_id", "text"))
    return _span_report(found, "secrets", ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the personal data in it and where it is, disguised or not."""
    found = personal_data.scan_personal_data(read_source(spark, root, "documents").select("doc_id", "text"))
    return _span_report(found, "personal_data", ("email", "ip", "card", "phone"))


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its fingerprint, and how like it an edited text and the next text are."""
    found = fingerprints.compare_with_next(read_source(spark, root, "documents"))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def tokenizer_file(name: str) -> Path:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents' token ids, read them back, and sum up each document's."""
    folder = new_folder(spark, "token-ids")
    definition = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    token_store.write_store(read_source(spark, root, "documents"), folder, definition, end_id=2)
    return token_store.checksums(token_store.read_store(spark, folder)).withColumnRenamed("n_ids", "n_tokens")


def sentencepiece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SentencePiece ids, and whether they decode to the text and equal the original's."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    return sentencepiece_tokens.encode_documents(docs, model).select("doc_id", F.size("ids").alias("n_ids"), "ids", "round_trip", "parity")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its group of near copies at a likeness of 0.85, and whether it stays."""
    found = group_near_duplicates(read_source(spark, root, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs: how many, the one that repeats most often, and digests of all and of what is left."""
    repeats = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]  # negative if `a` repeats more often
    by_strength = lambda a, b: F.signum(F.coalesce(F.nullif(repeats(a, b), F.lit(0)), a["start"] - b["start"], F.lit(0))).cast("int")
    best = F.get(F.array_sort("runs", by_strength), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = add_periodic_runs(docs.select("doc_id", "text")).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per vector of `embeddings`, its links to others of its label at a cosine of 0.98, its group, and whether it stays."""
    found = group_similar_vectors(read_source(spark, root, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how its tokens under two tokenizers overlap, and how usual its pairs are in all documents."""
    definition = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    found = align_tokenizers(spark, read_source(spark, root, "documents"), definition, model)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
