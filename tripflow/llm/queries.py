"""One job per operator over a folder with the input tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    byte_bpe, line_rules, manifest, page_text, personal_data, phrases, repeated_text, secrets,
    shingle_join, source_mix, spans, token_counts, top_k, toxicity,
)
from tripflow.llm.personal_patterns import BASE_KINDS as PERSONAL_KINDS

#: Documents whose id has this remainder by 4 in its CRC-32 are never learned from.
HELD_OUT = 2
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def span_digest(found: DataFrame, column: str, kinds: list[str]) -> DataFrame:
    """Counts of the base ``kinds``, a hash of their spans, and all spans as text."""
    col = F.col(column)
    return found.select(
        "doc_id",
        *[spans.count(col, kind).alias(f"n_{kind}") for kind in kinds],
        sha256(spans.as_text(spans.of_kinds(col, kinds))).alias("base_sha256"),
        spans.as_text(col).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and their places."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return span_digest(secrets.find_secrets(docs), "secrets", secrets.BASE_KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and their places."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    field = personal_data.ShapeField.train(*personal_data.labelled_runs(docs))
    found = personal_data.find_personal_data(docs, field)
    return span_digest(found, "personal", PERSONAL_KINDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return shingle_join.similar_sets(table(spark, folder, "documents", "doc_id", "text"))


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document, in training order."""
    docs = table(spark, folder, "documents", "doc_id", "source", "text")
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(line_rules.WORD)).alias("words"))
    mixed = source_mix.mix_sources(sized.checkpoint(), F.col("words"), ["doc_id", "source", "words"])
    return mixed.select("doc_id", "mix.*").orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors for every hundredth vector."""
    return top_k.top_k(table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that occurred before."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return repeated_text.remove_repeats(docs).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT
    labels = table(spark, folder, "labels", "doc_id", "toxic").filter(~held_out)
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic"))
    return toxicity.score_toxicity(docs, model, into="score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of a unigram vocabulary in every document."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return token_counts.count_tokens(docs).select("doc_id", "n_tokens")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return line_rules.measure_lines(docs).select("doc_id", "quality.*").drop("cleaned")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of every document's token ids and of the bytes that they decode to."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_text(docs).drop("text"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.packed("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages", "page_id", "url", "html")
    return page_text.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def tamper_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a signed manifest of the collection, checked against copies of
    which half have lost their line breaks."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, folder, "documents", *fields)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(changed, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", manifest.leaf_digest(*map(F.col, fields)).alias("leaf"),
        manifest.leaf_digest(*map(F.col, fields[:-1]), copy).alias("copy_leaf"),
    )
    proven = manifest.prove_rows(leaves).withColumn("folded_root", manifest.fold(F.col("copy_leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases whose words keep together, for each language."""
    found = phrases.find_phrases(table(spark, folder, "documents", "lang", "text"))
    return found.withColumnRenamed("group", "lang")
