"""Turn raw documents into a tokenized training corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and
read again for the next stage. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.byte_bpe import encode_text
from tripflow.llm.line_rules import WORD, measure_lines
from tripflow.llm.prefilter import Prefilter
from tripflow.llm.secrets import find_secrets, redacted
from tripflow.llm.shingle_join import similar_sets
from tripflow.llm.source_mix import in_training_order, mix_sources
from tripflow.scratch import fresh_path, stored

NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, and only ``columns``."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out bad lines, and documents that fail the quality rules."""
    measured = measure_lines(docs, into="_quality").filter("_quality.kept")
    return with_text(measured, F.col("_quality.cleaned"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id."""
    classes = similar_sets(docs, words=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)
    # Most documents are alone with their id and stay; only the others are moved to decide on them.
    stays = F.bool_or(F.expr("doc_id <=> component_id")).alias("_stays")
    doubtful = (
        classes.groupBy(F.col("doc_id").alias("_id")).agg(stays, F.count("*").alias("_n"))
        .filter("_n > 1 OR NOT _stays").drop("_n").transform(stored)
    )
    marked = docs.withColumn("_doubtful", Prefilter(doubtful.select(F.xxhash64("_id"))).may_have(F.xxhash64("doc_id")))
    sure, rest = (marked.filter(part).drop("_doubtful") for part in ("NOT _doubtful", "_doubtful"))
    gone = doubtful.filter("NOT _stays")
    one_each = rest.join(gone, rest["doc_id"].eqNullSafe(gone["_id"]), "left_anti")
    return sure.union(one_each.dropDuplicates(["doc_id", "text"]))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every credential."""
    found = find_secrets(docs, into="_secrets")
    return with_text(found, redacted(F.col("text"), F.col("_secrets")), docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents by their source's weight, in training order."""
    mixed = mix_sources(docs, F.regexp_count("text", F.lit(WORD)), ["doc_id", "text"], into="_mix")
    return in_training_order(mixed, "_mix").select(*[F.col(f"`{c}`") for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids."""
    return encode_text(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; intermediate tables go below the checkpoint
    folder. Returns the documents of the last stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
