"""The corpus pipeline: from raw documents to encoded training text.

Stages run in order, each on what the one before it kept: toxic documents go,
one document of each group of near duplicates stays, documents that hold a
benchmark item go, secrets are masked, and what is left is encoded. Every
stage takes (spark, docs, sf_dir) and returns all columns of ``docs``; the last
adds the pieces. Rows without an id cannot be singled out, so the second and
third stage keep them; rows that share an id are one document to these stages and
stay or go together. Texts without words are copies of each other. An empty
table passes through empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayaudit.llm.decontaminate import find_items
from stayaudit.llm.merge_dropout import encode_texts
from stayaudit.llm.queries import toxicity_model, vocabulary
from stayaudit.llm.secret_scan import label_credentials, redact_secrets
from stayaudit.llm.simhash import near_duplicates
from stayaudit.llm.texts import documents, whole_rows
from stayaudit.llm.toxicity import score_toxicity
from stayaudit.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    return score_toxicity(whole_rows(docs), toxicity_model(spark, sf_dir), keep=["row"], text="row.text").where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    copies = near_duplicates(docs, words=4, bits=4).where("doc_id != component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark; ``n_chars`` follows the text."""
    masked = redact_secrets(whole_rows(docs), label_credentials(docs), keep=["row"], text="row.text")
    text = F.when(F.col("row.text").isNotNull(), F.col("redacted"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return masked.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their pieces, sampled by merge-dropout."""
    encoded = encode_texts(whole_rows(docs), vocabulary("piece_bpe_32k.model"), dropout=0.1, seed=42, keep=["row"], text="row.text")
    return encoded.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("pieces", "n_pieces")], "pieces", "n_pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written to the shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
