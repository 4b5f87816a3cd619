"""Each corpus operator applied to a folder of tables, with the settings it would run with.

Every function takes (spark, inputs_dir), reads whole tables of that folder
and returns one DataFrame. Vocabulary files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontaminate import find_items
from .language_id import identify_languages, language_samples
from .merge_dropout import decode_pieces, encode_texts
from .page_text import extract_main_text
from .secret_scan import find_secrets, label_credentials
from .simhash import near_duplicates
from .suffix_dedup import remove_repeats
from .syncmers import fingerprint_edits
from .texts import documents
from .token_counts import count_tokens
from .toxicity import ToxicityModel, learn_toxicity, score_toxicity


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id: str, folds: int) -> Column:
    """The fold that a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def document_fingerprints(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and of an edited copy, and how alike these and the next document are."""
    return fingerprint_edits(documents(spark, inputs_dir))


def passage_dedup(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes or more that an earlier one has."""
    return remove_repeats(documents(spark, inputs_dir))


def similar_documents(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the smallest id that links of four bits or fewer lead to."""
    found = near_duplicates(documents(spark, inputs_dir), words=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = documents(spark, inputs_dir)
    found = find_secrets(docs, label_credentials(docs))
    sure = F.filter("secrets", lambda s: s["kind"] != "format")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The language of every document; one fold in four is held out from the language samples."""
    docs = documents(spark, inputs_dir)
    held_out = fold("doc_id", 4) == 2
    samples = language_samples(docs.where(~held_out), "text", "lang")
    found = identify_languages(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), F.col("margin").alias("score"), "language")


def benchmark_leaks(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds four fifths of the shingles or more."""
    return find_items(documents(spark, inputs_dir), spark.read.parquet(f"{inputs_dir}/benchmark.parquet"))


def sampled_labels(labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` ids of each label, spread evenly by hash; each task passes on its own first ones only."""
    first = lambda label: labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return first(0).unionByName(first(1))


def toxicity_model(spark: SparkSession, inputs_dir: str, rows: int = 3000) -> ToxicityModel:
    """The toxicity model of a folder's labels; one fold in five is held out.

    Label rows are sampled first: at most ``rows`` ids of each label, so they
    can be sent to the documents rather than these to them. All of them are
    counted, so that a score means the same however few are sampled.
    """
    labels = spark.read.parquet(f"{inputs_dir}/labels.parquet").where(fold("doc_id", 5) != 0).where(F.col("toxic").isin(0, 1))
    totals = dict(labels.groupBy(F.col("toxic").cast("int")).count().collect())
    picked = sampled_labels(labels, rows)
    return learn_toxicity(documents(spark, inputs_dir).select("doc_id", "text").join(F.broadcast(picked), "doc_id"), rows, totals=totals)


def document_toxicity(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document's toxicity score, with the words that cause it."""
    scored = score_toxicity(documents(spark, inputs_dir), toxicity_model(spark, inputs_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def sampled_pieces(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document encoded with merge-dropout and decoded again; ``lossless`` tells whether the text came back."""
    docs = documents(spark, inputs_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = vocabulary("piece_bpe_32k.model")
    encoded = encode_texts(docs.withColumn("was", F.sha2("text", 256)), model, dropout=0.1, seed=42, keep=["doc_id", "was"])
    decoded = decode_pieces(encoded, model, keep=["doc_id", "was", "n_pieces", "pieces"])
    return decoded.select("doc_id", F.length("text").alias("n_chars"), "n_pieces", "pieces", (F.sha2("text", 256) == F.col("was")).alias("lossless"))


def document_tokens(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return count_tokens(documents(spark, inputs_dir), vocabulary("byte_bpe_50k.json"))


def page_text(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{inputs_dir}/pages.parquet"))
