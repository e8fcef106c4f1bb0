"""Ready-made jobs over a folder of delivered tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.llm.decontamination import find_contamination
from trendhouse.llm.exact_duplicates import exact_duplicates
from trendhouse.llm.language_id import identify_language, train_language_models
from trendhouse.llm.line_dedup import deduplicate_lines
from trendhouse.llm.packing import pack, token_pieces
from trendhouse.llm.pseudonyms import pseudonymize
from trendhouse.llm.repeats import remove_repeats
from trendhouse.llm.similar_documents import similar_documents
from trendhouse.llm.token_alignment import align_tokens, score_links
from trendhouse.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from trendhouse.llm.url_filter import Rule, judge_urls
from trendhouse.operators.materialize import materialize

SITE_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder`` (``$TOKENIZER_DIR`` if none is given)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document belongs to a fold, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items found in it."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    pieces = materialize(token_pieces(table(spark, data_dir, "documents"), word_vocabulary()), "token-pieces")
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
    return packed.withColumn("length", F.col("length").cast("long"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules."""
    return judge_urls(table(spark, data_dir, "pages"), SITE_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out to measure it."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of the documents is held out to measure it."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    found = identify_language(docs, train_language_models(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score",
                        "cross_entropy", "rejected")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are long repeats, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, by the secret in the setting ``trendhouse.pseudonym.key``.

    Without that setting each run makes a secret of its own, and nobody can undo its pseudonyms.
    """
    key = spark.conf.get("trendhouse.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymize(table(spark, data_dir, "documents"), key)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), words=3, percent=90)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with only the first of equal or similar lines left."""
    return deduplicate_lines(table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How well the tokens of two public vocabularies fit each other in each document.

    The vocabularies are in ``folder`` (``$TOKENIZER_DIR`` if none is given).
    """
    files = Path(folder or os.environ["TOKENIZER_DIR"])
    aligned = align_tokens(table(spark, data_dir, "documents"), (files / "byte_bpe_50k.json").read_text(encoding="utf-8"),
                           (files / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))
