"""Jobs over a folder of corpus tables: documents, pages, benchmark, labels."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import (collocations, decontaminate, exact_dedup, mixing, near_dedup, packing, passage_dedup, pseudonyms,
                           quality, toxicity, url_filter, vector_codes)
from orderlake.llm.numbering import numbered
from orderlake.sources.tables import read_table

URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the rule that allows or blocks it."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    hits = decontaminate.benchmark_hits(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def _remainder(id_col: str, divisor: int):
    """Deals documents into folds that depend on nothing but their id."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good text; a quarter of the labels is held out."""
    labels = read_table(spark, folder, "labels").where(_remainder("doc_id", 4) != 2)
    scores = quality.quality_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_remainder("doc_id", 5) != 0)
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxic").alias("toxic_for_its_language"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_dedup.near_copies(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document keeps once repeated passages of 20 words are gone."""
    kept = passage_dedup.without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    The key is the session's ``spark.orderlake.pseudonymKey``; set a secret one to keep
    pseudonyms from being traced back.
    """
    key = spark.conf.get("spark.orderlake.pseudonymKey", "orderlake")
    return pseudonyms.pseudonymised(read_table(spark, folder, "documents"), key)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document; sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents")
    sources = numbered(docs.select("source").distinct(), F.asc_nulls_last("source"))
    weights = sources.select("source", (F.col("place") % 3 + 1).alias("weight"))
    return mixing.source_mix(docs, weights).select("doc_id", "size", "source_size", "target",
                                                   (F.col("copies") * F.col("size")).alias("taken"), "copies")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases."""
    phrases = collocations.collocations(read_table(spark, folder, "documents"))
    return collocations.ranked(phrases, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four one-byte codes, with its error and that of all vectors of its label."""
    coded, books = vector_codes.compressed(read_table(spark, folder, "embeddings"), keep=("label",))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = coded.select("row.vec_id", "row.label", code.alias("code"), error.alias("error"))
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.flat())).encode()).hexdigest()
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
