"""Exact deduplication by content-defined chunk recipes.

Two texts are equal when they are identical after deleting ASCII white space.  Each text
is read once and becomes a recipe: the ordered identifiers of its content-defined chunks.
Everything after that compares recipes, about a fiftieth of the text's size, so a long
document moves only with its row and never to be compared.

A chunk's identifier is 64 bits wide.  It is verified against the SHA-256 of all chunks
that carry it; texts with an identifier that stands for two contents are compared by the
full digests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.llm.working import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends behind a vowel and a frequent consonant, or a mark, once it has 200
# characters, and at 2,000 characters at the latest.
CHUNK = r"(?s).{200,1998}?[aeiouáéíóúäöü.,;!?][nrstlmd.]|.{1,2000}"


def text_recipes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: row, doc_id, n_chars, text_sha256, chunks (id, digest)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.regexp_replace("text", WHITE_SPACE, "").alias("bare"))
            .select("doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
                    F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("parts"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars",
                    "text_sha256",
                    F.transform("parts", lambda c: F.struct(
                        F.xxhash64(c).alias("id"),
                        F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")))


def with_verified_recipes(texts: DataFrame) -> DataFrame:
    """Adds recipe (identifiers in order) and proof (digests where identifiers clash)."""
    chunks = texts.select("row", F.explode("chunks").alias("chunk")).select("row", "chunk.*")
    clashes = (chunks.select("id", "digest").distinct()
               .groupBy("id").count().where("count > 1").select("id"))
    doubtful = (chunks.join(clashes, "id", "left_semi")
                .select("row").distinct().withColumn("doubtful", F.lit(True)))
    return (texts.join(doubtful, "row", "left")
            .withColumn("recipe", F.col("chunks.id"))
            .withColumn("proof", F.when(F.col("doubtful"), F.col("chunks.digest"))
                        .otherwise(F.array().cast("array<binary>")))
            .drop("doubtful", "chunks"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.  The
    longest original text stays (in characters), then the smallest id.  A null text counts
    as empty, and all empty texts are equal.  Where a whole row is repeated, one of the
    repeats is kept.  Other columns of ``docs`` are ignored, whatever their names.
    An empty table gives an empty result.
    """
    texts = written(text_recipes(docs, id_col, text_col), "text-recipes")
    keyed = with_verified_recipes(texts)
    groups = (keyed.groupBy("recipe", "proof")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "row")).alias("stays")))
    return (keyed.join(groups, ["recipe", "proof"])
            .select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is the one kept of its group; columns unchanged.

    Rows that share an id stay or go together.
    """
    copies = exact_copies(docs, id_col, text_col)
    gone = copies.groupBy("doc_id").agg(F.max("kept").alias("any_kept")).where(~F.col("any_kept"))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["doc_id"]), "left_anti")
