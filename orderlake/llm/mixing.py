"""Mixing sources to target weights by systematic sampling.

A source's documents stand in one row, and each expects the same number of copies: the
source's target over its size.  The running sum of expected copies starts at one random
offset, and a document is taken once for each whole number that the sum crosses with it.
Documents stand in order of size, so a source misses its target by less than its longest
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.llm.numbering import numbered
from orderlake.llm.working import written


def word_count(text_col: str):
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source with source_size and weight.

    The targets share the size of all sources by weight.  None exceeds ``max_repeats`` times
    its source's size; what is over goes to the others by weight, until none is above.
    """
    most = F.col("source_size") * max_repeats
    full, n_full, per_weight = F.lit(False), -1, 0.0
    while True:
        state = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, most)).alias("stopped"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
                            F.count_if(full).alias("n_full")).first()
        if state["n_full"] == n_full or not state["weight"]:
            return sources.withColumn("target", F.least(F.col("weight") * per_weight, most.cast("double")))
        n_full = state["n_full"]
        per_weight = (state["total"] - (state["stopped"] or 0)) / state["weight"]
        full = F.col("weight") * per_weight > most


def _copies(docs: DataFrame, weights: DataFrame, kept: list[str], source_col: str, size, max_repeats: int,
            seed: int) -> DataFrame:
    """doc (a struct of the ``kept`` columns), source, size, source_size, target, copies."""
    rows = written(docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"), docs[source_col].alias("source"),
                               size.alias("size")), "sized-documents")
    tie = F.xxhash64(F.lit(seed), "doc")
    placed = numbered(rows.withColumn("tie", tie), F.asc_nulls_last("source"), "size", "tie").drop("tie")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    weighted = weights.select(F.col("source").alias("named"), "weight")
    sources = written(sizes.join(weighted, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
                      .withColumn("weight", F.coalesce("weight", F.lit(0))), "sources")
    targets = (source_targets(sources, max_repeats)
               .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
               .withColumn("offset", (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20))
               .select(F.col("source").alias("of"), "source_size", "target", "rate", "offset", "first"))
    at = F.col("place") - F.col("first")
    crossed = F.floor(F.col("rate") * (at + 1) + F.col("offset")) - F.floor(F.col("rate") * at + F.col("offset"))
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "source", "size", "source_size", "target",
                    F.least(crossed, F.lit(max_repeats)).cast("int").alias("copies")))


def source_mix(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0, id_col: str = "doc_id",
               source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``weights`` has one row per source: source, weight.  Sizes count words, and all targets
    together are as large as all documents.  A null source is a source of its own; a source
    without a weight is not taken.  A null or empty text has size 0.  Repeated rows are
    sampled one by one.  Equal input and seed give an equal mix.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    planned = _copies(docs, weights, [id_col], source_col, word_count(text_col), max_repeats, seed)
    return planned.select(F.col(f"doc.{id_col}").alias("doc_id"), "source", "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0, source_col: str = "source",
          text_col: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    planned = _copies(docs, weights, docs.columns, source_col, word_count(text_col), max_repeats, seed)
    return (planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))
