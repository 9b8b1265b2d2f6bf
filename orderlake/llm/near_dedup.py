"""Near-duplicate documents by order MinHash and banded alignment.

A document's five-word shingles are labelled with their occurrence, so a repeated shingle
counts as often as it stands there.  Each sketch samples the shingles with the least hashes
and keeps them in text order: documents agree on it when they share the shingles and their
order.  Longer texts have more and larger samples, so that a passage which many texts share
does not bring them together.  Documents that agree on a sketch meet in a bucket, and two are linked where
their alignment keeps 0.8 of all shingles.  One pivot for each bucket finds most classes, and
other pivots join the classes of buckets that still hold several.  Documents of buckets that
hold several even then meet again by their rarest shingles, which misses no link between them
and splits the texts of a common passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlake.llm.word_hashes import HashedWords, mixed, slices
from orderlake.llm.working import use_small_batches, written
from orderlake.operators.components import connected_components

SHINGLE_WORDS = 5
# Texts of so many shingles, up to so many, have so many sketches of so many shingles.  Texts
# alike at 0.8 differ in length by a quarter at most, so they have a family in common.
FAMILIES = ((1, 64, 16, 3), (48, 1 << 62, 32, 8))
# Buckets with several classes get so many further pivots before all of their documents are
# compared.  The classes do not depend on it: more pivots leave fewer pairs for the end.
MORE_PIVOTS = 3
# Documents are marked by a bit at one of so many places.
PLACES = 1 << 25
# The documents of a frequent shingle are dealt into parts of about so many.
PART_SIZE = 250
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
_FACTORS = mixed(np.arange(1, max(f[2] for f in FAMILIES) + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the word hashes and the hashes of its occurrence-labelled shingles, in order."""
    for begin, end in slices(texts):
        words = HashedWords(texts[begin:end], _WORDS)
        h = words.hashes()
        joined = np.zeros(max(0, len(h) - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + h[i:i + len(joined)]
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            own = mixed(joined[first:max(first, last - SHINGLE_WORDS + 1)])
            order = np.argsort(own, kind="stable")
            ranked = own[order]
            new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(own) else np.zeros(0, bool)
            if not new.all():
                at = np.arange(len(own))
                own[order] += (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
                own = mixed(own)
            yield h[first:last], own


def order_sketches(own: np.ndarray) -> np.ndarray:
    """A key per sketch from its least shingles in text order; none without shingles."""
    keys = [_sketches(own, sketches, sampled) for least, below, sketches, sampled in FAMILIES if least <= len(own) < below]
    return np.concatenate([np.zeros(0, np.int64), *keys])


def _sketches(own: np.ndarray, sketches: int, most: int) -> np.ndarray:
    n = min(most, len(own))
    sampled = np.empty((n, sketches), np.uint64)
    for i, factor in enumerate(_FACTORS[:sketches]):
        values = own * factor
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        least = np.argpartition(values, n - 1)[:n] if len(own) > n else np.arange(n)
        sampled[:, i] = own[np.sort(least)]
    keys = np.arange(sketches, dtype=np.uint64) + np.uint64(most << 32)
    for row in sampled:
        keys = mixed(keys * _FACTORS[:sketches] ^ row)
    return keys.view(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that a banded alignment of two texts keeps, over all that either has.

    Texts alike at 0.8 differ in at most a fifth of the longer one, so no shingle moves
    further than that: the band.
    """
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= 0.2 * max(len(a), len(b)) + 1
    i, j = i[near], j[near]
    path = j[np.argsort(i)]
    kept = len(path)
    if kept and (np.diff(path) <= 0).any():
        from bisect import bisect_left
        ends: list[int] = []           # the least end of a rising path of each length
        for at in path.tolist():
            k = bisect_left(ends, at)
            ends[k:k + 1] = [at]
        kept = len(ends)
    return kept / max(1, len(a) + len(b) - kept)


def text_sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(hashlib.sha256(words.tobytes()).digest(), order_sketches(own), len(own))
                    for words, own in shingles([t or b"" for t in batch["text"]])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [r[0] for r in rows], "keys": [r[1] for r in rows],
                                "size": [r[2] for r in rows]})

    texts = _texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(sketch, f"doc_id {kind}, words binary, keys array<long>, size long")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose id is among ``wanted``, and a few whose ids share a place with one of those.

    The marks are small, 4 MB at most, and go to every task, so that no text has to be shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    marks = (wanted.select(F.bitmap_bucket_number(place).alias("range"), F.bitmap_bit_position(place).alias("bit"))
             .repartition("range").groupBy("range").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(marks), F.bitmap_bucket_number(place) == marks["range"])
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns))


def _coded(texts: DataFrame) -> DataFrame:
    """doc_id and the document's shingles in order, as 32-bit codes."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "codes": [
                own.astype(np.uint32).tobytes() for _, own in shingles([t or b"" for t in batch["text"]])]})
    return texts.mapInPandas(code, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, codes binary")


def _linked_classes(pairs: DataFrame, coded: DataFrame, similarity: float) -> DataFrame:
    """The classes (class_a, class_b) of the pairs whose alignment keeps enough for a link."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [aligned_share(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= similarity
                     for x, y in zip(batch["codes_a"], batch["codes_b"])]
            yield batch.loc[np.array(alike, bool), ["class_a", "class_b"]]

    both = (pairs.join(coded.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a")), "a")
            .join(coded.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b")), "b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("class_a", "class_b", "codes_a", "codes_b").mapInPandas(align, f"class_a {kind}, class_b {kind}")


def _pairs(left: DataFrame, right: DataFrame, on: list[str], similarity: float) -> DataFrame:
    """Pairs of documents of different classes that meet and may be alike.

    ``most`` is the most shingles that a document can share with one it meets here.
    """
    row = F.struct("doc_id", "class_id", "size", "most")
    x, y = F.col("x"), F.col("y")
    # Texts alike share at least similarity / (1 + similarity) of all their shingles together.
    enough = (1 + similarity) * F.least(x["most"], y["most"]) >= similarity * (x["size"] + y["size"]) - 1e-6
    met = (left.select(*on, row.alias("x")).join(right.select(*on, row.alias("y")), on)
           .where((x["class_id"] != y["class_id"]) & enough))
    return (met.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
            .select(x["doc_id"].alias("a"), y["doc_id"].alias("b"), x["class_id"].alias("class_a"), y["class_id"].alias("class_b"))
            .distinct())


def _pivot_pairs(buckets: DataFrame, similarity: float) -> DataFrame:
    """Every document with the pivot of each of its buckets, the document of the least hash."""
    rows = buckets.select("key", "doc_id", F.col("doc_id").alias("class_id"), "size", F.col("size").alias("most"))
    return _pairs(_pivots(rows, F.xxhash64("doc_id"), "key"), rows, ["key"], similarity)


def _more_pivot_pairs(unsettled: DataFrame, similarity: float) -> DataFrame:
    """Every document with further pivots of its buckets, which differ from bucket to bucket."""
    rows = unsettled.select("key", "doc_id", "class_id", "size", F.col("size").alias("most"))
    dealt = rows.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(MORE_PIVOTS))))
    return _pairs(_pivots(dealt, F.xxhash64("doc_id", "key", "turn"), "key", "turn"), rows, ["key"], similarity)


def _pivots(rows: DataFrame, order: Column, *group: str) -> DataFrame:
    row = F.struct("doc_id", "class_id", "size", "most")
    return rows.groupBy(*group).agg(F.min_by(row, F.struct(order, "doc_id")).alias("pivot")).select("key", "pivot.*")


def _unsettled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """key, doc_id, class_id and size of the documents in buckets that hold more than one class.

    Buckets of two are settled: one of the two was the pivot.
    """
    classed = (buckets.where("n > 2").join(labels, "doc_id", "left")
               .select("key", "doc_id", "size", F.coalesce("component", "doc_id").alias("class_id")))
    several = classed.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
    return classed.join(several, "key", "left_semi")


def _with_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The classes once ``links`` between them count too."""
    # Earlier classes come as stars, so only the new links take steps to settle.
    stars = labels.select(F.col("doc_id").alias("class_a"), F.col("component").alias("class_b"))
    return written(connected_components(links.unionByName(stars)).withColumnRenamed("node", "doc_id"), "classes")


def _rare_shingles(docs: DataFrame, coded: DataFrame, similarity: float) -> DataFrame:
    """Each document's rarest shingles, as many as it needs to meet all that are alike.

    With all shingles in one order, rare ones first, two texts share none before the first
    that both have.  So that one has enough shingles after it in both texts, or they are not
    alike.  A passage that many texts share counts as frequent and comes last: it brings texts
    together only where they consist of little else.
    """
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(codes=[np.unique(np.frombuffer(c, np.int32)) for c in batch["codes"]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    arrays = (docs.join(coded, "doc_id").select("doc_id", "class_id", "size", "codes")
              .mapInPandas(listed, f"doc_id {kind}, class_id {kind}, size long, codes array<int>"))
    rows = written(arrays.select("doc_id", "class_id", "size", F.explode("codes").alias("code")), "shingles")
    known = rows.join(rows.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "code")
    frequent_first = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("code"))
    return known.withColumn("most", F.row_number().over(frequent_first)).where(F.col("most") >= similarity * F.col("size") - 1e-6)


def _remaining_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that share a rare shingle and may be alike.

    One of each such pair is outside the shingle's largest class, so only those documents meet
    all others.  Many documents of one shingle are dealt into parts, and those go to each part.
    """
    by_class = rare.groupBy("code", "class_id").count()
    largest = (by_class.groupBy("code").agg(F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
                                            F.ceil(F.sum("count") / PART_SIZE).alias("parts"), F.count(F.lit(1)).alias("classes"))
               .where("classes > 1"))
    met = written(rare.join(largest, "code"), "rare-shingles")
    outside = met.where("class_id <> largest").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return _pairs(outside, met.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")), ["code", "part"], similarity)


def near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Classes of near-duplicate documents: doc_id, class_id (the class's smallest id).

    Documents with the same words in the same order share a class from the start; one of
    them stands for all.  Then different texts are linked: first every document with the
    pivots of each of its buckets, then, in buckets of any size, all that are not in one class yet
    and share a shingle rare enough.

    Texts of fewer than five words are alike only when their words are equal, and texts
    without words (null, empty) are one class.  One row per input row; rows with a null id
    get a null class.  Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    sketched = written(text_sketches(docs, id_col, text_col), "order-sketches")
    stands = sketched.groupBy("words").agg(F.min("doc_id").alias("first_id"))
    distinct = written(stands.join(sketched, (stands["words"] == sketched["words"]) & (F.col("first_id") == F.col("doc_id")))
                       .select("doc_id", "keys", "size").dropDuplicates(["doc_id"]), "distinct-texts")
    rows = distinct.select("doc_id", "size", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = written(rows.join(shared, "key"), "buckets")

    coded = written(_coded(_marked(texts, buckets)), "shingle-codes")

    links = written(_linked_classes(_pivot_pairs(buckets, similarity), coded, similarity), "links")
    labels = written(connected_components(links).withColumnRenamed("node", "doc_id"), "classes")
    unsettled = written(_unsettled(buckets, labels), "unsettled")
    links = written(_linked_classes(_more_pivot_pairs(unsettled, similarity), coded, similarity).distinct(), "links")
    if not links.isEmpty():
        labels = _with_links(labels, links)
        unsettled = _unsettled(buckets, labels)

    last = unsettled.select("doc_id", "class_id", "size").distinct()
    rare = written(_rare_shingles(last, coded, similarity), "rare-shingles")
    links = written(_linked_classes(_remaining_pairs(rare, similarity), coded, similarity).distinct(), "links")
    if not links.isEmpty():
        labels = _with_links(labels, links)
    members = sketched.join(stands, "words").select(sketched["doc_id"], "first_id")
    named = labels.select(F.col("doc_id").alias("first_id"), "component")
    return (members.join(named, "first_id", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")).alias("class_id")))


def without_near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each class, the smallest id; columns unchanged."""
    copies = near_copies(docs, similarity, id_col, text_col).where("doc_id <> class_id")
    # Spark knows the size of stored ids, so few of them go to the tasks and no text is shuffled.
    gone = written(copies.select(F.col("doc_id").alias("_gone_id")), "near-copies")
    return docs.join(gone, docs[id_col] == gone["_gone_id"], "left_anti")
