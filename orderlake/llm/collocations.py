"""Phrases whose words stand together more often than their parts would by chance.

Phrases are counted in stripes: a prefix of up to four words keys a counter of the words that
follow it.  The empty prefix holds the words themselves.  Tasks build stripes from a few
megabytes of text at a time, and Spark adds up equal entries.  The merged stripes give the
frequent phrases, the totals of their prefixes and rests, and the best count of any phrase
that extends them.

A phrase is at most as frequent as its parts.  So phrases of two words are counted only
between frequent words, and longer ones only along frequent pairs.  Tasks look these up in a
bit table of fixed size.  An infrequent part that shares a bit gets through and is counted
like the others, so the table's size changes the work and never a count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from orderlake.llm.word_hashes import mixed
from orderlake.llm.working import written

BITS = 1 << 26
# Stripes of hot prefixes are cut by next word into so many segments, by words in the prefix.
# A prefix is hot when each of its words makes up HOT_SHARE of its language.
SEGMENTS = np.array([1024, 256, 16, 4, 4], np.uint64)
HOT_SHARE = 0.001
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# What ends a word, and what ends a piece of text too.
_BETWEEN = np.isin(np.arange(256), list(b" \t.,;:!?\n\x0b\x0c\r"))
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_END = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
# ``next`` holds words joined by a space.
_STRIPES = "lang string, prefix string, segment int, next string, counts array<int>"


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def bit_places(lang: str, *hashes: np.ndarray) -> np.ndarray:
    """The place of words or of pairs of words in the bit table."""
    place = pd.util.hash_array(np.array([lang], object))
    for h in hashes:
        place = mixed(place * np.uint64(0x9E3779B97F4A7C15) + h)
    return (place % np.uint64(BITS)).astype(np.int64)


def _in(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 6] >> (places & 63) & 1).astype(bool)


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[bytes]:
    """The texts in blocks that end where a piece ends, each of ``block_bytes`` or a little more."""
    data = b"\n".join(t for t in texts.to_pylist() if t) + b"\n"
    begin = 0
    while begin < len(data):
        end = _END.search(data, min(begin + block_bytes, len(data) - 1)).end()
        yield data[begin:end].translate(_LOWER)
        begin = end


def _words(block: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of each word, the distinct words, and whether the next word is in the same piece."""
    data = np.frombuffer(block, np.uint8)
    inside = ~_BETWEEN[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    begin, end = edges[::2], edges[1::2]
    ends = np.concatenate(([0], np.cumsum(end - begin))).astype(np.int32)
    coded = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]
                                  ).dictionary_encode()
    piece = np.cumsum(_ENDS[data])[begin]
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.append(piece[1:] == piece[:-1], False)[:len(begin)]


def _stripes(lang: str, order: int, prefixes: pa.Array, hot: np.ndarray, prefix: np.ndarray, words: pa.Array,
             word: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each prefix and segment, from phrases of ``order`` words and their counts."""
    segment = np.where(hot[prefix], hashes[word] % SEGMENTS[order - 1], 0).astype(np.int32)
    by = np.lexsort((segment, prefix))
    prefix, segment, word, counts = prefix[by], segment[by], word[by], counts[by]
    new = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (segment[1:] != segment[:-1]))))
    ends = pa.array(np.append(new, len(prefix)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(new), pa.string()), prefixes.take(pa.array(prefix[new])), pa.array(segment[new]),
         pc.binary_join(pa.ListArray.from_arrays(ends, words.take(pa.array(word))), " "),
         pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))],
        ["lang", "prefix", "segment", "next", "counts"])


def block_stripes(lang: str, block: bytes, orders: range, frequent: np.ndarray | None,
                  hot: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The stripes of one block for phrases of the given numbers of words.

    ``frequent`` is the bit table of frequent words, for phrases of two, or of frequent pairs,
    for longer ones; ``hot`` is that of hot words.
    """
    number, words, joined = _words(block)
    if not len(number):
        return
    hashes = word_hashes(words)
    if orders.start == 1:
        none = pa.array([""])
        yield _stripes(lang, 1, none, np.array([True]), np.zeros(len(words), np.int64), words, np.arange(len(words)), np.bincount(number), hashes)
        return
    starts = np.flatnonzero(joined)
    if orders.start == 2:
        known = _in(frequent, bit_places(lang, hashes))
        starts = starts[known[number[starts]] & known[number[starts + 1]]]
    else:
        starts = starts[_in(frequent, bit_places(lang, hashes[number[starts]], hashes[number[starts + 1]]))]
    # Phrases of n words begin at ``starts`` and have the numbers ``phrase`` there.
    phrase, texts = number[starts], words
    all_hot = word_hot = _in(hot, bit_places(lang, hashes))
    for order in range(2, orders.stop):
        if order > 2:
            goes_on = np.flatnonzero(np.append(starts[1:] == starts[:-1] + 1, False)[:len(starts)])
            starts, phrase = starts[goes_on], phrase[goes_on]
        if not len(starts):
            return
        coded = pa.array(phrase * len(words) + number[starts + order - 1]).dictionary_encode()
        pair = coded.dictionary.to_numpy()
        prefix, word = pair // len(words), pair % len(words)
        phrase = coded.indices.to_numpy().astype(np.int64)
        if order in orders:
            yield _stripes(lang, order, texts, all_hot, prefix, words, word, np.bincount(phrase), hashes)
        all_hot = all_hot[prefix] & word_hot[word]
        texts = pc.binary_join_element_wise(texts.take(pa.array(prefix)), words.take(pa.array(word)), " ")


def phrase_counts(texts: DataFrame, orders: range, block_bytes: int, frequent: np.ndarray | None = None,
                  hot: np.ndarray | None = None) -> DataFrame:
    """lang, prefix, next, count of all phrases of ``orders`` words that can be frequent."""
    table = texts.sparkSession.sparkContext.broadcast((frequent, hot))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for block in text_blocks(batch["text"].filter(pc.equal(batch["lang"], lang)), block_bytes):
                    yield from block_stripes(lang, block, orders, *table.value)

    stripes = texts.mapInArrow(count, _STRIPES).repartition("lang", "prefix", "segment")
    return (stripes.select("lang", "prefix", "segment", F.explode(F.arrays_zip(F.split("next", " ").alias("next"), "counts")).alias("entry"))
            .groupBy("lang", "prefix", "segment", F.col("entry.next").alias("next"))
            .agg(F.sum("entry.counts").alias("count")).drop("segment"))


def frequency_bits(phrases: DataFrame) -> np.ndarray:
    """The bit table of words (prefix "") or of pairs of words."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                parts = [word_hashes(pa.array(rows[c], pa.string())) for c in ("prefix", "next") if (rows[c] != "").any()]
                place = bit_places(lang, *parts)
                yield pd.DataFrame({"at": place >> 6, "bits": np.int64(1) << (place & 63)})

    # At most BITS / 64 rows reach the driver.
    filled = (phrases.select("lang", "prefix", "next").mapInPandas(places, "at long, bits long")
              .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(BITS // 64, np.int64)
    table[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return table


def frequent_phrases(docs: DataFrame, min_count: int, block_bytes: int, text_col: str,
                     lang_col: str) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to 5 words with at least ``min_count`` occurrences, and the words per language.

    The first has lang, prefix, next, count, size and phrase, the second lang and n.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    often = F.col("count") >= min_count
    every_word = written(phrase_counts(texts, range(1, 2), block_bytes), "words")
    totals = every_word.groupBy("lang").agg(F.sum("count").alias("n"))
    words = every_word.where(often)
    hot = frequency_bits(words.join(totals, "lang").where(F.col("count") >= HOT_SHARE * F.col("n")))
    pairs = written(phrase_counts(texts, range(2, 3), block_bytes, frequency_bits(words), hot).where(often), "pairs")
    longer = written(phrase_counts(texts, range(3, 6), block_bytes, frequency_bits(pairs), hot).where(often), "phrases")
    phrases = words.unionByName(pairs).unionByName(longer).withColumn("phrase", F.ltrim(F.concat_ws(" ", "prefix", "next")))
    return phrases.withColumn("size", F.size(F.split("phrase", " "))), totals


def scored_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n, score of the phrases of two words and more, by their weakest cut."""
    part = phrases.select("lang", "phrase", "count")
    words = F.split("phrase", " ")
    cuts = (phrases.where("size > 1")
            .select("lang", "phrase", F.col("count").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
            .withColumn("rest", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")))
    known = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
             .join(part.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
             .join(totals, "lang"))
    # Products of counts pass 64 bits; decimals hold them exactly.
    score = F.expr("(cast(1000 as decimal(4, 0)) * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0)))"
                   " div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    return (known.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def collocations(docs: DataFrame, min_count: int = 100, subsumed_percent: int = 100, block_bytes: int = 8_000_000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of 2 to 5 words by how much more often they occur than their parts suggest.

    Returns lang, phrase (words joined by a space), a (its occurrences), l and r (those of its
    two parts), n (words of the language) and score, floor(1000 * a * n / (l * r)) at the cut
    where that is lowest; of equal cuts the first counts.  Phrases lie within pieces of text
    between ``.,;:!?`` and line breaks.  A to Z count as a to z.

    A phrase with fewer than ``min_count`` occurrences is left out, and so is one of which a
    longer phrase covers ``subsumed_percent`` of the occurrences.  ``block_bytes`` of text are
    counted at a time, which bounds a task's memory.  A null language is ``und``.
    Null and empty texts have no words, repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, min_count, block_bytes, text_col, lang_col)
    # Whatever is within a longer phrase is also within one that has a single word more.
    words = F.split("phrase", " ")
    longer = phrases.where("size > 2")
    best = (longer.select("lang", F.col("prefix").alias("phrase"), "count")
            .unionByName(longer.select("lang", F.array_join(F.slice(words, F.lit(2), F.col("size")), " ").alias("phrase"), "count"))
            .groupBy("lang", "phrase").agg(F.max("count").alias("longest")))
    scored = scored_phrases(phrases, totals)
    return (scored.join(best, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longest") < subsumed_percent * F.col("a"), F.lit(True))).drop("longest"))


def ranked(phrases: DataFrame, most: int) -> DataFrame:
    """Adds ``rank`` and keeps each language's first ``most``: by score, occurrences, then text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
