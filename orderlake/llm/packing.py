"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces of equal length are interchangeable, and so are sequences with equal gaps.  The
bulk-synchronous best-fit sweeps therefore match whole classes: the longest pieces first,
each class to the smallest gap that takes it, by rank within both, after which the gaps
are updated and the next sweep starts.  There are at most ``capacity`` classes, however
many documents there are.  Spark tokenises, ranks the pieces within their classes and puts
every piece in the place that its rank has won.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from orderlake.llm.working import written

END_OF_TEXT = 2
# How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The split of white space goes back step by step and has memory for about a million of them.
LONG_SPACE = re.compile(r"(?<!\s)\s{500000}")


def byte_level_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encodes texts by a file of ranks: a line for each token, in base 64, and its id.

    The JSON file of the same name describes the same vocabulary for the tokenizers library,
    whose ids these are.  Its added tokens, such as an end mark, are one id each where a text
    holds their names.  That library is slower; it only takes texts with very long white space.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    described = os.path.splitext(path)[0] + ".json"
    with open(described, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    steady = cache(lambda: Tokenizer.from_file(described))

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(steady().encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and an end mark, cut into pieces of at most ``capacity`` ids.

    Only the first piece of a longer document may be shorter than ``capacity``.  Returns
    doc_id, piece, start, length, ids_crc32, and the piece's task and its place among the
    task's pieces of that length.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = byte_level_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end_mark = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text).tobytes() + end_mark
                n = len(ids) // 4
                begin, end = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    length = end - begin
                    rows.append((doc_id, piece, begin, length, zlib.crc32(ids[4 * begin:4 * end]),
                                 task, seen[length]))
                    seen[length] += 1
                    begin, end = end, end + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32",
                                              "task", "place"])

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, "
                             "ids_crc32 long, task int, place long")


def best_fit_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, by best-fit sweeps.

    Returns (length, first_rank, n, first_sequence, offset): the pieces of that length with
    ranks first_rank ... first_rank + n - 1 go to as many consecutive sequences, at offset.
    """
    places = []
    gaps: dict[int, list[tuple[int, int]]] = {}    # gap: ranges of sequences (first, n)
    sizes: list[int] = []                          # the gaps there are, ascending
    opened = 0

    def offer(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)        # the successor: the smallest gap that fits
            if at == len(sizes):
                n = -(-left // (capacity // length))
                offer(capacity, opened, n)
                opened += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            deep = min(gap // length, left)        # pieces of this length that one gap takes
            used = min(n, left // deep)
            for k in range(deep):
                places.append((length, rank, used, first, capacity - gap + k * length))
                rank += used
            left -= used * deep
            offer(gap - deep * length, first, used)
            offer(gap, first + used, n - used)
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    A sequence has no gaps between its pieces.  A null or empty text is a single end mark.
    Repeated rows are packed once each; other columns are ignored; an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer_path, capacity, id_col, text_col), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("length", "task",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_before"))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # One row per class and sweep: bounded by the capacity, not by the documents.
    places = spark.createDataFrame(
        best_fit_places(counts, capacity),
        "length long, first_rank long, n long, first_sequence long, offset long")
    ranked = (pieces.join(ranks, ["length", "task"])
              .withColumn("rank", F.col("rank_before") + F.col("place")))
    won = (ranked["length"] == places["length"]) & (ranked["rank"] >= places["first_rank"]) & \
          (ranked["rank"] < places["first_rank"] + places["n"])
    return (ranked.join(F.broadcast(places), won)
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (places["first_sequence"] + ranked["rank"] - places["first_rank"]).alias("sequence_id"),
                    "offset"))
