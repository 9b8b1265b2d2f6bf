"""Removal of repeated passages with prefix-partitioned suffix trees.

Every word starts a suffix, of which the first ``window`` words matter: two documents
share a passage where the tree of all suffixes has an inner node at that depth or deeper.
The tree is built in parts.  Suffixes are dealt by their first word; where one word starts
more suffixes than a part may hold, its prefix is extended to four words.  A part holds one
hash per suffix for the path down to ``window`` words, so its deep inner nodes are the runs
of equal paths in sorted order.  The first suffix below such a node stays; the words of
the others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderlake.llm.word_hashes import HashedWords, mixed, slices
from orderlake.llm.working import written

_SPACES = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))
_FIRST_WORDS = 4096           # classes of first words that are counted
_LONG_PREFIX = 4
_NO_ID = -(1 << 63)


def _paths(h: np.ndarray, words: int) -> np.ndarray:
    """A hash of the ``words`` words from each word on (wrong within the last ones)."""
    total, factor = np.zeros(len(h), np.uint64), np.uint64(0x9E3779B97F4A7C15)
    padded = np.concatenate((h, np.zeros(words, np.uint64)))
    for i in range(words):
        total = total * factor + padded[i:i + len(h)]
    return mixed(total)


def _suffixes(texts: list[bytes], window: int) -> Iterator[tuple[int, HashedWords, np.ndarray, np.ndarray]]:
    """Per slice of texts: its begin, words, word hashes, and the words that start a whole window."""
    for begin, end in slices(texts):
        words = HashedWords(texts[begin:end], _SPACES)
        last = np.repeat(words.first[1:], np.diff(words.first))
        yield begin, words, words.hashes(), np.flatnonzero(np.arange(len(last)) + window <= last)


class PrefixParts:
    """Which part a suffix belongs to, by a prefix of one word or of four."""

    def __init__(self, counts: np.ndarray, part_size: int):
        self.split = np.maximum(1, -(-counts // part_size))
        # Rare first words share parts; a frequent one has parts of its own.
        shared = np.where(self.split == 1, counts, 0)
        part = np.cumsum(shared) // part_size
        self.base = np.where(self.split == 1, part, 0)
        own = np.flatnonzero(self.split > 1)
        self.base[own] = part.max(initial=0) + 1 + np.cumsum(self.split[own]) - self.split[own]
        self.total = int((self.base + self.split).max(initial=1))

    def of(self, h: np.ndarray, starts: np.ndarray) -> np.ndarray:
        first = (h[starts] % np.uint64(_FIRST_WORDS)).astype(np.int64)
        longer = _paths(h, _LONG_PREFIX)[starts] % self.split[first].astype(np.uint64)
        return self.base[first] + longer.astype(np.int64)


def _bytewise(values: np.ndarray) -> bytes:
    """32-bit numbers, all their lowest bytes first: the high ones are mostly zero and compress."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytewise(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _rows(part: int | None, owners: np.ndarray, places: np.ndarray, paths: np.ndarray) -> tuple:
    """Suffixes in document order as one row."""
    new = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1 if len(owners) else 0) != 0)
    return (part, owners[new].tobytes(), _bytewise(np.diff(np.append(new, len(owners)))),
            _bytewise(places), paths.tobytes())


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The document and the place of every suffix in such rows."""
    ids = [np.repeat(np.frombuffer(i, np.int64), _from_bytewise(n)) for i, n in zip(rows["ids"], rows["sizes"])]
    places = [_from_bytewise(p) for p in rows["places"]]
    return np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate([np.zeros(0, np.uint32), *places])


def _later_copies(paths: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks every suffix whose path an earlier one has; earlier by id, then by place."""
    order = np.argsort(paths, kind="stable")
    ranked = paths[order]
    same = ranked[1:] == ranked[:-1]
    inner = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
    inner = inner[np.lexsort((places[inner], ids[inner], paths[inner]))]
    later = np.zeros(len(paths), bool)
    if len(inner):
        again = paths[inner][1:] == paths[inner][:-1]
        moved = (ids[inner][1:] != ids[inner][:-1]) | (places[inner][1:] != places[inner][:-1])
        # A row given twice is no earlier than itself.
        run = np.cumsum(np.concatenate(([True], ~again)))
        past_first = np.concatenate(([False], again & moved))
        seen = np.maximum.accumulate(np.where(past_first, run, 0))
        later[inner[seen == run]] = True
    return later


def repeated_windows(docs: DataFrame, window: int, part_size: int) -> tuple[DataFrame, int]:
    """Starts of later copies of windows, for documents dealt by id into groups.

    Each row has a group and, for several of its documents, ids, sizes and places.  Also
    returns the number of groups, of about ``part_size`` words each.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_FIRST_WORDS, np.int64)
        for batch in batches:
            for _, _, h, starts in _suffixes(list(batch["text"]), window):
                total += np.bincount((h[starts] % np.uint64(_FIRST_WORDS)).astype(np.int64), minlength=_FIRST_WORDS)
        yield pd.DataFrame({"first": np.arange(_FIRST_WORDS), "n": total})

    counts = np.zeros(_FIRST_WORDS, np.int64)
    for row in docs.mapInPandas(count, "first long, n long").groupBy("first").agg(F.sum("n").alias("n")).collect():
        counts[row["first"]] = row["n"]
    parts = PrefixParts(counts, part_size)
    groups = int(counts.sum()) // part_size | 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for begin, words, h, starts in _suffixes(list(batch["text"]), window):
                owner = np.searchsorted(words.first, starts, side="right") - 1
                places, owner = starts - words.first[owner], ids[begin + owner]
                paths = _paths(h, window)[starts]
                # Only the first of equal windows here goes on, so none fills a part.
                later = _later_copies(paths, owner, places)
                rows = [_rows(None, owner[later], places[later], paths[:0])] if later.any() else []
                starts, owner, places, paths = starts[~later], owner[~later], places[~later], paths[~later]
                part = parts.of(h, starts)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
                for mine in np.split(order, cuts[1:]) if len(order) else []:
                    rows.append(_rows(int(part[mine[0]]), owner[mine], places[mine], paths[mine]))
                yield pd.DataFrame(rows, columns=["part", "ids", "sizes", "places", "paths"]).astype({"part": "Int64"})

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        ids, places = _unpacked(rows)
        if rows["part"].notna().all():
            later = _later_copies(np.concatenate([np.frombuffer(p, np.uint64) for p in rows["paths"]]), ids, places)
            ids, places = ids[later], places[later]
        group = ids % groups
        order = np.lexsort((places, ids, group))
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
        return pd.DataFrame([(int(group[mine[0]]), *_rows(None, ids[mine], places[mine], ids[:0])[1:4])
                             for mine in (np.split(order, cuts[1:]) if len(order) else [])],
                            columns=["group", "ids", "sizes", "places"])

    dealt = (docs.mapInPandas(deal, "part long, ids binary, sizes binary, places binary, paths binary")
             .withColumn("lot", F.coalesce("part", -1 - F.monotonically_increasing_id())))
    return dealt.groupBy("lot").applyInPandas(repeats, "group long, ids binary, sizes binary, places binary"), groups


def without_repeated_passages(docs: DataFrame, window: int = 20, part_size: int = 1_500_000,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every word inside a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document.  All
    windows are judged on the input.  Words are runs without ASCII white space.
    Returns one row per input row: doc_id, n_words, n_removed, text (the words that stay,
    joined by single spaces).  Ids are integers; a null id sorts first.  A null text has no
    words.  Rows that share an id lose the words that any of them loses.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                        F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8").alias("text"))
    repeated, groups = repeated_windows(texts, window, part_size)
    repeated = written(repeated, "repeated-windows")

    def remove(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, places = _unpacked(found)
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        rows = []
        for doc_id, text in zip(texts["doc_id"], texts["text"]):
            words = text.split()
            n = len(words)
            starts = places[np.searchsorted(ids, doc_id, "left"):np.searchsorted(ids, doc_id, "right")]
            starts = starts[starts < n].astype(np.int64)
            if len(starts):
                steps = np.zeros(n + 1, np.int64)
                np.add.at(steps, starts, 1)
                np.add.at(steps, np.minimum(starts + window, n), -1)
                words = [w for w, gone in zip(words, np.cumsum(steps[:-1]).tolist()) if not gone]
            rows.append((doc_id, n, n - len(words), b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    grouped = texts.withColumn("group", F.pmod("doc_id", F.lit(groups))).groupBy("group")
    return (grouped.cogroup(repeated.groupBy("group"))
            .applyInPandas(remove, "doc_id long, n_words long, n_removed long, text string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))
