"""Benchmark decontamination with a suffix automaton of the test items.

The automaton of all items' words is small and goes to every task.  Documents stream
through it word by word; it tracks how long a passage of some item ends at each word.
Words that no item holds end every passage, so only runs of known words are streamed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderlake.llm.working import use_small_batches, written

# Words are runs of digits, a-z and all non-ASCII characters, after lower-casing A-Z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of items; a window is ``window`` words of one item.

    An item with fewer words, but at least one, is a window as a whole.
    """
    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.item_ids: list[object] = []
        coded = []
        for item_id, words in items:
            if words:
                self.item_ids.append(item_id)
                coded.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
        for codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min([window, *map(len, coded)])
        # The state that holds the last `window` words of a match that ends in a state.
        self.window_state = [-1] * len(self.link)
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for v in order:
            if self.length[v] >= window:
                up = self.link[v]
                self.window_state[v] = self.window_state[up] if self.length[up] >= window else v
        self.items_at: dict[int, set[int]] = {}
        short_at: dict[int, list[tuple[int, int]]] = {}
        for item, codes in enumerate(coded):
            state = 0
            for i, code in enumerate(codes):
                state, _ = self._step(state, i, code)
                if i + 1 >= window:
                    self.items_at.setdefault(self.window_state[state], set()).add(item)
            if len(codes) < window:
                short_at.setdefault(state, []).append((len(codes), item))
        # Short items that end where a match of a state ends, longest state first.
        self.short_items: dict[int, list[tuple[int, int]]] = {}
        for v in order:
            if found := short_at.get(v, []) + self.short_items.get(self.link[v], []):
                self.short_items[v] = found

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.length) - 1

    def _split(self, parent: int, code: int) -> int:
        """The state that ``code`` leads to from ``parent``, split off if it also holds longer passages."""
        target = self.moves[parent][code]
        if self.length[target] == self.length[parent] + 1:
            return target
        half = self._new(self.length[parent] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = half
        while parent >= 0 and self.moves[parent].get(code) == target:
            self.moves[parent][code] = half
            parent = self.link[parent]
        return half

    def _extend(self, last: int, code: int) -> int:
        if code in self.moves[last]:
            return self._split(last, code)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.moves[last]:
            self.moves[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """The longest passage of an item that ends with ``code``."""
        while code not in self.moves[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return self.moves[state][code], matched + 1

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Marks of the words inside windows, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        if len(words) < self.shortest or not self.item_ids:
            return hit, items
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes >= 0, [False]))))
        begins, ends = edges[::2], edges[1::2]
        long_enough = ends - begins >= self.shortest
        for begin, end in zip(begins[long_enough].tolist(), ends[long_enough].tolist()):
            state = matched = 0
            for at, code in enumerate(codes[begin:end].tolist(), begin + 1):
                state, matched = self._step(state, matched, code)
                if matched >= self.window:
                    hit[at - self.window:at] = True
                    items |= self.items_at[self.window_state[state]]
                for size, item in self.short_items.get(state, ()):
                    if size <= matched:
                        hit[at - size:at] = True
                        items.add(item)
        return hit, items


def item_blocks(items: DataFrame, id_col: str, text_col: str, window: int,
                block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, none over many more than ``block_words`` words."""
    block, size = [], 0
    for row in items.select(F.col(id_col), F.col(text_col).cast("string")).toLocalIterator():
        words = normalised_words(row[1] or "")
        block.append((row[0], words))
        size += len(words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    yield ItemAutomaton(block, window)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10,
                   id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", block_words: int = 2_000_000) -> DataFrame:
    """Finds passages of test items in documents.

    Returns one row per input row: doc_id, n_words, hits (begin and end word of each
    passage), n_hit (words inside passages), item_ids (as strings, sorted).  Items go to
    the tasks in blocks of ``block_words`` words, so their number is not limited.
    A null text has no words.  Items with a repeated id count once; a null item id is
    reported as an empty string.  Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    automata = list(item_blocks(items, item_id_col, item_text_col, window, block_words))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = normalised_words(text)
                hit, ids = np.zeros(len(words), bool), set()
                for automaton in automata:
                    marks, found = automaton.find(words)
                    if found:
                        hit |= marks
                        ids |= {automaton.item_ids[i] for i in found}
                edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))) if ids else np.zeros(0, int)
                spans = [{"begin": int(b), "end": int(e)} for b, e in zip(edges[::2], edges[1::2])]
                rows.append((doc_id, len(words), int(hit.sum()), spans,
                             sorted({"" if i is None else str(i) for i in ids})))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_hit", "hits", "item_ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(search, f"doc_id {kind}, n_words long, n_hit long, "
                             "hits array<struct<begin:long,end:long>>, item_ids array<string>")


def cut_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for begin, end in spans:
        kept.append(text[at:words[begin][0]])
        at = words[end - 1][1]
    return "".join(kept) + text[at:]


def decontaminated(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages of test items; columns unchanged.

    A document goes when test passages cover more than ``max_coverage`` of its words, so
    by default when it has any.  From the others the passages are cut out.  Rows that
    share an id go together.
    """
    hits = benchmark_hits(docs, items, window, id_col, text_col).where("n_hit > 0")
    if max_coverage <= 0:
        # Spark knows the size of stored ids, so few of them go to the tasks and no text is shuffled.
        hit = written(hits.select(F.col("doc_id").alias("_hit_id")), "benchmark-hits")
        return docs.join(hit, docs[id_col].eqNullSafe(hit["_hit_id"]), "left_anti")
    hits = hits.groupBy("doc_id").agg(F.max(F.col("n_hit") / F.col("n_words")).alias("coverage"),
                                      F.max("hits").alias("hits"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["begin"], s["end"]) for s in found])
                          if t and found is not None and len(found) else t
                          for t, found in zip(texts, spans)], dtype=object)

    found = hits.select(F.col("doc_id").alias("_hit_id"), F.col("coverage").alias("_hit_coverage"),
                        F.col("hits").alias("_hit_spans"))
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_hit_id"]), "left")
    return (joined.where(F.coalesce("_hit_coverage", F.lit(0.0)) <= max_coverage)
            .select(*[cut(docs[c], found["_hit_spans"]).alias(c) if c == text_col else docs[c]
                      for c in docs.columns]))
