"""URL rules as a bit-parallel wildcard automaton.

A rule is a glob over a dot, the host, a zero byte and the path.  All globs are laid side by side in one bit string
of several 64-bit words, one bit per position of a glob.  A URL advances all of them with
a shift, an AND and an OR per character (Shift-And), and numpy does so for all URLs of an
Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``host`` fits that host and its subdomains, ``path`` every path starting with it.

    Both may hold ``*`` (any run of characters) and ``?`` (any one character).
    """
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


class GlobSet:
    """All rules' globs in multiword Shift-And masks."""

    def __init__(self, rules: list[UrlRule]):
        # Longest first, so the first accepting glob is the winner.
        self.rules = sorted(rules, key=lambda r: (-len(r.text), r.text, r.verdict))
        chars: list[bytes | None] = []     # what moves into a position; None: any but zero
        stays: list[str | None] = []       # whether a position holds through the host, through anything or not
        starts, self.accepts = [], []
        for rule in self.rules:
            starts.append(len(chars))
            chars.append(b"")              # the glob's start, which no character enters
            stays.append("host")           # subdomains may precede the host
            run = "host"
            for byte in f".{rule.host}\0{rule.path}".encode():
                if byte == ord("*"):
                    stays[-1] = run
                else:
                    chars.append(None if byte == ord("?") else bytes([byte]))
                    stays.append(None)
                    run = "all" if byte == 0 else run
            stays[-1] = "all"              # anything may follow the path's start
            self.accepts.append(len(chars) - 1)
        self.words = max(1, -(-len(chars) // 64))
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        for i, char in enumerate(chars):
            word, bit = i // 64, np.uint64(1) << np.uint64(i % 64)
            if char is None:
                self.enter[1:, word] |= bit
            elif char:
                self.enter[char[0], word] |= bit
            if stays[i]:
                self.stay[1 if stays[i] == "host" else 0:, word] |= bit
            if i in starts:
                self.begin[word] |= bit

    def winners(self, urls: list[bytes]) -> np.ndarray:
        """Index of the longest fitting rule per URL, -1 where none fits."""
        lengths = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-lengths, kind="stable")
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1])) if urls else lengths
        data = np.frombuffer(b"".join(urls), np.uint8)
        state = np.repeat(self.begin[None, :], len(urls), axis=0)
        begins, sorted_lengths = begins[order], -lengths[order]
        for at in range(int(lengths.max(initial=0))):
            alive = int(np.searchsorted(sorted_lengths, -at, side="left"))
            old = state[:alive]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            byte = data[begins[:alive] + at]
            state[:alive] = (moved & self.enter[byte]) | (old & self.stay[byte])
        won = np.full(len(urls), -1, np.int64)
        for i, bit in reversed(list(enumerate(self.accepts))):
            hit = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
            won[order[hit.astype(bool)]] = i
        return won


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = ALLOW,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judges every URL by the longest rule that fits it.

    Returns one row per input row: page_id, host, path, rule, verdict.  The host runs from
    the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the
    path runs on to ``?``, ``#`` or the end.  A null URL, or one without ``://``, has an
    empty host and path.  Where no rule fits, rule is null and the verdict is ``default``.
    Repeated rows are each judged; other columns are ignored.
    """
    globs = GlobSet(rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([r.text for r in globs.rules] + [None], dtype=object)
        verdicts = np.array([r.verdict for r in globs.rules] + [default], dtype=object)
        for batch in batches:
            won = globs.winners([f".{h}\0{p}".encode() for h, p in zip(batch["host"], batch["path"])])
            yield batch.assign(rule=names[won], verdict=verdicts[won])

    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    parts = pages.select(
        F.col(id_col).alias("page_id"),
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    schema = f"page_id {parts.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return parts.mapInPandas(judge, schema)
