"""Quality scores by kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel over a few statistics of each text.
Every partition sums its part of the normal equations; their small total is solved once.
Isotonic regression turns the ridge scores into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderlake.llm.word_hashes import HashedWords, slices
from orderlake.llm.working import written

_VISIBLE = bytes(b if b > 32 else 32 for b in range(256))
# Classes of bytes: other, capital, small letter, digit, space, line end, full stop or comma, other mark.
_CLASSES = np.array([0 if b >= 128 else 1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 else 3 if 48 <= b <= 57
                     else 5 if b == 10 else 4 if b <= 32 else 6 if b in b".," else 7 for b in range(256)], np.uint8)
_KINDS = 8
STATISTICS = 18


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Statistics of each whole text: sizes, kinds of characters, word lengths, repetition."""
    out = np.zeros((len(texts), STATISTICS), np.float32)
    for begin, end in slices(texts):
        part = texts[begin:end]
        n = end - begin
        words = HashedWords(part, _VISIBLE)
        count = np.diff(words.first)
        owner = np.repeat(np.arange(n), count)
        sizes = np.fromiter(map(len, part), np.int64, n)
        kinds = _CLASSES[np.frombuffer(b"".join(part), np.uint8)]
        kind_count = np.bincount(np.repeat(np.arange(n) * _KINDS, sizes) + kinds,
                                 minlength=n * _KINDS).reshape(n, _KINDS)
        some, chars = np.maximum(count, 1), np.maximum(sizes, 1)
        length = (words.end - words.begin).astype(float)
        total = lambda values: np.bincount(owner, values, minlength=n)
        last, first = _CLASSES[words.data[words.end - 1]], _CLASSES[words.data[words.begin]]
        h = words.hashes()
        again = np.zeros(len(h), bool)
        again[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
        distinct = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (h >> np.uint64(20)))
        different = np.bincount((distinct >> np.uint64(44)).astype(np.int64), minlength=n)
        mean = total(length) / some
        out[begin:end] = np.column_stack([
            np.log1p(sizes), np.log1p(count), kind_count[:, [0, 1, 2, 3, 5, 6, 7]] / chars[:, None],
            mean, np.sqrt(np.maximum(total(length ** 2) / some - mean ** 2, 0)),
            different / some, different / np.sqrt(some), total(again.astype(float)) / some,
            total((last == 7).astype(float)) / some, total((first == 1).astype(float)) / some,
            total((length == 1).astype(float)) / some, np.log1p(kind_count[:, 7])])
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, the statistics themselves and a constant."""
        x = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, 0.1 * x, np.ones(len(x))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(statistics), *self.steps)


def isotonic(x: np.ndarray, total: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising means of total / n over ascending x, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for at, (t, k) in enumerate(zip(total, n)):
        blocks.append([t, k, at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            t, k, _, end = blocks.pop()
            blocks[-1] = [blocks[-1][0] + t, blocks[-1][1] + k, blocks[-1][2], end]
    xs = [x[b[i]] for b in blocks for i in (2, 3)]
    return np.array(xs, float), np.repeat([b[0] / b[1] for b in blocks], 2)


def fit_quality(labelled: DataFrame, waves: int = 256, penalty: float = 1e-3, tasks: int = 64,
                seed: int = 11) -> QualityModel:
    """Fits on all rows of ``labelled``: doc_id, stats (array), label (0 or 1).

    Two thirds of the rows, dealt by id, fit the ridge weights; the others the isotonic
    steps.  Without any label, every score is 0.5.
    """
    labelled = written(labelled.select("stats", F.col("label").cast("double").alias("label"),
                                       (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")),
                       "labelled-statistics")
    one = [F.col("stats")[i].cast("double") for i in range(STATISTICS)]
    sums = labelled.agg(*[F.avg(c) for c in one], *[F.stddev_pop(c) for c in one]).first()
    if sums[0] is None:
        flat = np.zeros(STATISTICS)
        return QualityModel(flat, flat + 1, np.zeros((STATISTICS, 1)), np.zeros(1), np.zeros(STATISTICS + 2))
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(sums[:STATISTICS]), np.maximum(np.array(sums[STATISTICS:]), 1e-3),
                         rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, waves)), rng.uniform(0, 2 * np.pi, waves))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            z = model.features(np.stack(batch["stats"].to_list()))
            z = np.column_stack([z, batch["label"]])
            total = total + z.T @ z
        if np.ndim(total):
            yield pd.DataFrame({"total": [total.tobytes()]})

    # At most `tasks` sums of a fixed size come to the driver.
    parts = (labelled.where("not calibrates").select("stats", "label").coalesce(tasks)
             .mapInPandas(add_up, "total binary").collect())
    width = waves + STATISTICS + 2
    total = sum((np.frombuffer(p["total"]).reshape(width, width) for p in parts), np.zeros((width, width)))
    rows = max(total[-2, -2], 1)
    lean = np.eye(width - 1) * penalty * rows
    lean[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:-1, :-1] + lean, total[:-1, -1])

    def ridge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Steps of a thousandth, so their number does not grow with the rows.
            step = np.round(np.clip(model.ridge(np.stack(batch["stats"].to_list())), -1, 2), 3)
            yield pd.DataFrame({"step": step, "label": batch["label"]})

    steps = (labelled.where("calibrates").select("stats", "label").mapInPandas(ridge, "step double, label double")
             .groupBy("step").agg(F.sum("label").alias("total"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("step"))
    if len(steps):
        # Half a good and half a bad row at either end keep chances off 0 and 1.
        total_, n = steps["total"].to_numpy(float), steps["n"].to_numpy(float)
        total_[-1], n[0], n[-1] = total_[-1] + 0.5, n[0] + 0.5, n[-1] + 0.5
        model.steps = isotonic(steps["step"].to_numpy(), total_, n)
    return model


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and stats of every whole text; a null text counts as empty."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "stats": list(text_statistics([t or b"" for t in batch["text"]]))})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(measure, f"doc_id {kind}, stats array<float>")


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Scores every text for quality after fitting on ``labels``: doc_id, score (0 to 1).

    The text is read once; fitting and scoring use its statistics.  Labels that are null or
    belong to no document are left out; of repeated ones the largest counts.  One row per
    input row; other columns are ignored.
    """
    measured = written(document_statistics(docs, id_col, text_col), "document-statistics")
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).alias("label")))
    model = fit_quality(measured.join(known, "doc_id"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(np.stack(batch["stats"].to_list()))})

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInPandas(score, f"doc_id {kind}, score double")
