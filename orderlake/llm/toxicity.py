"""Toxicity scores from a convolutional text classifier that numpy trains.

A word is the sum of the embeddings of its hash and of the hashes of its first bytes, so
inflected and compound forms share what their stem has learnt.  Filters over one, two and
three words are max-pooled over the whole text and feed a logistic output, which is then
calibrated, with a threshold for each language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderlake.llm.word_hashes import HashedWords, slices
from orderlake.llm.working import use_small_batches, written

# Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
_PREFIXES = (None, 4, 5, 6, 7)
_WIDTHS = (1, 2, 3)
_PAD = max(_WIDTHS) - 1


def word_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, with empty words behind each text, and the texts' starts."""
    words = HashedWords(texts, _WORDS)
    count = np.diff(words.first)
    starts = words.first[:-1] + _PAD * np.arange(len(texts))
    rows = np.full((len(words.begin) + _PAD * len(texts), len(_PREFIXES)), buckets, np.int32)
    at = np.arange(len(words.begin)) + _PAD * np.repeat(np.arange(len(texts)), count)
    for i, prefix in enumerate(_PREFIXES):
        salted = words.hashes(prefix) + np.uint64(i * 0x9E3779B97F4A7C15 % (1 << 64))
        rows[at, i] = salted % np.uint64(buckets)
    return rows, np.stack([starts, starts + count], axis=1)


@dataclass
class ConvolutionalClassifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""
    buckets: int = 1 << 18
    size: int = 8
    filters: int = 8
    epochs: int = 4
    rate: float = 0.05
    seed: int = 7
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def _windows(self, x: np.ndarray) -> np.ndarray:
        """Filter responses of the windows that start at each word."""
        parts = x @ self.kernel
        out, at, n = [], 0, self.filters
        for width in _WIDTHS:
            response = parts[:, at:at + n].copy()
            for j in range(1, width):
                response[:-j] += parts[j:, at + j * n:at + (j + 1) * n]
            out.append(response)
            at += width * n
        return np.concatenate(out, axis=1)

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """Uncalibrated scores; every word of every text takes part."""
        out = np.zeros(len(texts))
        for begin, end in slices(texts):
            rows, spans = word_buckets(texts[begin:end], self.buckets)
            pooled = np.zeros((end - begin, len(_WIDTHS) * self.filters), np.float32)
            some = spans[:, 1] > spans[:, 0]
            if some.any():
                x = self.embedding[rows[:, 0]]
                for i in range(1, rows.shape[1]):
                    x += self.embedding[rows[:, i]]
                pooled[some] = np.maximum.reduceat(self._windows(x), spans[some].ravel())[::2]
            out[begin:end] = np.maximum(pooled + self.shift, 0) @ self.output + self.bias
        return out

    def fit(self, texts: list[bytes], labels: np.ndarray) -> None:
        """Stochastic gradient descent from embeddings that start at their class log-odds."""
        rng = np.random.default_rng(self.seed)
        d, f, kinds = self.size, self.filters, len(_WIDTHS)
        docs = []
        for begin, end in slices(texts):
            rows, spans = word_buckets(texts[begin:end], self.buckets)
            docs += [rows[a:b + _PAD] for a, b in spans]
        seen = np.full((2, self.buckets + 1), 0.5)
        for rows, label in zip(docs, labels):
            seen[int(label), np.unique(rows)] += 1
        share = seen / (np.bincount(labels.astype(int), minlength=2)[:, None] + 1)
        self.embedding = rng.normal(0, 0.02, (self.buckets + 1, d)).astype(np.float32)
        self.embedding[:, 0] = np.log(share[1] / share[0]) / len(_PREFIXES)
        self.embedding[-1] = 0
        self.kernel = rng.normal(0, 0.1, (d, sum(_WIDTHS) * f)).astype(np.float32)
        self.kernel[0, :] = np.abs(self.kernel[0, :]) + 0.3
        self.shift = np.full(kinds * f, -0.3, np.float32)
        self.output = np.full(kinds * f, 1 / (kinds * f), np.float32)
        self.bias = np.float32(-1)
        squares = {k: np.full(np.shape(getattr(self, k)), 1e-4, np.float32)
                   for k in ("embedding", "kernel", "shift", "output", "bias")}
        weight = np.where(labels == 1, (labels == 0).sum() / max(1, (labels == 1).sum()), 1.0) ** 0.5
        columns = np.arange(f)
        for _ in range(self.epochs):
            for i in rng.permutation(len(docs)):
                rows, label = docs[i], labels[i]
                if len(rows) <= _PAD:
                    continue
                x = self.embedding[rows].sum(axis=1)
                windows = self._windows(x)[:len(rows) - _PAD]
                best = windows.argmax(axis=0)
                pooled = np.maximum(windows[best, np.arange(kinds * f)] + self.shift, 0)
                error = weight[i] * (1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - label)
                back = (error * self.output * (pooled > 0)).astype(np.float32)
                kernel_step, at = np.zeros_like(self.kernel), 0
                touched, steps = [], []
                for k, width in enumerate(_WIDTHS):
                    own, peak = back[k * f:(k + 1) * f], best[k * f:(k + 1) * f]
                    for j in range(width):
                        kernel_step[:, at + columns] = own * x[peak + j].T
                        touched.append(rows[peak + j])
                        steps.append((own * self.kernel[:, at:at + f]).T)
                        at += f
                self._step("output", error * pooled, squares)
                self._step("bias", error, squares)
                self._step("shift", back, squares)
                self._step("kernel", kernel_step, squares)
                where = np.concatenate(touched)
                for column in where.T:
                    self._step("embedding", np.concatenate(steps), squares, column)
                self.embedding[-1] = 0

    def _step(self, name: str, gradient, squares: dict, rows=None) -> None:
        """One Adagrad step, on some rows of the embedding or on a whole parameter."""
        value, total = getattr(self, name), squares[name]
        if rows is None:
            total += np.square(gradient)
            setattr(self, name, (value - self.rate * gradient / np.sqrt(total)).astype(np.float32))
        else:
            np.add.at(total, rows, np.square(gradient))
            np.add.at(value, rows, -self.rate * 0.2 * gradient / np.sqrt(total[rows]))

    def calibrate(self, raw: np.ndarray, labels: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> None:
        """Logistic calibration on texts not trained on, then a threshold per language.

        Each entry stands for ``counts`` texts with the same logit, label and language.
        """
        toxic, clean = counts[labels == 1].sum(), counts[labels == 0].sum()
        target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
        a, b = 1.0, 0.0
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30)))
            w = counts * (p * (1 - p) + 1e-6)
            error = counts * (p - target)
            gradient = np.array([(error * raw).sum() + 1e-3 * a, error.sum()])
            curve = np.array([[(w * raw * raw).sum() + 1e-3, (w * raw).sum()], [(w * raw).sum(), w.sum() + 1e-9]])
            step = np.linalg.solve(curve, gradient)
            a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -2, 2)
        self.scale = (max(a, 1e-3), b)
        score = self.scores(raw)
        self.thresholds = {None: 0.5}
        for language in {x for x in languages if x is not None}:
            mine = languages == language
            if min(counts[mine & (labels == 1)].sum(), counts[mine & (labels == 0)].sum()) >= 10:
                self.thresholds[language] = best_threshold(score[mine], labels[mine], counts[mine])

    def scores(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The threshold with the best F1, among equals the one nearest to 0.5."""
    edges = np.unique(np.concatenate((scores, [0.0, 1.0])))
    cuts = np.concatenate(((edges[1:] + edges[:-1]) / 2, [0.5]))
    order = np.argsort(scores)
    below = np.searchsorted(scores[order], cuts)
    # How many texts, and how many toxic ones, lie above each cut.
    flagged, right = (n.sum() - np.concatenate(([0], np.cumsum(n[order])))[below]
                      for n in (counts, counts * (labels == 1)))
    f1 = 2 * right / np.maximum(1, flagged + counts[labels == 1].sum())
    best = cuts[f1 >= f1.max() - 1e-9]
    return float(best[np.argmin(np.abs(best - 0.5))])


def _trained(rows: DataFrame) -> ConvolutionalClassifier:
    """The network trained on all ``rows``, in one task: only the network comes to the driver."""
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if sample := list(batches):
            ordered = pd.concat(sample).sort_values(["id", "text"])
            model = ConvolutionalClassifier()
            model.fit([bytes(t) for t in ordered["text"]], ordered["label"].to_numpy(dtype=float))
            yield pd.DataFrame({"parameters": [pickle.dumps(vars(model))]})

    model = ConvolutionalClassifier()
    if found := rows.repartition(1).mapInPandas(train, "parameters binary").first():
        vars(model).update(pickle.loads(found["parameters"]))
    else:
        model.fit([], np.zeros(0))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, longest: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 label_col: str = "toxic") -> ConvolutionalClassifier:
    """Trains the network on at most ``sample_rows`` labelled documents of at most ``longest`` characters.

    All other labelled documents, a quarter at least, calibrate it and set the thresholds.
    Rows with a null id or label are left out; of repeated labels the largest counts.
    """
    use_small_batches(docs.sparkSession)
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    # The sample of ids is bounded, so it may go to every task.
    sample = F.broadcast(written(known.where(F.pmod(F.xxhash64("id"), F.lit(4)) != 0)
                                 .orderBy(F.xxhash64("id"), "id").limit(sample_rows), "training-labels"))
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"),
                        F.length(F.col(text_col).cast("string")).alias("length"),
                        F.col(lang_col).cast("string").alias("lang"))
    model = _trained(texts.join(sample, "id").where(F.col("length") <= longest).select("id", "text", "label"))

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Steps of a hundredth, so their number does not grow with the rows.
            step = np.round(np.clip(model.logits([t or b"" for t in batch["text"]]), -50, 50), 2)
            yield pd.DataFrame({"id": batch["id"], "lang": batch["lang"], "step": step})

    kind = texts.schema["id"].dataType.simpleString()
    steps = (texts.select("id", "text", "lang").mapInPandas(logits, f"id {kind}, lang string, step double")
             .join(known, "id").join(sample, "id", "left_anti")
             .groupBy("lang", "step", "label").agg(F.count(F.lit(1)).alias("n"))
             .orderBy("lang", "step", "label").toPandas())
    model.calibrate(steps["step"].to_numpy(float), steps["label"].to_numpy(float),
                    np.array([x if isinstance(x, str) else None for x in steps["lang"]], object),
                    steps["n"].to_numpy(float))
    return model


def toxicity_scores(docs: DataFrame, model: ConvolutionalClassifier, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Scores every whole text: doc_id, score (0 to 1), toxic (by the language's threshold).

    Null and empty texts have the score of a text without words.  The language decides the
    threshold only; an unknown or null one has 0.5.  One row per input row.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.scores(model.logits([t or b"" for t in batch["text"]]))
            limits = np.array([model.thresholds.get(x, 0.5) for x in batch["lang"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "toxic": scores >= limits})

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"),
                        F.col(lang_col).cast("string").alias("lang"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(score, f"doc_id {kind}, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: ConvolutionalClassifier, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that score below their language's threshold; columns unchanged."""
    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series, languages: pd.Series) -> pd.Series:
        limits = np.array([model.thresholds.get(x, 0.5) for x in languages], float)
        return pd.Series(model.scores(model.logits([t or b"" for t in texts])) >= limits)

    return docs.where(~toxic(F.encode(docs[text_col].cast("string"), "UTF-8"), docs[lang_col].cast("string")))
