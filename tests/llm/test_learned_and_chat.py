"""Held-out accuracy of the classifiers and exact round trips of chat transcripts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import chat_format, quality, toxicity


def made_up_corpus(spark, n=3000):
    """Half plain, half shouted texts; a tenth holds an invented insult with varying endings."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(n):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(rng.randrange(20, 200))]
        toxic, good = i % 10 == 0, i % 2 == 0
        if toxic:
            words[rng.randrange(len(words))] = "grobnix" + rng.choice(["", "es", "ing", "ium"])
        text = " ".join(words if good else [w.upper() + "!!" for w in words])
        rows.append((i, text, rng.choice(["en", "fr"])))
        labels.append((i, int(good), int(toxic)))
    rows += [(n, None, None), (n + 1, "", "en")]
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(scores, labels, column, threshold):
    held = scores.select("doc_id", "score").join(labels, "doc_id").where("doc_id % 3 = 0")
    return held.agg(F.avg(((F.col("score") >= threshold).cast("int") == F.col(column)).cast("int"))).first()[0]


def test_classifiers_on_held_out_documents(spark):
    docs, labels = made_up_corpus(spark)
    known = labels.where("doc_id % 3 <> 0")
    good = quality.quality_scores(docs, known)
    assert accuracy(good, labels, "quality", 0.5) > 0.97 and good.count() == docs.count()
    model = toxicity.fit_toxicity(docs, known)
    scores = toxicity.toxicity_scores(docs, model)
    assert accuracy(scores, labels, "toxic", 0.5) > 0.96 and scores.where("score is null").count() == 0
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_classifiers_without_labels_or_documents(spark):
    docs, labels = made_up_corpus(spark, 6)
    none = labels.limit(0)
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}
    model = toxicity.fit_toxicity(docs, none)
    assert toxicity.toxicity_scores(docs, model).count() == docs.count()
    assert quality.quality_scores(docs.limit(0), none).count() == 0


def test_toxicity_thresholds_count_every_label_outside_the_training_sample(spark, monkeypatch):
    docs, labels = made_up_corpus(spark, 1000)
    seen = []
    calibrate = toxicity.ConvolutionalClassifier.calibrate
    monkeypatch.setattr(toxicity.ConvolutionalClassifier, "calibrate",
                        lambda model, *steps: (seen.append(steps[-1]), calibrate(model, *steps)))
    model = toxicity.fit_toxicity(docs, labels.union(labels), sample_rows=200)
    assert seen[0].sum() == 800 and set(model.thresholds) == {None, "en", "fr"}


def test_toxicity_network_trains_outside_the_driver(spark, monkeypatch):
    docs, labels = made_up_corpus(spark, 300)
    fit = toxicity.ConvolutionalClassifier.fit

    def noting_process(model, texts, labels):
        fit(model, texts, labels)
        model.process = os.getpid()

    monkeypatch.setattr(toxicity.ConvolutionalClassifier, "fit", noting_process)
    assert toxicity.fit_toxicity(docs, labels).process != os.getpid()
    unlabelled = toxicity.fit_toxicity(docs, labels.where("doc_id < 0"))
    assert toxicity.toxicity_scores(docs, unlabelled).where("score between 0 and 1").count() == docs.count()


def test_best_threshold_weighs_steps_by_their_texts():
    scores, toxic = np.array([0.2, 0.4, 0.6, 0.8]), np.array([0, 1, 0, 1])
    assert toxicity.best_threshold(scores, toxic, np.array([9, 1, 50, 60])) == pytest.approx(0.7)
    assert toxicity.best_threshold(scores, toxic, np.array([9, 60, 1, 60])) == pytest.approx(0.3)


def test_isotonic_pools_falling_neighbours():
    x, y = quality.isotonic([0, 1, 2, 3], [0, 1, 0, 1], [1, 1, 1, 1])
    assert list(x) == [0, 0, 1, 2, 3, 3] and list(y) == [0, 0, 0.5, 0.5, 1, 1]


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|", "<\\\\|im_end|>", "<", "é<|\n", "", None]
    turns = [(c, t, r, odd[(c + t) % 7], "x") for c in range(9) for t, r in enumerate(["user", "assistant", "a\nb\\n<|", None])]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    for part_turns in (3, 20_000):
        parts = chat_format.format_conversations(table, part_turns).collect()
        for c in range(9):
            mine = sorted((p for p in parts if p.conv_id == c), key=lambda p: p.part)
            assert [p.part for p in mine] == list(range(len(mine)))
            read = [turn for p in mine for turn in chat_format.read_turns(p.text)]
            assert read == [(r or "", x or "") for i, _, r, x, _ in turns if i == c]
            learnt = [chat_format.unescaped(p.text[s.begin:s.end]) for p in mine for s in p.loss]
            assert learnt == [x or "" for i, _, r, x, _ in turns if i == c and r == "assistant"]
    assert chat_format.format_conversations(table.limit(0)).count() == 0
