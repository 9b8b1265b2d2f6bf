"""Phrase scores against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest

from orderlake.llm import collocations, jobs
from orderlake.llm.collocations import ranked


def plain_collocations(docs, min_count, percent=100):
    found, total = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in found.items() if len(p) > 2 and a >= min_count}
    inside = Counter()
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, *words[i:i + k]] = max(inside[lang, *words[i:i + k]], a)
    rows = []
    for (lang, *words), a in candidates.items():
        if 100 * inside[lang, *words] >= percent * a:
            continue
        cuts = [(1000 * a * total[lang] // (found[lang, *words[:k]] * found[lang, *words[k:]]), k,
                 found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min(cuts)
        rows.append((lang, " ".join(words), a, l, r, total[lang], score))
    return sorted(rows)


@pytest.fixture(scope="module")
def made_up_docs():
    rng = random.Random(5)
    vocabulary = ["The", "the", "of", "ßé", "x'y", "a b", "　", "z", "q"]
    docs = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None, "und"])) for _ in range(300)]
    docs += [("New York City hall opens", "en")] * 50 + [(None, "en"), ("", None), (" \t.;", "fr")]
    docs.append(("big apple pie " * 20_000 + "end", "en"))
    return docs


@pytest.mark.parametrize("min_count, percent", [(20, 100), (40, 60)])
def test_phrases_equal_plain_counts(spark, made_up_docs, min_count, percent):
    rows = spark.createDataFrame([(*d, 1, "p", "n") for d in made_up_docs], "text string, lang string, count int, prefix string, next string")
    # Small blocks, so that counts of many stripes are added up.
    got = collocations.collocations(rows.repartition(3), min_count, percent, block_bytes=2_000)
    assert sorted(map(tuple, got.collect())) == plain_collocations(made_up_docs, min_count, percent)


def test_ranks_break_ties_by_occurrences_and_text(spark):
    rows = spark.createDataFrame([("en", "é", 2, 5), ("en", "z", 2, 5), ("en", "b", 3, 5), ("en", "c", 9, 4), ("de", "d", 1, 1)],
                                 "lang string, phrase string, a long, score long")
    got = sorted((r.lang, r["rank"], r.phrase) for r in ranked(rows, 3).collect())
    assert got == [("de", 1, "d"), ("en", 1, "b"), ("en", 2, "z"), ("en", 3, "é")]


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_each_language_with_its_best_phrases(spark, tmp_path, made_up_docs):
    # Large enough for the job's hundred occurrences.
    docs = made_up_docs * 5
    spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents"))
    want = []
    for lang in ("en", "de", "und"):
        rows = [r for r in plain_collocations(docs, 100) if r[0] == lang]
        rows.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        want += [(lang, i, *r[1:]) for i, r in enumerate(rows[:2000], 1)]
    assert len(want) > 50
    assert sorted(map(tuple, jobs.phrase_collocations(spark, str(tmp_path)).collect())) == sorted(want)
