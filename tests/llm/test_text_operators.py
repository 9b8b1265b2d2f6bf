"""Small made-up documents, with the odd rows that real corpora hold."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from orderlake.llm import (decontaminate, exact_dedup, near_dedup, packing, passage_dedup, pseudonyms,
                           url_filter, working)


def words(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


LONG = " ".join(words(1, 30_000))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_exact_copies(documents):
    docs = documents([(5, "a b"), (3, "a  b"), (4, "ab"), (1, None), (2, " \n"), (7, LONG), (8, LONG + " "), (9, "a b"), (9, "a b")])
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs).collect()}
    assert (got[5].keep_id, got[5].group_size, got[3].kept, got[4].kept) == (3, 3, True, False)
    assert got[1].keep_id == 2 and got[8].kept and got[7].keep_id == 8
    assert got[4].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 8, 9, 9]
    assert sum(r.kept for r in exact_dedup.exact_copies(docs).collect() if r.doc_id == 9) == 1
    assert rows(exact_dedup.exact_copies(documents([]))) == []


def test_clashing_chunk_identifiers_are_told_apart(spark):
    chunk = "array<struct<id:long,digest:binary>>"
    texts = spark.createDataFrame([(1, 1, [(5, b"a")]), (2, 2, [(5, b"b")]), (3, 3, [(5, b"a")]), (4, 4, [(6, b"c")])],
                                  f"row long, doc_id long, chunks {chunk}")
    keyed = exact_dedup.with_verified_recipes(texts).groupBy("recipe", "proof").count()
    assert sorted(r["count"] for r in keyed.collect()) == [1, 1, 2]


def near_text(base, changed):
    return " ".join("new" if i in changed else w for i, w in enumerate(base))


def test_near_copies(documents):
    base = words(2, 400)
    docs = documents([(1, " ".join(base)), (2, near_text(base, {50})), (3, near_text(base, {200, 300})),
                      (4, " ".join(words(3, 400))), (5, " ".join(base[:200] + words(4, 200))),
                      (6, "short one"), (7, "Short, one"), (8, None), (9, ""), (10, LONG), (11, LONG + " end"), (None, "x")])
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10, 11: 10, None: None}
    assert sorted(r.doc_id or 0 for r in near_dedup.without_near_copies(docs).collect()) == [0, 1, 4, 5, 6, 8, 10]
    assert rows(near_dedup.near_copies(documents([]))) == []


def test_near_copies_in_large_buckets_match_brute_force(documents):
    base, rng = words(2, 200), random.Random(3)
    texts = [near_text(base, set(rng.sample(range(200), 4))) for _ in range(400)]
    own = [s.astype(np.uint32) for _, s in near_dedup.shingles([t.encode() for t in texts])]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if want[a] != want[b] and near_dedup.aligned_share(own[a], own[b]) >= 0.8:
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(documents(list(enumerate(texts)))).collect()}
    assert 2 < len(set(want)) < 400 and [got[i] for i in range(len(texts))] == want


def test_pivots_leave_few_pairs_of_a_large_group(documents, monkeypatch):
    base, rng, left = words(2, 200), random.Random(3), []
    texts = [near_text(base, set(rng.sample(range(200), 3))) for _ in range(400)]
    remaining = near_dedup._remaining_pairs
    monkeypatch.setattr(near_dedup, "_remaining_pairs", lambda *a: left.append(remaining(*a).count()) or remaining(*a))
    assert near_dedup.near_copies(documents(list(enumerate(texts)))).count() == 400
    assert left[0] < 10 * len(texts)


def test_marked_texts_are_found_without_a_shuffle(spark, documents):
    texts = near_dedup._texts(documents([(i, f"text {i}") for i in range(-500, 500)] + [(None, "x")]), "doc_id", "text")
    wanted = spark.createDataFrame([(i,) for i in range(-500, 500, 7)] * 2, "doc_id long")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        marked = near_dedup._marked(texts, wanted)
        found = [r.doc_id for r in marked.collect()]
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert set(range(-500, 500, 7)) <= set(found) and len(set(found)) == len(found) < 200


def test_alignment_follows_the_order_of_shingles():
    a = np.arange(100, dtype=np.uint32)
    assert near_dedup.aligned_share(a, a) == 1
    assert near_dedup.aligned_share(a, a[::-1].copy()) < 0.05
    assert near_dedup.aligned_share(a, np.concatenate((a[:90], a[:0]))) == pytest.approx(0.9)


@pytest.mark.parametrize("part_size", [40, 3_000_000])
def test_repeated_passages_match_brute_force(documents, part_size):
    shared, rng = words(5, 60), random.Random(6)
    texts = {i: " ".join(words(10 + i, rng.randrange(40)) + (shared[rng.randrange(30):] if i % 2 else []) + words(50 + i, 9))
             for i in range(30)}
    texts |= {40: "de " * 70, 41: None, 42: "", 43: "de\x0bde " * 20, 44: texts[3], 45: "é ü " * 25}
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (i, len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    got = passage_dedup.without_repeated_passages(documents(list(texts.items())), part_size=part_size)
    assert sorted(rows(got)) == sorted(want.values())
    assert rows(passage_dedup.without_repeated_passages(documents([]))) == []


def test_benchmark_hits_match_brute_force(spark, documents):
    items = {1: words(7, 30, 30), 2: words(8, 12, 30), 3: words(9, 3, 30), 4: [], 5: words(7, 30, 30)}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(6, None)], "item_id long, text string")
    texts = {i: words(20 + i, 200, 30) for i in range(20)}
    texts |= {30: items[1][5:15], 31: items[1][5:14], 32: ["x"] + items[3] + ["y"], 33: []}
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(documents([(i, ", ".join(w).upper()) for i, w in texts.items()] + [(34, None)]),
                                                             table, block_words=35).collect()}
    for i, own in texts.items():
        hit, found = set(), set()
        for item, w in items.items():
            size = min(10, len(w))
            for k in range(len(w) - size + 1 if w else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == w[k:k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(found))
    assert got[34].n_words == 0 and got[30].n_hit == 10 and got[31].n_hit == 0


def test_decontaminated_documents_go_or_lose_the_passage(spark, documents):
    item = " ".join(words(7, 12))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(1, "clean text"), (2, f"before it. {item}! after it " + "and on " * 20), (3, item), (4, None)])
    assert sorted(r.doc_id for r in decontaminate.decontaminated(docs, items).collect()) == [1, 4]
    cut = decontaminate.decontaminated(docs, items, max_coverage=0.5)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "clean text", 2: "before it. ! after it " + "and on " * 20, 4: None}


def test_dropping_documents_shuffles_no_text(spark, tmp_path, documents):
    item = " ".join(words(700, 12))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    path = str(tmp_path / "documents")
    documents([(i, " ".join(words(i, 3000))) for i in range(40)] + [(50, item), (51, LONG), (52, LONG)]).write.parquet(path)
    # Stands for a corpus too large to be sent to every task.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        docs = spark.read.parquet(path)
        for kept, gone in ((decontaminate.decontaminated(docs, items), {50}), (near_dedup.without_near_copies(docs), {52})):
            assert {r.doc_id for r in kept.select("doc_id").collect()} == {*range(40), 50, 51, 52} - gone
            plan = kept._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_texts_reach_python_in_small_batches(spark, documents):
    def sizes(batches):
        for batch in batches:
            yield batch[["text"]].assign(text=str(batch["text"].str.len().sum()))[:1]

    working.use_small_batches(spark)
    docs = documents([(1, LONG)]).select("text").crossJoin(spark.range(0, 200, 1, 1))
    found = [int(r.text) for r in docs.select("text").mapInPandas(sizes, "text string").collect()]
    assert sum(found) == 200 * len(LONG) and max(found) < 8_000_000


def test_packed_pieces_are_the_documents(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    plain = Tokenizer.from_file(f"{path}.json")
    texts = {1: "two  spaces\n \n and\t tabs ", 2: None, 3: "", 4: LONG, 5: "a b <|endoftext|> c\x00d", 6: " x", 7: "x   y",
             8: "<|endoftext|>", 9: "long" + " " * 1_100_000 + "space <|endoftext|>  "}
    texts |= {i: " ".join(words(i, i * 7)) for i in range(10, 40)}
    pieces = packing.pack_documents(documents(list(texts.items())), f"{path}.tiktoken", capacity=256).collect()
    placed = {}
    for i, text in texts.items():
        ids, at = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.length for p in mine[1:]] == [256] * (len(mine) - 1)
        for p in mine:
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
            placed.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert at == len(ids)
    for places in placed.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(placed) <= -(-sum(p.length for p in pieces) // 256) + 1


def test_url_rules(spark):
    rule = url_filter.UrlRule
    rules = [rule("block", "example.com", "/en/"), rule("allow", "www.example.com", "/en/"), rule("block", "a*z.org", "/?/"),
             rule("block", "net", "/" + "p" * 80)]
    urls = {"HTTP://m.Example.COM/en/1?q": "block", "http://www.example.com/en/": "allow", "http://notexample.com/en/": None,
            "http://x.org/.example.com/en/": None, "http://abz.org/k/": "block", "http://abz.org/kk/": None, "example.com/en/": None,
            None: None, "": None, "http://q.net/" + "p" * 90: "block", "http://q.net/" + "p" * 79: None, "http://h?u=http://example.com/en/": None}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, default="other").collect()}
    assert [got[i].verdict for i in range(len(urls))] == [v or "other" for v in urls.values()]
    assert (got[0].host, got[0].path, got[11].host, got[11].path, got[7].host) == ("m.example.com", "/en/1", "h", "", "")
    assert rows(url_filter.judge_urls(pages.limit(0), rules)) == []


def test_pseudonyms_keep_formats_and_links(documents):
    # Made-up personal data: a test card number, addresses for documentation, fictional phone numbers.
    text = "card 4111-1111-1111-1111, jo.81@mail.example.com 203.0.113.9 +1 (555) 555-0100 born 1980-02-29 or 01.03.1980"
    docs = documents([(1, text), (2, "again " + text), (3, "4111111111111112 is no card, 999.1.1.1 no address, v1.2.3 no date 2021-02-30"),
                      (4, None), (5, ""), (6, LONG + " jo.81@mail.example.com")])
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(docs, "secret").collect()}
    assert got[2].text == "again " + got[1].text and got[1].n_replaced == 6
    new = re.fullmatch(r"card (\d{4}-\d{4}-\d{4}-\d{4}), (\w\w\.\w\w)@mail\.example\.com (\d+\.\d+\.\d+\.\d+) "
                       r"\+1 \(\d{3}\) \d{3}-\d{4} born (\d{4}-\d\d-\d\d) or \d\d\.\d\d\.\d{4}", got[1].text)
    assert new and not set(new.groups()) & set(re.split("[ ,@]+", text))
    digits = [int(d) for d in new[1].replace("-", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert got[3].n_replaced == 0 and "4111111111111112" in got[3].text and "2021-02-30" in got[3].text
    assert got[4].text is None and got[5].text == "" and "jo.81" not in got[6].text


def test_pseudonyms_of_values_side_by_side(documents):
    # Made-up personal data: test card numbers and fictional phone numbers.
    card, other, amex = "4111 1111 1111 1111", "5500 0000 0000 0004", "3782 822463 10005"
    texts = ["4111111111111111 12/27", f"{card} 2027", f"{card} 123", f"2024 {card}", f"{card} {other}", f"{amex} {card}", f"{card} 555 123 4567",
             "2024-01-15 2024-02-16", "555 123 4567 555 987 6543", f"2024-01-15 {card}", f"{card} 2024-01-15", "4111-1111-1111-1112 123"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(documents(list(enumerate(texts + [card, other, amex]))), "k").collect()}
    one = {card: got[12].text, other: got[13].text, amex: got[14].text}
    assert [got[i].n_replaced for i in range(12)] == [1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 0]
    assert got[0].text == one[card].replace(" ", "") + " 12/27" and got[1].text == f"{one[card]} 2027" and got[2].text == f"{one[card]} 123"
    assert got[3].text == f"2024 {one[card]}" and got[4].text == f"{one[card]} {one[other]}" and got[5].text == f"{one[amex]} {one[card]}"
    for i in (6, 7, 8, 9, 10):
        assert not set(re.findall(r"\d{3,}", texts[i])) & set(re.findall(r"\d{3,}", got[i].text))


def test_pseudonyms_of_short_addresses_need_no_other_number(documents):
    got = [r.text for r in pseudonyms.pseudonymised(documents([(1, "at 8.8.8.8"), (2, "at 8.8.8.8 since 1999")]), "k").sort("doc_id").collect()]
    assert "8.8.8.8" not in got[0] and got[1] == got[0] + " since 1999"


def test_pseudonyms_of_dates_keep_the_order_of_day_and_month(documents):
    docs = documents([(1, "2024-12-25"), (2, "25/12/2024"), (3, "12/25/2024"), (4, "13/25/2024"), (5, "02.30.2024")])
    got = [r.text for r in pseudonyms.pseudonymised(docs, "k").sort("doc_id").collect()]
    year, month, day = got[0].split("-")
    assert got == [got[0], f"{day}/{month}/{year}", f"{month}/{day}/{year}", "13/25/2024", "02.30.2024"] and got[0] != "2024-12-25"


def test_pseudonyms_of_values_as_people_write_them(documents):
    # Made-up personal data: fictional phone numbers and addresses of example domains.
    texts = ["+33 1 23 45 67 89", "+49 30 1234567", "+34 912 345 678", "+15551234567", "_anna@example.com", "josé.perez@example.com",
             "xy@bücher.example", "1/5/1980", "1980-01-05T10:00:00", "+1 555 123 4567"]
    got = [r.text for r in pseudonyms.pseudonymised(documents(list(enumerate(texts))), "k").sort("doc_id").collect()]
    assert all(new != old for new, old in zip(got, texts))
    assert [re.sub(r"\d", "0", new) for new in got[:4]] == [re.sub(r"\d", "0", old) for old in texts[:4]]
    assert got[0].startswith("+33 ") and got[5].endswith("@example.com") and got[8].endswith("T10:00:00")
    assert got[3] == got[9].replace(" ", "")


def test_pseudonyms_in_a_table_of_figures(documents):
    # A made-up test card number between 10,000 numbers of four digits.
    rng = random.Random(4)
    figures = [str(rng.randrange(1000, 10_000)) for _ in range(10_000)]
    begin = time.monotonic()
    got = pseudonyms.pseudonymised(documents([(1, " ".join(figures)), (2, "4111 1111 1111 1111 " + " ".join(figures))]), "k").sort("doc_id").collect()
    assert time.monotonic() - begin < 60
    assert all(len(r.text.split()) == 10_000 + 4 * (r.doc_id == 2) for r in got) and "4111 1111" not in got[1].text


def test_pseudonyms_are_a_permutation(spark, documents):
    docs = documents([(i, f"203.0.{i // 256}.{i % 256}") for i in range(2000)])
    got = [r.text for r in pseudonyms.pseudonymised(docs, "k").collect()]
    assert len(set(got)) == 2000


def test_texts_alike_agree_on_a_sketch_at_any_length():
    rng, pairs = random.Random(9), []
    while len(pairs) < 1500:
        base = words(rng.random(), rng.randrange(8, 400))
        changed = set(rng.sample(range(len(base)), rng.randrange(0, len(base) // 25 + 2)))
        other = near_text(base, changed).split()[:rng.randrange(len(base) * 4 // 5, len(base) + 1)]
        (_, a), (_, b) = near_dedup.shingles([" ".join(base).encode(), " ".join(other).encode()])
        share = near_dedup.aligned_share(a.astype(np.uint32), b.astype(np.uint32))
        if 0.8 <= share <= 0.9:
            pairs.append((share, len(np.intersect1d(near_dedup.order_sketches(a), near_dedup.order_sketches(b))) > 0))
    found = sum(met for _, met in pairs) / len(pairs)
    assert found >= 0.99, found
