"""The text operators against brute force, exact round trips and held-out rows.

All texts, pages and lists here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import zlib

import numpy as np
import pytest

from filmtally.llm import (
    compression,
    context_tree,
    decontamination,
    language,
    lines,
    main_text,
    near_duplicates,
    packing,
    sharding,
    toxicity,
    urls,
)

DOCS = "doc_id long, text string, source string, _node string"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, a null and an empty text, a null id, a repeated row, a very long text and a clashing column."""
    base = words(120, 1)
    texts = [base, base, base + " tail", words(90, 2), None, "", "  \n ", "one two", "one two", words(30_000, 3)]
    rows = [(i, t, f"site{i % 4}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None)], DOCS).repartition(3)


def test_packing_round_trip(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd_docs, path, window=256, with_ids=True).collect()
    text = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for i in (0, 4, 5, 9):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = np.array([*encoder.encode(text[i], add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(r.ids for r in own) == want
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(want) // 4 for r in own)
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256


def test_token_ids_equal_those_of_tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, other = packing.encoder(path), Tokenizer.from_file(path)
    parts = ["a", "B's", " ", "  ", "\n", "\t", "12", "½", "!!", "<|endoftext|>", "é", "日本", "\u3000", "\x85", "\x00", "😀"]
    draw = random.Random(0)
    texts = ["".join(draw.choices(parts, k=draw.randrange(20))) for _ in range(2000)]
    for text in [*texts, "a" + " " * 1_500_000 + "b"]:
        assert own(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit_decreasing([6, 5, 4, 3], 10) == [(0, 0), (1, 0), (0, 6), (1, 5)]
    assert packing.best_fit_decreasing([], 10) == []


def test_counts_of_a_text():
    text = "a b c a b c\nx #\nx #\n\n"
    assert compression.text_counts(text, text.encode()) == (10, 10, 2, 1, 6)
    assert compression.text_counts("", b"") == (0, 0, 0, 0, 0)


def test_compression_bands_reject_repetition(spark):
    good = [words(300, i) for i in range(60)]
    bad = [" ".join(w for w in words(12, i).split() for _ in range(25)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*good, *bad, None])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    rows = compression.judge(docs, compression.learn_bands(docs, labels)).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))


def test_chain_marginals_equal_enumeration():
    draw = np.random.default_rng(0)
    energy, first, steps = draw.normal(size=7), np.array([1, 0, 0, 1, 0, 0, 0], bool), draw.normal(size=(2, 2))
    weight = {}
    for code in range(128):
        state = [code >> k & 1 for k in range(7)]
        score = sum(e for e, s in zip(energy, state) if s)
        weight[tuple(state)] = np.exp(score + sum(steps[state[t - 1], state[t]] for t in range(1, 7) if not first[t]))
    total = sum(weight.values())
    want = [sum(w for s, w in weight.items() if s[t]) / total for t in range(7)]
    assert np.allclose(toxicity.marginals(energy, first, steps)[0], want)


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(0)
    rows = []
    for i in range(400):
        own = words(60, i).split()
        if i % 4 == 0:
            own[draw.randrange(60)] = "zzvile" + draw.choice("abcdef")
        rows.append((i, " ".join(own), i % 4 == 0))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i < 300], "doc_id long, toxic int")
    found = toxicity.score_documents(spark, docs, toxicity.learn(docs, labels), "score").collect()
    assert len(found) == 402
    for r in found:
        if r.doc_id is not None and 300 <= r.doc_id < 400:
            assert (r.score >= 0.3) == (r.doc_id % 4 == 0)
            assert all(r.text[s.start : s.end].startswith("zzvile") for s in r.score_spans)


def test_url_lists_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("spam", "bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("ads", "ok.example/ads/", "add", day(1)), ("x", None, "add", day(1))],
        "list string, pattern string, action string, at timestamp",
    )
    urls_seen = [("http://a.bad.example/x", 4), ("http://a.bad.example/x", 5), ("https://bad.example:80/?q", 10), ("http://ok.example/ads/1", 3), ("http://ok.example/adsx", 3), (None, 3), ("http://notbad.example", 6)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n) in enumerate(urls_seen)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id for r in urls.judge_captures(captures, entries).collect() if r.blocked} == {1, 3}


def byte_model(texts: list[bytes], depth: int, asked: np.ndarray) -> np.ndarray:
    """Log10 probabilities of the runs ``asked``, by a tree of ``texts`` in one part."""
    seen, n = context_tree.runs(texts, depth)
    code = np.union1d(seen, asked)
    times = np.zeros(len(code), np.int64)
    times[np.searchsorted(code, seen)] = n
    top = context_tree.join_parts(context_tree.summary(code, times, depth))
    return context_tree.log_probabilities(code, times, depth, top)[np.searchsorted(code, asked)]


def test_url_lists_hold_deep_paths(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("a", "h.example/a/b/c/d/e/f", "add", day(1)), ("a", "h.example/a/b/c/d/e/f", "remove", day(3)), ("a", "h.example/a/b/c/d/e/f", "add", day(5)), ("b", "h.example/a", "add", day(5))]
    entries = spark.createDataFrame(rows, "list string, pattern string, action string, at timestamp")
    captures = spark.createDataFrame([(n, "http://h.example/a/b/c/d/e/f/g?x", day(n)) for n in (2, 4, 6)], "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: (r.lists, r.pattern) for r in urls.judge_captures(captures, entries).collect()}
    assert found == {2: (["a"], "h.example/a/b/c/d/e/f"), 4: ([], None), 6: (["a", "b"], "h.example/a/b/c/d/e/f")}


def test_byte_model_sums_to_one_and_learns():
    texts = [words(80, i).encode() for i in range(40)]
    seen, _ = context_tree.runs(texts, 4)
    contexts = np.unique(seen >> np.uint64(8))[::50]
    every = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    assert np.allclose((10.0 ** byte_model(texts, 4, every)).reshape(-1, 256).sum(axis=1), 1, atol=1e-4)
    log10 = byte_model(texts, 4, seen)
    one_by_one = [log10[np.searchsorted(seen, context_tree.run_codes([t], 4)[0])].sum() for t in texts]
    codes, starts = context_tree.run_codes(texts, 4)
    assert np.allclose(np.add.reduceat(log10[np.searchsorted(seen, codes)], starts), one_by_one, atol=1e-3)
    assert np.mean(one_by_one) > -np.mean([len(t) for t in texts]) * np.log10(12)


def test_byte_model_keeps_rare_contexts_of_a_large_corpus(spark, monkeypatch):
    """A passage seen 12 times among a million other bytes is expected, also when the tree is cut into parts."""
    rare = "xylyl quartz vow jump"
    rows = [(i, words(1000, i)) for i in range(200)] + [(1000 + i, rare) for i in range(12)] + [(2000, rare), (2001, "lyxyl ztraug wov pmuj"), (2002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = []
    for part_runs, frequent in ((1 << 20, 1 << 20), (20_000, 1000)):
        monkeypatch.setattr(context_tree, "PART_RUNS", part_runs)
        scored = language.score_texts(docs, docs["doc_id"] >= 2000, frequent_runs=frequent).collect()
        found.append({r.doc_id: r.score for r in scored})
    assert len(found[0]) == len(rows) and found[0] == pytest.approx(found[1], abs=1e-2)
    assert found[0][2000] > -0.5 * len(rare) > found[0][2001]


def test_word_baseline_equals_brute_force(spark, odd_docs):
    from pyspark.sql import functions as F

    held = F.col("doc_id") == 3
    rows = language.score_texts(odd_docs, held, frequent_words=20, depth=3).collect()
    texts = [(r.doc_id, [*(r.text or "").split(), " "]) for r in odd_docs.collect()]
    counts: dict[str, int] = {}
    for i, own in texts:
        for w in own if i != 3 else ():
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    want = sorted((-1 if i is None else i, len(own), round(sum(np.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in own), 3)) for i, own in texts)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, round(r.base_score, 3)) for r in rows) == want


def test_shards_fit_and_hold_every_row(odd_docs):
    rows = sharding.assign_shards(odd_docs.where("doc_id is null or doc_id < 9"), limit_bytes=1500).collect()
    size: dict[str, int] = {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + r.n_bytes
    assert len(rows) == 11 and len(size) > 1
    assert max(size.values()) <= 1500


def test_a_key_over_the_limit_is_split_by_bytes(spark):
    """One source has a long and a short text in turn, another only copies of one row."""
    rows = [(i, "x" * (900 if i % 2 else 10) + str(i), "large") for i in range(120)] + [(1, "y" * 400, "copies")] * 30 + [(i, words(5, i), f"s{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    size: dict[str, int] = {}
    found = sharding.assign_shards(docs, keys=["source"], limit_bytes=2000).collect()
    for r in found:
        size[r.shard] = size.get(r.shard, 0) + r.n_bytes
    assert sorted((r.doc_id, r.text, r.source) for r in found) == sorted(rows)
    assert max(size.values()) <= 2000


def test_lines_that_spread_go_from_all_but_one(spark):
    shared, local = words(25, 1), words(25, 2)
    rows = [(i, f"{words(9, 10 + i)}\n{shared}\n{local if i < 2 else 'Hi.'}", "a" if i < 2 else f"s{i}") for i in range(6)]
    docs = spark.createDataFrame([*rows, (7, None, "b"), (None, shared, "c")], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in lines.remove_spread_lines(docs).collect()}
    assert found[0].text == rows[0][1] and found[7].text is None and found[None].text == shared
    assert local in found[1].text and all(shared not in found[i].text and found[i].removed_lines == 1 for i in range(1, 6))


def test_short_tabbed_and_unspaced_lines_are_counted(spark):
    tabbed, unspaced = words(60, 1).replace(" ", "\t"), "".join(chr(0x4E00 + 7 * i) for i in range(120))
    rows = [(i, f"{words(9, 10 + i)}\nHome\nSome menu entry here{chr(13) * (i % 2)}\n" + (f"{tabbed}\n{unspaced}" if i < 2 else "Hi"), f"s{i if i < 35 else 2}") for i in range(40)]
    rows = [(i, t if i < 12 else t.replace("Some menu", f"Other {i}").replace("Hi", f"Hi {i % 4}"), s) for i, t, s in rows]
    found = {r.doc_id: r.text.split("\n") for r in lines.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == rows[0][1].split("\n")
    assert found[1] == [words(9, 11)]
    assert all("Home" not in found[i] for i in range(1, 40)) and all(f"Hi {i % 4}" in found[i] for i in range(12, 40))


def test_benchmark_items_are_found_whole(spark):
    items = [(i, f"{words(20, i)}? {words(3, 50 + i)}.") for i in range(30)]
    docs = [(i, f"{words(150, 100 + i)} {items[i][1].upper()} {words(70, 200 + i)}") for i in range(0, 30, 3)]
    docs += [(99, words(500, 300)), (98, None), (97, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "a b")], "item_id long, text string")
    for options in ({}, {"max_bytes": 1000}):
        found = decontamination.find_items(spark, frame, benchmark, **options).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(0, 30, 3)}
    assert {r.doc_id for r in decontamination.remove_contaminated(spark, frame, benchmark).collect()} == {97, 98, 99}


def test_short_benchmark_items_are_found_as_exact_runs(spark):
    items = [(1, "Capital of France? Paris."), (2, "法国的首都是哪里？巴黎。"), (3, "天空？蓝。"), (4, "?!")]
    docs = [(1, "We ask: capital of France? PARIS. Next"), (2, "capital of Paris, France"), (3, "问题：法国的首都是哪里？巴黎。下一题"), (4, "看天空？蓝。好"), (5, "蓝天空"), (6, None)]
    found = decontamination.find_items(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (4, 3)}


def test_scores_do_not_depend_on_the_parts_of_a_benchmark(spark):
    items = [(i, f"{'the of' if i % 3 else 'zoo yak'} {words(20, i)}? {words(3, 50 + i)}.") for i in range(30)]
    docs = [(i, " ".join(t.split()[:2] + t.split()[7:])) for i, t in items]
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (
        {(r.doc_id, r.item_id): r.score for r in decontamination.find_items(spark, frame, benchmark, **options).collect()} for options in ({}, {"max_bytes": 1500})
    )
    assert len(whole) >= 20 and parts == pytest.approx(whole)


def test_near_duplicate_groups_equal_brute_force(spark, odd_docs):
    draw, rows = random.Random(5), []
    for family in range(6):
        base = words(90, 400 + family).split()
        for _ in range(8):
            own = list(base)
            for _ in range(draw.randrange(0, 5)):
                own[draw.randrange(90)] = "edit" + str(draw.randrange(99))
            rows.append((100 + len(rows), " ".join(own), "s", None))
    docs = odd_docs.unionByName(spark.createDataFrame(rows, DOCS))
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        own = (r.text or "").split()
        sets[r.doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 4 * len(x & y) >= 3 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.component_id == root.get(r.doc_id) and r.kept == (r.component_id == r.doc_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])


def test_main_text_of_a_page(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
        "<article><h1>A title</h1><p>First &amp; best,\n of <b>all</b> the lines we have. It is long enough.<p>Second one, also prose.</p>"
        "<div class=comments><p>I agree, nice post.</p></div></article><footer>&copy; me</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.extract_text(spark, pages, main_text.learn(main_text.example_pages())).collect()}
    assert rows[1].text == "A title\n\nFirst & best, of all the lines we have. It is long enough.\n\nSecond one, also prose."
    assert rows[1].n_chars == len(rows[1].text) and rows[2].text == rows[None].text == ""


def test_main_text_keeps_what_follows_an_icon():
    page = main_text.Page(
        "<article><p>An icon <svg class='a>b' viewBox=\"0 0 1 1\"/> and a drawing <svg><text>no</text></svg> stand here.</p>"
        "<p>The area is <math><mi>r</mi><mo>+</mo><mn>2</mn></math> in all<math/>.</p><object>An object.</object><noscript><p>No script.</p></noscript></article>"
    )
    assert page.text([1.0] * len(page.tags)) == "An icon and a drawing stand here.\n\nThe area is r+2 in all.\n\nAn object.\n\nNo script."


def test_main_text_on_held_out_pages():
    model, wrong, total = main_text.learn(main_text.example_pages()), 0, 0
    for source in main_text.example_pages(60, seed=9):
        page = main_text.Page(source)
        chance, _ = model.marginals(page, page.evidence())
        for p, label, letters in zip(chance, page.labels, page.letters):
            wrong += letters > 0 and (p >= 0.5) != (label == "yes")
            total += letters > 0
    assert wrong < 0.03 * total


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert lines.remove_spread_lines(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert language.score_texts(none, none["doc_id"] == 1).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_documents(spark, none, toxicity.learn(none, labels)).count() == 0
    assert compression.judge(none, compression.learn_bands(none, labels)).count() == 0
