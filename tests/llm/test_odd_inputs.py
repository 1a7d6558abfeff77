"""Broken markup, short benchmark items, and columns named like the operators' own.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
import time

import pytest
from pyspark.sql import functions as F

from filmtally.llm import decontamination, lines, sharding, urls
from filmtally.llm.main_text import Page

OWN = ("_doc", "_gone", "_kept", "_row", "_lines", "_key", "_bucket", "_by", "_place", "_columns", "_url", "_at", "_capture", "_pattern")


@pytest.fixture(scope="module")
def clashing(spark):
    rows = [(i, f"site{i % 3}", "same line of the site\nown words " + str(i), f"http://a{i}.example/x", dt.datetime(2024, 1, 1)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, url string, fetched_at timestamp")
    return docs.withColumns({c: F.lit("kept") for c in OWN})


def test_columns_named_like_own_ones_stay(spark, clashing):
    entries = spark.createDataFrame([("l", "a1.example", "add", dt.datetime(2023, 1, 1))], "list string, pattern string, action string, at timestamp")
    results = [
        lines.remove_spread_lines(clashing, min_sites=2),
        sharding.assign_shards(clashing, limit_bytes=200),
        urls.judge_captures(clashing, entries),
    ]
    for got in results:
        assert got.columns[: len(clashing.columns)] == clashing.columns
        assert got.where(" AND ".join(f"{c} = 'kept'" for c in OWN)).count() == 30
    assert results[0].agg(F.sum("removed_lines")).first()[0] == 29
    assert results[2].where("blocked").count() == 1


@pytest.mark.parametrize("part", ["<a", "<a '", '<a "', "<svg ", "<!", "</", "<script", '<p class="', "<", "<a href='x\" "])
def test_broken_markup_takes_linear_time(part):
    begin = time.perf_counter()
    Page(part * (400_000 // len(part)))
    assert time.perf_counter() - begin < 5


def test_an_item_of_one_word_removes_nothing(spark):
    docs = spark.createDataFrame([(1, "We went to Paris in May"), (2, "the answer to all of it is forty two they say")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, "answer to all of it is")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.remove_contaminated(spark, docs, items).collect()] == [1]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(spark, docs, items).collect()} == {(1, 1), (2, 2)}


def test_words_of_a_line(spark):
    """The fast pattern counts as one that names the exceptions."""
    texts = ["one  two\tthree", "x" * 45, "中文字 and ひらがな", "ภาษาไทย ok", "Größe ß 😀😀 a", "\x01\x1c b c  ", "", "a෿฀ༀ႟Ⴀ"]
    plain = re.compile(rf"[{lines.TWO}]{{1,2}}|[{lines.FOUR}]{{1,4}}|[^ \t\n\x0b\f\r{lines.TWO}{lines.FOUR}]{{1,20}}")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", F.regexp_count("t", F.lit(lines.WORD)).alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == [len(plain.findall(t)) for t in texts]
