"""Connected components against a plain search, on made-up links."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from filmtally.llm.near_duplicates import components, rows_of


def plain_components(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        open_nodes = [start] if start not in root else []
        while open_nodes:
            node = open_nodes.pop()
            if node not in root:
                root[node] = start
                open_nodes += near[node]
    return sorted(root.items())


def test_components_equal_a_search(spark):
    """A long chain, a star, a ring, random links, repeated ones and a node linked with itself."""
    draw = random.Random(5)
    chain = list(range(-20, 20))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, x) for x in range(90, 130)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(7, 7), (500, 500)] + links[:5]
    found = components(spark.createDataFrame(links, "_a long, _b long")).collect()
    assert sorted(map(tuple, found)) == plain_components(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "_a long, _b long")).count() == 0


def test_few_rows_travel_to_be_chosen_by_key(spark):
    """Rows of listed keys are found, repeated ones too; most others are left out before the join moves them."""
    rows = spark.range(-20_000, 20_000).selectExpr("id div 2 AS doc_id", "'a text' AS text")
    for one_of in (3, 500, 10**9):
        keys = rows.select("doc_id").where(F.pmod(F.xxhash64("doc_id", F.lit("k")), F.lit(one_of)) == 0)
        found, plain = rows_of(rows, keys), rows.join(keys, "doc_id", "left_semi")
        assert found.columns == rows.columns and found.count() == plain.count() and found.exceptAll(plain).isEmpty()
    plan = rows_of(rows, keys)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("getbit") > plan.index("Join Inner, (doc_id") and "LeftSemi" not in plan
