"""Links between near-duplicate classes that share an inverted list, on made-up sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from filmtally.llm import near_duplicates
from filmtally.llm.near_duplicates import confirmed, listed_pairs
from tests.llm.test_components import plain_components


def similar(x, y):
    return 4 * len(x & y) >= 3 * len(x | y)


@pytest.mark.parametrize("together", [10_000, 7])
def test_listed_pairs_lose_no_link_and_drop_distant_sets(spark, monkeypatch, together):
    """A family of edited copies on both sides of the threshold, in each width of map, also when a list is dealt into blocks."""
    monkeypatch.setattr(near_duplicates, "TOGETHER", together)
    draw = random.Random(3)
    sets = {}
    for family, size in enumerate([120, 780, 1590, 5000]):
        base = [draw.getrandbits(62) for _ in range(size)]
        for copy in range(20):
            kept = draw.sample(base, size - copy * size // 50)
            sets[100 * family + copy] = set(kept) | {draw.getrandbits(62) for _ in range(size - len(kept))}
    full = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "_node long, _hashes array<long>")
    lists = [(h, k, len(v), min(160, len(v)), k, len(sets)) for k, v in sets.items() for h in (1, 2)]
    placed = spark.createDataFrame(lists, "_hash long, _node long, _n long, _shared int, _root long, _size long")
    pairs = listed_pairs(placed, full)
    found = sorted(map(tuple, pairs.collect()))
    linked = [(a, b) for a in sorted(sets) for b in sorted(sets) if a < b and similar(sets[a], sets[b])]
    assert len(found) == len(set(found))
    assert set(found) <= set(linked)
    assert plain_components(found) == plain_components(linked)
    joined = plain_components(linked)
    fewest = len(joined) - len({root for _, root in joined})
    assert len(found) == fewest if together > len(sets) else fewest <= len(found) < len(linked)
    assert sorted(map(tuple, confirmed(pairs, full).collect())) == found


def test_a_family_gives_fewer_links_than_it_has_classes(spark):
    """All copies are similar to each other, in several lists; some are joined already."""
    base = list(range(0, 3000, 7))
    sets = {k: base[: 10 * k] + base[10 * k + 10 :] for k in range(40)}
    full = spark.createDataFrame(list(sets.items()), "_node long, _hashes array<long>")
    lists = [(h, k, len(v), 160, min(k, 30)) for k, v in sets.items() for h in (1, 2, 3)]
    placed = spark.createDataFrame(lists, "_hash long, _node long, _n long, _shared int, _root long")
    found = listed_pairs(placed, full).collect()
    joined = [(k, 30) for k in range(31, 40)]
    assert len(found) == 30
    assert {root for _, root in plain_components([*map(tuple, found), *joined])} == {0}


def test_maps_differ_in_no_more_bits_than_sets_in_elements():
    draw = np.random.default_rng(1)
    for size in (300, 1000, 2000):
        x = np.unique(draw.integers(0, 2**62, size))
        y = np.concatenate([x[40:], draw.integers(0, 2**62, 35)])
        width, folded = near_duplicates.folded_maps([near_duplicates.parity_map(s) for s in (x, y)])
        a, b = folded[int(width.min())]
        assert 0 < np.bitwise_count(a ^ b).sum() <= 75
