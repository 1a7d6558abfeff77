"""The dataset manifest against a tree built in a loop.  The documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest

from filmtally.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, _hash string, leaf string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the joined hashes to its left and right on the way up."""
    paths, level, above = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(above):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            paths[i].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        level = [digest("".join(level[k : k + 8])) for k in range(0, len(level), 8)]
        above = [at // 8 for at in above]
    return level[0], paths


def expected(rows):
    hashed = sorted(((r[2] is not None, r[2] or "", r[0] is not None, r[0] or 0, plain_leaf(r[0], r[3], r[2], r[4], r[1]), plain_leaf(r[0], r[3], r[2], r[4], r[5])) for r in rows))
    groups = [list(g) for _, g in groupby(hashed, key=lambda h: h[:2])]
    trees = [plain_tree([h[4] for h in g]) for g in groups]
    root, tops = plain_tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for h, path in zip(group, paths):
            at = h[5]
            for left, right in path + top:
                at = digest(left + at + right)
            out.append((h[3], h[4], subroot, root, tuple(path + top), at, at == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    """One nested level makes blocks of blocks of blocks even for few rows."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, f"Text {i} ä", ["en", "de", None, "", "ja"][i % 5 if i < 25 else 0], "s", i, f"Text {i} ä" if i % 3 else f"text {i} ä", "x", "y") for i in range(620)]
    rows += [(2000, None, "one", None, None, None, "x", "y"), (2001, "", "zh", "s", 0, "", "x", "y"), (None, "w" * 300_000, "zh", "s", 1, "", "x", "y")]
    rows += [rows[7]] * 20 + [(7, "another text", "en", "s", 1, "another text", "x", "y")]
    got = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "received").collect()
    got = sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.path), r.folded_root, r.verified) for r in got)
    assert got == expected(rows)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "a", "x", "y")], SCHEMA)
    (row,) = manifest.build_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == plain_leaf(1, "s", "en", 1, "a")
    assert row.path == [] and row.verified
    assert manifest.build_manifest(docs.limit(0)).count() == 0
