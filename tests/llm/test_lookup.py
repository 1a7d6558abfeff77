"""Keys found by their hash against a binary search.  The keys are made up for the tests."""

import numpy as np
import pytest

from filmtally.llm.language import Lookup


@pytest.mark.parametrize("n", [0, 1, 2, 50, 20_000])
def test_lookup_equals_a_search(n):
    draw = np.random.default_rng(n)
    keys = np.unique(draw.integers(-(2**63), 2**63 - 1, n))
    asked = np.concatenate([draw.permutation(keys), draw.integers(-(2**63), 2**63 - 1, 500), [0, -1]])
    place, known = Lookup(keys).find(asked)
    assert (known == np.isin(asked, keys)).all()
    assert (keys[place[known]] == asked[known]).all()
