"""Parity sketches never overstate how much two shingle sets differ."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from salescope.llm import shingle_join
from salescope.llm.shingle_join import _folded, sketch
from salescope.llm.text_hashes import mix


def test_sketches_differ_in_no_more_bits_than_sets_differ_in_shingles():
    universe = mix(np.arange(1, 400, dtype=np.uint64))
    random = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.sort(random.choice(universe, random.integers(1, 200), replace=False)) for _ in range(2))
        differing = np.bitwise_count(sketch(a, 256) ^ sketch(b, 256)).sum()
        assert differing <= len(np.setxor1d(a, b))


def test_folding_gives_the_shorter_sketch():
    shingles = mix(np.arange(1, 150, dtype=np.uint64))
    assert np.array_equal(_folded(sketch(shingles, 1024), 128), sketch(shingles, 128))


def test_sets_that_can_be_similar_share_the_larger_ones_band():
    for similarity in (Fraction("0.3"), Fraction("0.5"), Fraction("0.7"), Fraction("0.8")):
        for size in range(1, 300):
            home = shingle_join.bands_of(size, similarity)[0]
            assert all(home in shingle_join.bands_of(less, similarity) for less in range(-(-size * similarity // 1), size))
