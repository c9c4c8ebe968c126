"""Tests for edit distance and its lower bound, checked against brute force on synthetic edits."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import prose
from tierhouse.llm.edits import StripFilter, within_edits
from tierhouse.llm.openings import PrefixFilter

ALPHABETS = ["ab", "abcdefgh é😀", "".join(map(chr, range(0x4E00, 0x4F00)))]


def damaged_pair(seed: int) -> tuple[str, str]:
    rng, alphabet = Random(seed), ALPHABETS[seed % 3]
    original = rng.choices(
        alphabet, k=rng.choice([1, 5, 63, 64, 65, 128, 129, 300, 700])
    )
    edited = list(original)
    for _ in range(rng.randint(1, 1 + len(original) // 5)):
        pos = rng.choice([0, len(edited), *[rng.randint(0, len(edited))] * 3])
        edited[pos : pos + rng.randrange(4)] = rng.choices(alphabet, k=rng.randrange(4))
    return "".join(original), "".join(edited) or "z"


@pytest.fixture(scope="module")
def distances():
    return {
        pair: brute_force.edit_distance(*pair) for pair in map(damaged_pair, range(400))
    }


def test_within_edits_is_exact_at_distance_boundary(distances):
    for pair, distance in distances.items():
        assert within_edits(*pair, int(distance))
        assert not distance or not within_edits(*pair, int(distance) - 1)


def test_strip_filter_has_no_false_negatives(distances):
    strip_filter = StripFilter([text for pair in distances for text in pair])
    left = 2 * np.arange(len(distances))
    assert strip_filter.may_be_within(
        left, left + 1, np.array(list(distances.values()))
    ).all()


def test_strip_filter_rejects_unrelated_texts():
    strip_filter = StripFilter(
        [prose(seed, 200)[: 20 + seed // 2 * 7] for seed in range(200)]
    )
    left = np.arange(0, 200, 2)
    assert not strip_filter.may_be_within(
        left, left + 1, strip_filter.lengths[left] // 5
    ).any()


@pytest.mark.parametrize("slack", [0, 1, 30])
def test_prefix_filter_has_no_false_negatives(distances, slack):
    prefix_filter = PrefixFilter([text for pair in distances for text in pair])
    left = np.arange(2 * len(distances)).repeat(33)
    max_edits = np.array(list(distances.values()))[left // 2] + slack
    assert prefix_filter.may_be_within(left, left ^ 1, max_edits).all()


def test_prefix_filter_is_exact_for_short_texts_with_small_alphabet():
    texts = ["".join(Random(seed).choices("abc", k=1 + seed % 8)) for seed in range(60)]
    distance_matrix = np.array(
        [[brute_force.edit_distance(a, b) for b in texts] for a in texts]
    )
    left, right, max_edits = np.indices((60, 60, 8)).reshape(3, -1)
    actual = PrefixFilter(texts).may_be_within(left, right, max_edits)
    assert (actual == (distance_matrix[left, right] <= max_edits)).all()


def test_prefix_filter_keeps_pairs_with_all_edits_at_start():
    line = prose(1, 100)[:500]
    variants = ["z" * n_replaced + line[100:] for n_replaced in range(101)]
    indices = np.arange(1, 102)
    max_edits = np.full(101, 100)
    prefix_filter = PrefixFilter([line, *variants])
    assert prefix_filter.may_be_within(0 * indices, indices, max_edits).all()
    assert not prefix_filter.may_be_within(0 * indices, indices, max_edits - 20).any()
