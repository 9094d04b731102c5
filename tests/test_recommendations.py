"""Recommended products against plain sums, with sets and pairs cut into many blocks."""

import random
from collections import Counter
from itertools import permutations

import pytest

from salescope.plans import recommendations


@pytest.mark.parametrize("cells", [64, 1 << 21])
def test_blocks_give_the_scores_of_plain_sums(spark, monkeypatch, cells):
    for name, value in {"BLOCK_PAIRS": 200, "SLICE_SETS": 7, "CELLS": cells}.items():
        monkeypatch.setattr(recommendations, name, value)
    random.seed(3)
    # Made-up baskets; product 999 is bought alone, so nothing goes with it.
    baskets = {i: sorted(random.sample(range(1, 41), random.choice([1, 2, 3, 9]))) for i in range(60)} | {60: [999], 61: list(range(1, 41))}
    together = Counter(pair for products in baskets.values() for pair in permutations(products, 2))
    want = set()
    for i, products in baskets.items():
        scores = Counter()
        for (a, b), n in together.items():
            if a in products and b not in products:
                scores[b] += n
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
        want |= {(i, rank, b, score) for rank, (b, score) in enumerate(best, 1)}
    sets = spark.createDataFrame(list(baskets.items()), "set_id long, products array<long>")
    pairs = spark.createDataFrame([(*pair, n) for pair, n in together.items()], "product_id long, other_id long, together long")
    rows = recommendations.best_products(sets, pairs, 5).select("set_id", "rank", "other_id", "score").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert recommendations.best_products(sets.limit(0), pairs, 5).count() == 0
    assert recommendations.best_products(sets, pairs.limit(0), 5).count() == 0
