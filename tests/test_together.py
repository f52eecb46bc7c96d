"""Best partners by brute force, with baskets on both sides of the wide limit."""

import random
from collections import Counter, defaultdict

import pytest

from kestrel.operators.together import best_partners

from oracle import normalized, spark_rows


@pytest.mark.parametrize("wide", [1, 4, 100])
def test_partners_do_not_depend_on_how_wide_baskets_are_counted(spark, wide):
    rng = random.Random(3)
    lines = [(f"b{b}", f"i{rng.randrange(25):02d}") for b in range(14) for _ in range(rng.choice([1, 2, 3, 9, 30]))]
    lines += [(None, "i01"), ("b1", None), ("alone", "single")]
    baskets = defaultdict(set)
    for b, i in lines:
        if b and i:
            baskets[b].add(i)
    total, shared = Counter(i for items in baskets.values() for i in items), defaultdict(Counter)
    for items in baskets.values():
        for i in items:
            shared[i].update(items - {i})
    want = [(i, n, p, c, c / total[i]) for i, others in shared.items() for n, (p, c) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:5], 1)]
    assert spark_rows(best_partners(spark.createDataFrame(lines, "basket string, item string"), 5, wide)) == normalized(want)
