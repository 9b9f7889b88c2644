"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from connwatch.llm.components import connected_components


@pytest.mark.parametrize("seed", range(4))
def test_components_are_named_by_their_smallest_id(spark, seed):
    pick = random.Random(seed)
    links = [(pick.randrange(-300, 300), pick.randrange(-300, 300)) for _ in range(250)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(1990, 2050)] + [(5, 5), (None, 7), (7, None), *links[:9]]
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((top(a), top(b)))
            parent[b] = a
    pick.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert len(found) == len(parent)
    assert {r.id: r.component_id for r in found} == {x: top(x) for x in parent}
