"""Station name matching and line closures against brute force on made-up names and networks."""

import random
from itertools import combinations

import pytest

from railtally.functions.text import station_key
from railtally.plans import lines, names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def spellings(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abÉe 😀", k=rng.randint(0, 6))) for _ in range(n)] + ["PONT NEUF", "Pont  Neuf", "pont nœuf", None]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_names_match_as_by_comparing_all(spark, limit):
    asked, known = spellings(1, 60), spellings(2, 40) + ["Pont Neuf"]
    found = names.match_names(
        spark.createDataFrame([(s,) for s in asked], "station string"),
        spark.createDataFrame([(s,) for s in known], "station string"),
        limit,
    )
    expected = set()
    targets = {s for s in known if s is not None}
    for s in {s for s in asked if s is not None}:
        best = min((edits(station_key(s), station_key(t)), t.encode(), t) for t in targets)
        if s in targets:
            expected.add((s, s, "exact", 0))
        elif best[0] <= limit:
            expected.add((s, best[2], "near" if best[0] else "spelling", best[0]))
        else:
            expected.add((s, None, "none", None))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def connected(lines_of, closed=None):
    """Unordered pairs of lines joined by a chain of shared stations without ``closed``."""
    group = {}
    for served in lines_of.values():
        served = [x for x in served if x != closed]
        merged = set(served).union(*(group.get(x, ()) for x in served))
        for x in merged:
            group[x] = merged
    return {p for g in group.values() for p in combinations(sorted(g), 2)}


@pytest.mark.parametrize("seed", range(4))
def test_closures_equal_removing_each_line(spark, seed):
    rng = random.Random(seed)
    codes = "ABCDEFGH"
    served = {"s{}".format(i): rng.sample(codes, rng.choice([1, 1, 2, 2, 3])) for i in range(9)}
    pairs = spark.createDataFrame([(s, x) for s, ls in served.items() for x in ls], "station string, line string")
    totals = spark.createDataFrame([("s1", 5), ("s2", None), ("s3", 7), ("elsewhere", 9)], "station string, total bigint")
    known = {"s1": 5, "s3": 7}
    expected = set()
    for line in {x for ls in served.values() for x in ls}:
        alone = [s for s, ls in served.items() if ls == [line]]
        parted = {p for p in connected(served) if line not in p} - connected(served, line)
        expected.add((line, len(alone), sum(known.get(s, 0) for s in alone), len(parted)))
    assert {tuple(r) for r in lines.closure_impact(pairs, totals).collect()} == expected
