"""Name groups and components against plain versions that compare all pairs."""

import random

import pytest

from lossrun.operators.components import components
from lossrun.operators.name_groups import name_groups


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("hot", [(200_000, 1_000_000), (0, 3)])
def test_components_equal_a_plain_search(spark, hot):
    rnd = random.Random(2)
    links = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(130)]
    links += [(1000, n) for n in range(1001, 1060)] + [(n, n + 1) for n in range(2000, 2040)] + [(7, 7)]
    frame = spark.createDataFrame([*links, (None, 3)], "a INT, b INT")
    found = components(frame, *hot).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert len(found) == len(nodes) and {r.node: r.component for r in found} == plain_components(nodes, [(a, b) for a, b in links if a != b])
    assert components(frame.limit(0)).count() == 0


def test_name_groups_equal_comparing_all_pairs(spark):
    # Made-up names, many with one or two typing errors.
    rnd = random.Random(3)
    names = ["anna berg-olsen", "aaaaaaaaaaaa", "aaaaaaaaaaaaa", "short name", "short nam", "保険株式会社東京中央支店一", "保険株式会社東京中央支店二", "x" * 300, "x" * 299 + "y", "éva 😀 kovács-nagy", "éva kovács-nagy"]
    names += [f"{a} {b} insurance company limited" for a in ("north", "south", "nord") for b in ("sea", "see", "bay")]
    for _ in range(150):
        name = rnd.choice(names)
        at = rnd.randrange(len(name))
        names.append(name[:at] + rnd.choice(["", "q", name[at] + "q", name[at] * 2]) + name[at + 1 :])
    rows = [(n, rnd.randint(1, 9)) for n in names]
    claims = {}
    for n, c in rows:
        claims[n] = claims.get(n, 0) + c
    order = sorted(claims)
    root = plain_components(order, [(a, b) for i, a in enumerate(order) for b in order[:i] if min(len(a), len(b)) >= 12 and one_edit(a, b)])
    want = set()
    for n in order:
        group = [m for m in order if root[m] == root[n]]
        best = min(group, key=lambda m: (-claims[m], m.encode()))
        want.add((n, claims[n], best, len(group), sum(claims[m] for m in group)))
    frame = spark.createDataFrame([*rows, (None, 5), ("", 5)], "name STRING, claims BIGINT")
    found = [tuple(r) for r in name_groups(frame).collect()]
    assert len(found) == len(want) and set(found) == want
    assert name_groups(frame.limit(0)).count() == 0
