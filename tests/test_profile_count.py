"""Groupings with one to eight profiles follow the k-means rules for every number of groups."""

from __future__ import annotations

import random
from collections import defaultdict

from regiostat.operators import clustering

FACTS = "state_id long, population_year int, gdp_year int, population long, gdp_thousands double, gdp_per_capita double"


def facts(spark, rows):
    return spark.createDataFrame([(i, year, year - 1, *values) for i, (year, *values) in enumerate(rows)], FACTS)


def test_every_grouping_is_a_fixed_point_and_near_the_best(spark):
    rng = random.Random(5)
    rows = [(2024, int(1000 * rng.gauss(10 * (i % 4), 1) + 50_000), rng.gauss(500, 5) * (1 + i % 3), rng.gauss(5, 1))
            for i in range(60)]
    table = facts(spark, rows)
    found = defaultdict(list)
    for r in clustering.choose_profile_count(table).collect():
        found[r.k].append(r)
    points = [(r.z_population, r.z_gdp, r.z_per_capita) for r in clustering.standardize_features(table).collect()]
    assert sorted(found) == list(range(1, 9)) and abs(found[1][0].cost - 3 * len(points)) < 1e-6
    for k, groups in found.items():
        groups.sort(key=lambda r: r.cluster)
        centres = [(r.z_population, r.z_gdp, r.z_per_capita) for r in groups]
        near = [min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centres)) for p in points]
        assert [r.members for r in groups] == [sum(i == j for _, i in near) for j in range(k)]
        for j, centre in enumerate(centres):       # centres are the means of the places nearest to them
            mine = [p for p, (_, i) in zip(points, near) if i == j]
            assert all(abs(sum(col) / len(mine) - c) < 1e-9 for col, c in zip(zip(*mine), centre))
        assert abs(sum(d for d, _ in near) - groups[0].cost) < 1e-6
        assert [c[2] for c in centres] == sorted(c[2] for c in centres)
    costs = [found[k][0].cost for k in sorted(found)]
    assert costs == sorted(costs, reverse=True)


def test_few_and_equal_places(spark):
    rows = [(2024, 5, 5.0, 5.0)] * 3 + [(2024, 9, 9.0, 9.0)] + [(2020, 1, 1.0, 1.0), (2020, None, 1.0, None)]
    found = clustering.choose_profile_count(facts(spark, rows)).collect()
    members = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.population_year, r.k, r.cluster)):
        members[r.population_year, r.k].append(r.members)
    assert dict(members) == {(2020, 1): [1], (2024, 1): [4], (2024, 2): [3, 1], (2024, 3): [1, 2, 1],
                             (2024, 4): [1, 1, 1, 1]}
    assert all(r.cost < 1e-9 for r in found if r.k > 1)
    assert clustering.choose_profile_count(facts(spark, [])).count() == 0
