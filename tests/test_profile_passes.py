"""A pass over the places compares few of them with the centres, and finds what comparing all of them finds."""

from __future__ import annotations

import numpy as np

from regiostat.operators import clustering


def boxes_of(n: int) -> clustering._Boxes:
    rng = np.random.default_rng(3)
    z = rng.lognormal(size=(3, n))
    return clustering._Boxes(z[:, clustering._box_order(z)])


CENTRES = np.array([[0.5, 0.5, 0.5], [4.0, 1.0, 1.0], [1.0, 5.0, 2.0], [2.0, 2.0, 9.0]])


def test_only_places_near_a_border_are_compared():
    boxes = boxes_of(100_000)
    _, whole = boxes.undivided(CENTRES)
    assert boxes.size[whole].sum() > 0.7 * boxes.size.sum()


def test_sums_are_those_of_comparing_every_place():
    for n in (1, 64, 65, 5_003):
        boxes = boxes_of(n)
        d = ((boxes.z.T[:, None] - CENTRES) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        expected = [[(nearest == c).sum(), d[nearest == c, c].sum(), *boxes.z[:, nearest == c].sum(axis=1)] for c in range(4)]
        assert np.allclose(clustering._assigned(boxes, boxes.sums(), CENTRES), expected, rtol=1e-10, atol=1e-10)


def test_the_earliest_place_is_that_of_working_out_every_arrival():
    boxes = boxes_of(5_003)
    for step in range(4):
        u = clustering._uniform(np.arange(5_003), 1, step, 42)
        weight = ((boxes.z.T[:, None] - CENTRES[:step]) ** 2).sum(axis=2).min(axis=1) if step else np.ones(5_003)
        times = -np.log(u) / weight
        found, row = clustering._earliest(boxes, u, CENTRES[:step])
        assert row == times.argmin() and np.isclose(found, times.min())
