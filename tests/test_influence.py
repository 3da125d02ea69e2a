"""Influence of authors against solving its equations directly, on posts made up for the test."""

import random

import numpy as np

from tagjoy import schemas
from tagjoy.plans.influence import influence


def by_solving(rows):
    authors = sorted({r[5][0] for r in rows if r[5] and r[5][0] is not None})
    wrote = {(r[0], r[5][0]) for r in rows if r[5] and r[5][0] is not None}
    reposts = {(r[0], r[5][0], a) for r in rows if r[5] and r[5][0] is not None for i, a in wrote if i == r[7] and a != r[5][0]}
    place = {author: i for i, author in enumerate(authors)}
    weights = np.zeros((len(authors), len(authors)))
    for _, by, of in reposts:
        weights[place[of], place[by]] += 1
    times = weights.sum(axis=1)
    weights /= np.maximum(weights.sum(axis=0), 1)
    values = np.linalg.solve(np.eye(len(authors)) - 0.85 * weights, np.full(len(authors), 0.15))
    return {author: (values[i], times[i]) for author, i in place.items()}


def test_influence_solves_its_equations(spark):
    rng, rows = random.Random(6), []
    for i in range(500):
        author = rng.choice([None, (None, "x", 1, False)] + 8 * [(int(rng.paretovariate(0.6)) % 50, "x", 1, False)])
        rows.append((rng.randrange(400), None, None, None, None, author, "", rng.choice([None, rng.randrange(420)]), None))
    # Two authors who repost only each other hand on what they have for longest.
    rows += [(900, None, None, None, None, (70, "x", 1, False), "", 901, None), (901, None, None, None, None, (71, "x", 1, False), "", 900, None)]
    rows += rows[:40]
    statuses = spark.createDataFrame(rows, schemas.STATUS)
    found = {r.user_id: (r.influence, r.times_reposted) for r in influence(statuses).collect()}
    expected = by_solving(rows)
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[author], expected[author], rtol=0, atol=1e-8) for author in expected)
    assert influence(statuses.limit(0)).collect() == []
