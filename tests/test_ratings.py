"""Ratings against brute-force computations on small races built here."""

import random

import numpy as np

from paddock.plans.ratings import head_to_head_rank, joint_driver_ratings

RR = "race_id bigint, race_year int, driver_name string, position int"
RACES = [
    (1, 2000, "a", 1), (1, 2000, "b", 2), (1, 2000, "c", 3),
    (2, 2000, "b", 1), (2, 2000, "a", 2), (2, 2000, "d", None),
    (3, 2000, "c", 1), (3, 2000, "d", 2), (3, 2000, None, 3),
    (4, 2001, "e", 1),
    (5, 2001, "a", 1), (5, 2001, "e", 1), (5, 2001, "c", 3),
]


def brute_force_rank(rows, d=0.85, tol=1e-12):
    rows = [r for r in rows if r[3] is not None and r[2] is not None]
    names = sorted({r[2] for r in rows})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for race in {r[0] for r in rows}:
        field = [r for r in rows if r[0] == race]
        for u in field:
            for v in field:
                if u[3] > v[3]:
                    w[idx[u[2]], idx[v[2]]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        flow = np.array([sum(r[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        new = (1 - d) / n + d * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < tol:
            return dict(zip(names, new))
        r = new


def test_head_to_head_matches_dense_power_iteration(spark):
    df = spark.createDataFrame(RACES, RR)
    got = {r.driver_name: r.score for r in head_to_head_rank(df).collect()}
    want = brute_force_rank(RACES)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-8



RESULTS = "resultId long, raceId long, driverId long, position int, file_date string"


def dense_ratings(places):
    """Newton's method on a full matrix of duels; ``places`` maps (race, driver) to the best position."""
    drivers = sorted({d for _, d in places})
    won = np.array([[sum(places[r, a] < p for (r, d), p in places.items() if d == b and (r, a) in places) for b in drivers] for a in drivers], float)
    met, x = won + won.T, np.zeros(len(drivers))
    for _ in range(50):
        chance = 1 / (1 + np.exp(x[None, :] - x[:, None]))
        weight = met * chance * (1 - chance)
        x = x + np.linalg.solve(np.diag(1 + weight.sum(1)) - weight, won.sum(1) - (met * chance).sum(1) - x)
    return {d: 1500 + 400 / np.log(10) * v for d, v in zip(drivers, x)}


def test_joint_ratings_match_a_dense_fit(spark):
    r = random.Random(3)
    rows, places = [], {}
    for race in range(60):
        field = r.sample(range(1, 15), 8)
        for place, driver in enumerate(sorted(field, key=lambda d: d + r.gauss(0, 4)), 1):
            places[race, driver] = place - place % 2 if race % 5 == 0 else place  # some races have equal positions
            rows.append((race * 100 + place, race, driver, places[race, driver], "d1"))
    for race in range(100, 140):  # one driver who always wins, and one who always loses
        places |= {(race, 20): 1, (race, 1): 2, (race, 21): 3}
        rows += [(race * 100 + d, race, d, places[race, d], "d1") for d in (20, 1, 21)]
    places[200, 30] = 1  # alone in the only race
    rows += [(1, 200, 30, 1, "d1"), (1, 200, 30, 9, "d0"), (2, 200, 31, None, "d1"), (None, None, None, None, "d1"), (3, None, 5, 1, "d1"), (4, 200, None, 1, "d1")]
    rows += rows[:20] + [(i, race, d, p + 3, "d1") for i, race, d, p, _ in rows[20:30]]  # repeated, and a second row with a worse position
    got = {x.driver_id: x for x in joint_driver_ratings(spark.createDataFrame(rows, RESULTS)).collect()}
    want = dense_ratings(places)
    assert set(got) == set(want) and got[30].rating == 1500
    assert all(abs(got[d].rating - want[d]) <= 0.1 and got[d].races == sum(x == d for _, x in places) for d in want)


def test_joint_ratings_of_no_results(spark):
    assert joint_driver_ratings(spark.createDataFrame([], RESULTS)).collect() == []
