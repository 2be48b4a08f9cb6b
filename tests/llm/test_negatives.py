"""Hard negatives against a plain search of all rows, and the matrix product behind it."""

import numpy as np
import pytest

from depotline.llm import negatives


def plain(rows, scale=256):
    """Hard negatives of the ids divisible by 4 among (id, vector, label)."""
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    x, out = np.floor(scale * np.array([r[1] for r in rows])).astype(int), []
    for a in np.flatnonzero(ids % 4 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(ids[a], ids[p], k, ids[n], score[p], score[n]) for k, n in enumerate(fits[:5], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("block", [4096, 16])
def test_negatives_equal_a_plain_search(spark, block):
    draw = np.random.default_rng(6)
    base = draw.standard_normal((6, 9)) / 3
    # Some vectors repeat, so scores tie; one label holds half of the rows.
    rows = [(i, (base[i % 6] + (i % 5 > 0) * draw.standard_normal(9) / 9).tolist(), int(draw.choice([1, 1, 2, 3]))) for i in range(150)]
    odd = [(None, rows[0][1], 1), (204, None, 1), (208, [None] * 9, 1), (212, [float("nan")] * 9, 2), (216, [1e30] * 9, 1), (220, rows[0][1], None),
           (224, [], 1), (228, [0.5], 1), (232, [0.5], 2), rows[7]]
    data = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, id int")
    got = sorted(map(tuple, negatives.hard_negatives(data, "vec_id % 4 = 0", block=block).collect()))
    assert got == plain(rows) and len(got) > 100
    assert negatives.hard_negatives(data.limit(0), "vec_id % 4 = 0").count() == 0


def test_product_of_any_shape_is_exact():
    draw = np.random.default_rng(7)
    for m, k, n in ((1, 1, 1), (37, 41, 53), (64, 0, 3), (130, 64, 17), (2, 90, 90)):
        a, b = draw.integers(-2**20, 2**20, (m, k)), draw.integers(-2**20, 2**20, (k, n))
        assert (negatives.product(a, b, leaf=4) == a @ b).all()
