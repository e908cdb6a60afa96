import numpy as np
import pytest

from sentiflow.llm import metric_tree, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing everything with everything."""
    numbers = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    codes, errors, books = [], 0, []
    for own in np.split(numbers, parts, axis=1):
        book = own[:entries].copy()
        for _ in range(rounds):
            nearest = ((own[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(nearest.tolist()):
                book[e] = own[nearest == e].sum(axis=0) // (nearest == e).sum()
        squares = ((own[:, None] - book) ** 2).sum(axis=2)
        codes.append(squares.argmin(axis=1))
        errors = errors + squares.min(axis=1)
        books.append(book)
    return np.array(codes).T.tolist(), errors.tolist(), np.array(books)


@pytest.mark.parametrize("n, spread", [(1, 1), (40, .01), (3000, .02), (3000, 1)])
def test_codes_equal_brute_force(spark, n, spread):
    chance = np.random.default_rng(n)
    vectors = (chance.normal(size=(n, 8)) * spread + chance.integers(0, 3, (n, 1))).astype(np.float32)
    vectors[n // 2:: 3] = vectors[0]  # a third of them the same
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(-5, None, 1, "x"), (-4, [1.0, None] + [0.0] * 6, 1, "x"), (-3, [float("nan")] * 8, 1, "x"),
           (-2, [float("inf")] * 8, 1, "x"), (n, [1.0], 1, "x"), (-1, [], 1, "x")]
    table = spark.createDataFrame(odd + rows, SCHEMA).repartition(3)
    coded, books = vector_codes.compress_vectors(table, parts=4, entries=16)
    codes, errors, expected = plain_codes(vectors, 4, 16, 2)
    assert np.array_equal(books, expected)
    assert sorted(tuple(r) for r in coded.collect()) == [
        (i, i % 3 or None, c, e) for i, (c, e) in enumerate(zip(codes, errors))]


def test_tables_without_vectors(spark):
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "x")], SCHEMA))


def test_balls_hold_their_points():
    chance = np.random.default_rng(3)
    points = np.unique(chance.integers(-90, 90, (2500, 3)), axis=0)
    counts = chance.integers(1, 9, len(points))
    balls, order = metric_tree.build_balls(points, counts, leaf_points=10)
    assert sorted(order) == list(range(len(points))) and (balls.start[0], balls.end[0]) == (0, len(points))
    for k, (a, b) in enumerate(zip(balls.start, balls.end)):
        own = balls.points[a:b]
        assert (np.linalg.norm(own - balls.centre[k], axis=1) <= balls.radius[k] + 1e-9).all()
        assert balls.sums[k].tolist() == [*(own * balls.counts[a:b, None]).sum(axis=0), balls.counts[a:b].sum()]
        left, right = balls.child[k]
        assert left < 0 or (balls.start[left], balls.end[left], balls.end[right]) == (a, balls.start[right], b)
