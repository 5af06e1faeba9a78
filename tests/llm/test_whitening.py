from fractions import Fraction

import numpy as np
import pytest

from candleworks.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact_covariance(rows):
    count = len(rows)
    sums = [sum(column) for column in zip(*rows)]
    return [
        [sum(Fraction(count * r[i] - sums[i]) * (count * r[j] - sums[j]) for r in rows) / count**3 for j in range(len(sums))]
        for i in range(len(sums))
    ]


@pytest.mark.parametrize("scale", [1, 10**6, 10**12])
def test_cross_products_are_exact(scale):
    rows = np.random.default_rng(3).integers(-scale, scale, (130, 5))
    sums, products = whitening.cross_products(rows)
    exact = rows.astype(object)
    assert (sums == exact.sum(axis=0)).all()
    assert (products == exact.T @ exact).all()


def test_components_are_uncorrelated_with_unit_variance(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    odd = [(900, None, 0), (901, [], 0), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (903, [float("nan")] * 6, 0), (904, [float("inf")] * 6, 0)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(3)
    rows = whitening.whiten(table).toPandas()
    assert sorted(set(rows["vec_id"])) == list(range(300)) and len(rows) == 300 * 6
    grid = [[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for v in vectors]
    covariance = np.array(exact_covariance(grid), float)
    values = np.linalg.eigvalsh(covariance)[::-1]
    explained = rows.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(explained, values / values.sum(), rtol=1e-9)
    whitened = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(whitened.T @ whitened / 300 - np.eye(6)).max() < 1e-9
    assert set(rows["n"]) == {300} and rows["identity_error"].max() < 1e-9
    sums = [sum(column) for column in zip(*grid)]
    expected = {i: sum((300 * x - s) ** 2 for x, s in zip(row, sums)) for i, row in enumerate(grid)}
    assert dict(zip(rows["vec_id"], rows["deviation"])) == expected


def test_tables_without_variance_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)], SCHEMA)).count() == 0


def test_at_most_the_asked_number_of_components(spark):
    table = spark.createDataFrame([(i, np.eye(5)[i].tolist(), 0) for i in range(5)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(table, 2).collect()} == {1, 2}
