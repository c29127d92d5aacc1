import math

import numpy as np
import pytest

from terrasift.llm.whitening import whiten


def expected(vectors, components=4, scale=256):
    x = np.floor(np.array(vectors, float) * scale).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, turned = np.linalg.eigh(centred.T @ centred / len(fit))
    values, turned = values[::-1], turned[:, ::-1]
    white = (x - fit.mean(0)) @ turned[:, :components] / np.sqrt(values[:components])
    deviations = [sum(int(d) ** 2 for d in row) for row in (x.astype(object) * len(fit) - fit.sum(0))]
    return white, deviations, values, len(fit)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 0.1, 12) + rng.standard_normal(12)) @ rng.standard_normal((12, 12))
    vectors = np.vstack((vectors, vectors[:40], vectors[:1].repeat(200, 0))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    out, model = whiten(spark.createDataFrame(rows, "id int, embedding array<float>, x string").repartition(5))
    white, deviations, values, n = expected(vectors)
    assert model.n == n == 300 and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[:4], rtol=1e-12) and math.isclose(model.total_variance, values.sum())
    found = {r.id: r for r in out.collect()}
    ours = np.array([found[i].whitened for i in range(len(rows))])
    assert np.allclose(ours * np.sign(ours[0] * white[0]), white, rtol=1e-9, atol=1e-9)
    assert [found[i].deviation for i in range(len(rows))] == deviations


def test_equal_variances_are_all_found(spark):
    corners = [[s * (i == j) for i in range(5)] for j in range(5) for s in (1.0, -1.0)]
    out, model = whiten(spark.createDataFrame([(c,) for c in corners], "embedding array<double>"))
    assert np.allclose(model.variances, 256 ** 2 / 5) and len(model.components) == 4 and model.identity_error < 1e-9


@pytest.mark.parametrize("kind", ["float", "double"])
def test_odd_rows(spark, kind):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [1.0, 2.0, 3.0]),
            (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [3.0, 2.0])]
    frame = spark.createDataFrame(rows, f"id int, embedding array<{kind}>")
    out, model = whiten(frame)
    # Two different vectors vary in one direction only.
    assert sorted((str(r.id), [round(abs(w), 9) for w in r.whitened], r.deviation) for r in out.collect()) == [
        ("7", [1.0], 512 ** 2), ("7", [1.0], 512 ** 2), ("None", [1.0], 512 ** 2)]
    assert [len(r.whitened) for r in whiten(frame.where("id = 7"))[0].collect()] == [0, 0]
    out, model = whiten(frame.where("id = 1"))
    assert model is None and out.count() == 0
