"""Whitened components against numpy."""

import numpy as np
import pytest

from starloom.llm import whitening
from starloom.llm.whitening import whiten


@pytest.mark.parametrize("block_numbers", [64, 1 << 19])
def test_equals_numpy(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", block_numbers)
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(200, 6)) * [3, 1, 2, 0.5, 4, 0.1]).astype(np.float32)
    rows = [(f"v{i}", v.tolist(), 0) for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf"), 0, 0, 0, 0, 0], [None, 1.0, 1.0, 1.0, 1.0, 1.0]]
    rows += [("odd", [None if x is None else float(x) for x in v] if v is not None else None, 0) for v in odd]
    vectors = spark.createDataFrame(rows, "name string, v array<float>, n int").repartition(3)
    out = whiten(vectors, most=4, id_col="name", vector_col="v").toPandas()
    assert len(out) == 800 and set(out["name"]) == {f"v{i}" for i in range(200)}

    x = np.floor(1024 * good.astype(float)).astype(int) + 100_000
    total = x.sum(axis=0)
    centred = x - total / 200
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = out.pivot(index="name", columns="component", values="whitened").loc[[f"v{i}" for i in range(200)]].to_numpy()
    signs = np.sign((got * expected).sum(axis=0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-9)
    np.testing.assert_allclose(out.groupby("component")["explained"].first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    deviation = ((200 * x - total).astype(object) ** 2).sum(axis=1)
    assert list(map(int, out[out["component"] == 1].set_index("name").loc[[f"v{i}" for i in range(200)], "deviation"])) == list(deviation)
    assert (out["n"] == 200).all() and (out["identity_error"] < 1e-9).all()


def test_components_without_variance_are_left_out(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(10)], "vec_id long, embedding array<double>")
    assert {r["component"] for r in whiten(line).collect()} == {1}
    assert whiten(line.where("vec_id = 3")).isEmpty()
    assert whiten(line.where("vec_id < 0")).isEmpty()
