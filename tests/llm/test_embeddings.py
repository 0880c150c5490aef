"""Linked embeddings against all pairs."""

import numpy as np
import pytest

from orderlake.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node int, links string"


def brute_force(ids, vectors, cosine=0.9):
    """Links and smallest reachable id of every row, from the full matrix of each length."""
    linked = np.zeros((len(ids), len(ids)), bool)
    usable = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]
    for n in {len(v) for v, ok in zip(vectors, usable) if ok}:
        rows = [i for i, v in enumerate(vectors) if usable[i] and len(v) == n]
        x = np.array([vectors[i] for i in rows], np.float32).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked[np.ix_(rows, rows)] = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    lowest = np.array(ids)
    while True:
        after = np.minimum(lowest, np.where(linked, lowest, max(ids) + 1).min(axis=1))
        if (after == lowest).all():
            return linked.sum(axis=1), lowest
        lowest = after


def found(spark, vectors, **options):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "clash") for i, v in enumerate(vectors)]
    result = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), **options).collect()
    assert sorted(r["vec_id"] for r in result) == list(range(len(vectors)))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in result)
    by_id = {r["vec_id"]: r for r in result}
    return [np.array([by_id[i][c] for i in range(len(vectors))]) for c in ("n_links", "component_id")]


def near(rng, centre, n, noise):
    """Vectors around a centre, about ``noise`` away."""
    return [centre + rng.standard_normal(len(centre)) * noise / len(centre) ** 0.5 for _ in range(n)]


@pytest.fixture(scope="module")
def vectors():
    """Groups of near copies of all sizes, one with a third of the rows, and odd vectors."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((700, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    rows = near(rng, centres[0], 500, 0.15) + near(rng, centres[0], 40, 0.45) + near(rng, centres[1], 60, 0.3)
    for centre in centres[2:]:
        rows += near(rng, centre, int(rng.integers(1, 4)), 0.2)
    rows += [rows[0]] * 30 + [rows[900] * 3, rows[900] * -1]
    rows += [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], [1e-30] * 32, [1e30] * 32]
    return [rows[i] for i in rng.permutation(len(rows))]


def test_links_against_all_pairs(spark, vectors):
    links, lowest = brute_force(range(len(vectors)), vectors)
    # One leaf for all, small leaves, leaves cut into blocks, and trees that outgrow their sample.
    for options in ({"leaf": 10**6}, {"leaf": 40}, {"leaf": 400, "block": 50}, {"leaf": 20, "sample": 300}):
        n_links, component = found(spark, vectors, **options)
        assert (n_links <= links).all()
        assert n_links.sum() >= 0.998 * links.sum(), options
        assert (component == lowest).mean() > 0.995
        if options["leaf"] == 10**6:
            assert (n_links == links).all() and (component == lowest).all()


def test_few_and_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    n_links, component = found(spark, [None, [0.0, 0.0]])
    assert n_links.tolist() == [0, 0] and component.tolist() == [0, 1]
    n_links, component = found(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 0.1]])
    assert n_links.tolist() == [1, 0, 1] and component.tolist() == [0, 1, 0]
