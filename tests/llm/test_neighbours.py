import numpy as np
import pytest

from metricwatch.llm import neighbours


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_search_finds_nine_of_ten_true_neighbours(spread):
    """Made-up vectors in eight clusters, close or wide, against a comparison with all of them."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8, 32))[rng.integers(0, 8, 4000)] + spread * rng.normal(size=(4000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    _, found = neighbours.Graph.build(vectors).search(vectors[:200], neighbours.SEARCH_BEAM)
    true = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :20]
    assert np.mean([len({*a[:20]} & {*b}) / 20 for a, b in zip(found, true)]) >= 0.9
