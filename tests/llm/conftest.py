import random

import pytest


@pytest.fixture
def words():
    """Text of made-up words, the same for the same seed."""
    def text(n: int, seed: int, alphabet: int = 5000) -> list[str]:
        rng = random.Random(seed)
        return [f"w{rng.randrange(alphabet)}" for _ in range(n)]
    return text
