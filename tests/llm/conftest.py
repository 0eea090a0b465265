import pytest

from fieldbench.operators import skew


@pytest.fixture
def at_scale(like_a_cluster, monkeypatch):
    """Disable broadcast joins and lower the salting threshold so that even small groups are salted."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
