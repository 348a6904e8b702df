import pytest


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the directory containing 1,000 sample documents, their labels and a benchmark."""
    return str(data_root / "sf0.01")
