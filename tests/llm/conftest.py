import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dirs) -> str:
    """Return the directory of the sample dataset with 1,000 documents."""
    return str(sample_dirs / "sf0.01")
