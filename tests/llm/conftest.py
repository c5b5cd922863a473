"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def small_corpus(sample_data) -> str:
    """Return a directory containing 1,000 documents, their labels and a benchmark."""
    return str(sample_data / "sf0.01")


@pytest.fixture
def in_several_tasks(configure, as_on_a_cluster):
    """Use enough shuffle partitions for groups and sorted runs to cross partition boundaries."""
    configure("spark.sql.shuffle.partitions", "3")
