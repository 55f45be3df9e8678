"""Fixture for the smallest sample dataset, used by tests with a slow brute-force reference."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tiny_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))
