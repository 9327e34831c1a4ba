"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import os

import pytest

from marketbars.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest landed tables."""
    return folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
