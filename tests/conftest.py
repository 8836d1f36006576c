"""Shared fixtures: one local session for the whole test run, and the data folder."""

import os
import tempfile

import pytest

from tributary.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale factor used by the comparison tests."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("tributary-tests", master="local[*]", shuffle_partitions=8)
    # Tests run without a cluster, so the shared checkpoint folder is a fresh local one.
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tributary-ckpt-"))
    yield session
    session.stop()
