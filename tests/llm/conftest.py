"""Fixtures that exercise large-corpus code paths with small inputs."""

from __future__ import annotations

import pytest

from tillhouse.llm import arrays, blocks, rows


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that each block holds only a few documents."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(arrays, "RUN_BYTES", 100)


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
