"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from wickline.llm import bloom, joins


@pytest.fixture(params=["small", "large"])
def either_plan(request, monkeypatch):
    """Run once with defaults, and once with broadcasting disabled and Bloom filters saturated."""
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(bloom, "MAX_WORDS", 2)
