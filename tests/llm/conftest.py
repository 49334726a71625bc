import pytest

from daytally.llm import crowds, decontamination, linking, workspace


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(request, monkeypatch, settings):
    """Run a test with the defaults, then with broadcasts disabled and a small tile size."""
    if request.param == "as_if_huge":
        monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(linking, "TILE_TEXTS", 8)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def crowded(monkeypatch):
    """Lower the thresholds so that a bucket with a dozen dissimilar texts counts as oversized."""
    monkeypatch.setattr(linking, "TILE_TEXTS", 8)
    monkeypatch.setattr(linking, "MAX_GRID_ROWS", 1)
    monkeypatch.setattr(crowds, "MAX_UNLIKE_LINES", 16)
