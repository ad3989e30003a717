import pytest

from starsift.llm import balanced
from starsift.operators.skew import Salting


@pytest.fixture
def without_broadcasts(monkeypatch, configure) -> None:
    """Force lookups to use the large-table plan: a shuffle join in which every repeated key is salted."""
    monkeypatch.setattr(balanced, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        balanced, "Salting", lambda *args: Salting(*args, rows_per_salt=2)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
