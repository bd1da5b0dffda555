from pathlib import Path

import pytest

from tallyhouse.operators import components, lookup, numbering, running
from tests.support import get_dataset_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def small_data():
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data():
    """Return the path of the available sample dataset with the most nulls and duplicates."""
    edge_case_dir = get_dataset_dir("odd")
    return edge_case_dir if Path(edge_case_dir).is_dir() else get_dataset_dir("sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower all size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(numbering, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(running, "MAX_GROUP_ROWS", 2)
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 40)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
