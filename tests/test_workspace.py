from pathlib import Path
from threading import Barrier
from unittest.mock import patch

import pytest

from tallyhouse.plans.queries import fact_population
from tallyhouse.session import default_settings, run_concurrently
from tallyhouse.sources import workspace
from tallyhouse.sources.workspace import (
    SHARED_FOLDER_SETTING,
    discarding_steps,
    materialize,
    shared_folder,
)


def test_intermediate_files_use_shared_folder_and_cleanup_is_scoped(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    retained_df = materialize(spark.range(3))
    with discarding_steps(spark):
        (temp_df,) = run_concurrently(spark, [lambda: materialize(retained_df)])
        temp_paths = get_input_paths(temp_df)
    assert temp_paths and not any(path.exists() for path in temp_paths)
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(
        path.exists() and path.is_relative_to(shared_dir)
        for path in get_input_paths(retained_df)
    )


@pytest.mark.parametrize("query", [fact_population])
def test_query_with_stored_result_leaves_no_intermediate_files(
    spark, small_data, tmp_path, query
):
    with patch.object(workspace, "shared_folder", return_value=str(tmp_path)):
        assert query(spark, small_data).count() > 0
    assert [path.name.split("-")[0] for path in tmp_path.glob("*/*/*")] == ["warehouse"]


def test_cluster_requires_shared_folder_setting(spark):
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(workspace, "is_single_process", return_value=False),
        pytest.raises(ValueError, match=SHARED_FOLDER_SETTING),
    ):
        shared_folder(spark)


def test_defaults_preserve_user_settings_and_are_unset_on_exit(spark, settings):
    settings({"spark.example.chosen": "user"})
    defaults = {"spark.example.chosen": "default", "spark.example.open": "default"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["user", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["user", None]


def test_concurrent_actions_inherit_job_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def override_property(value):
        inherited = sc.getLocalProperty("example")
        barrier.wait()
        sc.setLocalProperty("example", value)
        barrier.wait()
        return inherited, sc.getLocalProperty("example")

    sc.setLocalProperty("example", "caller")
    results = run_concurrently(
        spark, [lambda: override_property("a"), lambda: override_property("b")]
    )
    assert results == [("caller", "a"), ("caller", "b")]
