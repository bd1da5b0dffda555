import pytest

from tallyhouse.llm.stage_store import StageStore


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "input")
    spark.range(5).write.parquet(path)
    return path


def open_stage_store(spark, source_path):
    return StageStore.open(
        spark, f"{source_path}-run", [spark.read.parquet(source_path)]
    )


def test_rerun_computes_only_incomplete_stages(spark, source):
    def build_failing_df():
        return spark.range(9).selectExpr(
            "IF(id < 8, id, raise_error('made-up crash')) AS id"
        )

    initial_store = open_stage_store(spark, source)
    initial_store.result("empty", lambda: spark.range(0))
    with pytest.raises(Exception, match="made-up crash"):
        initial_store.result("numbers", build_failing_df)

    resumed_store = open_stage_store(spark, source)
    assert resumed_store.result("empty", build_failing_df).count() == 0
    assert resumed_store.result("numbers", lambda: spark.range(9)).count() == 9


def test_open_rejects_changed_input_files(spark, source):
    open_stage_store(spark, source)
    spark.range(1).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="other input files"):
        open_stage_store(spark, source)
