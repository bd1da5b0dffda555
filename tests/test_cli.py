from tallyhouse.cli import main
from tallyhouse.named_queries import get_named_queries
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.jdbc import embedded_database
from tests.support import (
    NOON,
    to_multiset,
    create_fact_df,
    create_staging_df,
    create_worker_dimensions,
    write_files,
)


def test_end_to_end_load_to_catalog_and_database(spark, tmp_path, capsys):
    source_dir = write_files(
        tmp_path / "source", {"x.csv": "age,income,hrs_work\n30,100,5\n?,1,1\n"}
    )
    create_staging_df(spark, {}).write.parquet(str(tmp_path / "batch"))
    root_args = ["--root", str(tmp_path / "root")]

    assert main(["load", "--source", source_dir, "--strict", *root_args]) == 1
    assert main(["marts", *root_args]) == 1
    assert main(["load", "--source", source_dir, *root_args]) == 0
    assert "rows_remaining=1, bad_rows=1" in capsys.readouterr().out
    assert main(["load", "--source", f"{root_args[1]}/landing", *root_args]) == 1
    assert main(["refresh", "--staged", f"{root_args[1]}/persons", *root_args]) == 1
    assert main(["append", "--staged", str(tmp_path / "batch"), *root_args]) == 0
    assert main(["marts", *root_args]) == 0
    assert main(["register", "--database", "population", *root_args]) == 0
    assert spark.table("population.fact_population").count() == 2
    assert spark.table("population.dmart_income_avg").count() == 2
    with embedded_database(spark) as database:
        assert main(["publish", "--jdbc-url", database.url, *root_args]) == 0
        assert database.numbers(
            'SELECT SUM("average_income") FROM dmart_income_avg'
        ) == [60_100]
        assert (
            main(
                ["load", "--source", source_dir, "--jdbc-url", database.url, *root_args]
            )
            == 0
        )
        assert database.count("fact_population") == 1


def test_insert_rejects_duplicate_key_and_correct_updates_row(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "bigint")
    warehouse.replace(create_worker_dimensions(spark).by_name())
    correction = {"id": 1, "age": 36, "created_at": NOON.replace(hour=13)}
    create_fact_df(spark, {"id": 1}).write.parquet(str(tmp_path / "new"))
    create_fact_df(spark, correction).write.parquet(str(tmp_path / "corrected"))

    def run_command(command, table):
        return main(
            [command, "--pending", str(tmp_path / table), "--root", str(tmp_path)]
        )

    assert run_command("insert", "new") == 0
    assert run_command("insert", "corrected") == 1
    assert run_command("correct", "corrected") == 0
    assert to_multiset(warehouse.fact.read(), "id", "age") == {(1, 36): 1}


def test_queries_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    output_path = str(tmp_path / "audit")
    assert (
        main(["query", "dedup_audit", "--data", small_data, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1
