import shutil
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pyspark
import pytest
from pyspark.sql import functions as F
from tallyhouse.sources import jdbc
from tallyhouse.sources.jdbc import (
    URL_SETTING,
    Database,
    embedded_database,
    session_database,
)
from tallyhouse.sources.workspace import create_local_table
from tests.support import to_multiset

# A JDBC driver that requires a dummy password and delegates to the embedded database.
GUARDED_JDBC_CLASS = """
public class Guarded extends org.apache.derby.jdbc.EmbeddedDriver {
    public boolean acceptsURL(String url) { return url.equals("jdbc:guarded"); }
    public java.sql.Connection connect(String url, java.util.Properties given)
            throws java.sql.SQLException {
        if (!acceptsURL(url)) return null;
        if (!"made-up".equals(given.get("password"))) throw new java.sql.SQLException("denied");
        return super.connect("jdbc:derby:memory:guarded;create=true", new java.util.Properties());
    }
}
"""
GUARDED_SESSION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import PROPERTY_SETTINGS, URL_SETTING, session_database
settings = {URL_SETTING: "jdbc:guarded", PROPERTY_SETTINGS["driver"]: "Guarded"}
spark = build_session("jars", {"spark.master": "local[2]", "spark.jars": "guarded.jar"} | settings)
with session_database(spark, {"password": "made-up"}) as database:
    database.overwrite("numbers", spark.range(30))
    print(database.read("numbers", key="id").count())
"""


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_skewed_keys_are_read_once_in_balanced_partitions(spark, database):
    keys = [*range(78), 2**62, -(2**62), None]
    df = create_local_table(spark, [(key,) for key in keys], {"id": "bigint"})
    database.overwrite("numbers", df)
    result_df = database.read("numbers", key="id")
    assert to_multiset(result_df) == to_multiset(df)
    assert max(to_multiset(result_df.select(F.spark_partition_id())).values()) <= 11


def test_overwrite_replaces_data_and_schema(spark, database):
    database.overwrite("my_table", spark.range(5))
    df = create_local_table(
        spark, [("é😀 " * 20_000,), (None,), ("",)], {"text": "string"}
    )
    database.overwrite("my_table", df)
    assert to_multiset(database.read("my_table")) == to_multiset(df)
    assert database.read("my_table").filter("text = ''").count() == 1


def test_overwrite_rewrites_table_when_task_retry_duplicates_rows(spark, database):
    original_append, attempts = Database.append, []

    def append_with_duplicates_once(self, table, df):
        original_append(self, table, df if attempts else df.union(df.limit(2)))
        attempts.append(table)

    with patch.object(Database, "append", append_with_duplicates_once):
        database.overwrite("numbers", spark.range(5))
    assert to_multiset(database.read("numbers")) == to_multiset(spark.range(5))


def test_session_database_uses_configured_url(spark, database, settings):
    settings({URL_SETTING: database.url})
    with session_database(spark) as session_db:
        session_db.overwrite("numbers", spark.range(3))
    assert database.count("numbers") == 3


def test_read_partition_count_scales_with_table_size(spark, database, monkeypatch):
    monkeypatch.setattr(jdbc, "ROWS_PER_READ", 10)
    database.overwrite("ages", spark.range(300).selectExpr("id % 60 AS age"))
    partition_sizes = to_multiset(
        database.read("ages", key="age").select(F.spark_partition_id())
    )
    assert list(partition_sizes.values()) == [10] * 30


def test_connection_limit_does_not_reduce_upstream_parallelism(spark, database):
    df = spark.range(6, numPartitions=6).select(F.spark_partition_id().alias("task"))
    with patch.object(
        Database, "append", autospec=True, side_effect=Database.append
    ) as append_spy:
        Database(spark, database.url, connections=1).overwrite("tasks", df)
    assert len(append_spy.call_args.args[2].inputFiles()) == 6


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_jdbc_driver_loads_from_spark_jars(tmp_path):
    def run(*command):
        return subprocess.check_output(command, cwd=tmp_path, text=True, timeout=300)

    (tmp_path / "Guarded.java").write_text(GUARDED_JDBC_CLASS)
    run("javac", "-proc:none", "-cp", f"{pyspark.__path__[0]}/jars/*", "Guarded.java")
    run("jar", "cf", "guarded.jar", "Guarded.class")
    assert (
        run(
            sys.executable, "-c", GUARDED_SESSION_SCRIPT, Path(__file__).parents[1]
        ).strip()
        == "30"
    )
