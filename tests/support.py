"""Shared test helpers: sample datasets, synthetic rows and table comparisons."""

import json
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plain_sql import with_shared_definitions
from tallyhouse.plans.star import Dimensions
from tallyhouse.schema import DIMENSIONS, LANDED_SCHEMA, STAGED_SCHEMA, fact_schema
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import create_local_table

# This record and all rows derived from it are synthetic test data.
WORKER = {
    "income": 60000.0,
    "hrs_work": 40.0,
    "time_to_work": 30.0,
    "birth_qrtr": "q1",
    "employment": "employed",
    "race": "white",
    "gender": "female",
    "lang": "english",
    "edu": "college",
    "citizen": True,
    "married": True,
    "disability": False,
    "age": 35,
}
WORKER_AS_TEXT = WORKER | {
    "income": "60000",
    "hrs_work": "40",
    "time_to_work": "30",
    "birth_qrtr": "jan thru mar",
    "citizen": "yes",
    "married": "yes",
    "disability": "no",
    "age": "35",
}
NOON = datetime(2025, 3, 15, 12)


def create_local_session(scratch: Path) -> SparkSession:
    """Create a small local session in a DST time zone. Results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(scratch / "catalog"),
    }
    spark = build_session("tallyhouse-tests", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against a dataset; ``tables`` adds or overrides tables by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def run_sql_with_shared_terms(
    data_dir: str, query: str, **tables: pa.Table
) -> pa.Table:
    """Run a query via :func:`run_sql` with the shared SQL definitions included."""
    return run_sql(data_dir, with_shared_definitions(query), **tables)


def build_expected_landing(data_dir: str, origin: str = "file_path") -> pa.Table:
    """Build the expected landing table from delivered records in SQL, with ``origin`` as ``source_file``."""
    columns = f"0 AS source_id, {origin} AS source_file, NULL AS landed_at, NULL AS collected_at"
    return run_sql_with_shared_terms(
        data_dir, f"SELECT {columns}, * EXCLUDE (file_path, extras) FROM delivered"
    )


def build_expected_staging(data_dir: str, **tables: pa.Table) -> pa.Table:
    """Build the expected staging table from the cleaned landing layer in SQL."""
    query = "SELECT row_number() OVER () AS row_id, NULL AS processed_at, * FROM landed_clean"
    return run_sql_with_shared_terms(data_dir, query, **tables)


def create_staging_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a staging DataFrame with one row per override dict, using ``WORKER`` as defaults."""
    metadata = {"source_id": 1, "source_file": "a.csv", "processed_at": NOON}
    rows = [
        {"row_id": i, **metadata, **WORKER, **override}
        for i, override in enumerate(overrides)
    ]
    return create_df(spark, rows, STAGED_SCHEMA)


def create_landing_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a landing DataFrame with one row per override dict, using ``WORKER_AS_TEXT`` as defaults."""
    metadata = {
        "source_id": 1,
        "source_file": "a.csv",
        "landed_at": NOON,
        "collected_at": NOON,
    }
    return create_df(
        spark,
        [metadata | WORKER_AS_TEXT | override for override in overrides],
        LANDED_SCHEMA,
    )


def create_df(spark: SparkSession, rows: list[dict], schema: dict) -> DataFrame:
    """Create a DataFrame from dicts, filling missing keys with null."""
    return create_local_table(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def logged_events(spark: SparkSession, scratch: Path) -> Iterator[list[dict]]:
    """Capture Spark events logged within the block. The yielded list is populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = scratch / "events"
    log_dir.mkdir()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (log_dir / "log").read_bytes().splitlines()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-12, err_msg=name
        )


def components_of(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write UTF-8 text files under ``base_dir``, preserving line endings."""
    base_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def create_worker_dimensions(spark: SparkSession) -> Dimensions:
    """Create dimensions containing only the sample worker's labels, each with surrogate key 5."""
    entries = [
        (dimension.table, WORKER[dimension.answer], 5) for dimension in DIMENSIONS
    ]
    schema = {"dim_table": "string", "label": "string", "id": "int"}
    return Dimensions.from_entries(create_local_table(spark, entries, schema))


def create_fact_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a fact DataFrame with one row per override dict, using ``WORKER`` as defaults.

    Foreign keys default to those from :func:`create_worker_dimensions`.
    """
    defaults = {
        **WORKER,
        **{dimension.key: 5 for dimension in DIMENSIONS},
        "created_at": NOON,
    }
    return create_df(
        spark, [defaults | override for override in overrides], fact_schema()
    )


@contextmanager
def failing_once(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure into ``method`` and assert that the block raises it.

    If ``after`` is true, the original method runs before the failure is raised.
    """
    original = getattr(owner, method)

    def inject_failure(*args):
        if after:
            original(*args)
        raise OSError("made-up crash")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield
