"""Parallel reads and writes to a relational database through Spark's JDBC data source."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConstraintError
from tallyhouse.sources.workspace import (
    discarding_steps,
    is_single_process,
    materialize,
)

log = logging.getLogger(__name__)

URL_SETTING = "spark.tallyhouse.jdbc.url"
PROPERTY_SETTINGS = {
    key: f"spark.tallyhouse.jdbc.{key}" for key in ("user", "password", "driver")
}
ROWS_PER_READ = 1_000_000
MAX_WRITE_ATTEMPTS = 3
DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Database:
    """A client for the database at a JDBC ``url``. ``connections`` limits concurrent write tasks.

    ``properties`` are Spark JDBC options, such as ``user``, ``password`` and ``driver``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @cached_property
    def product(self) -> str:
        """The database product name from the JDBC metadata."""
        with self._connect() as connection:
            return connection.getMetaData().getDatabaseProductName()

    @property
    def text_type(self) -> str:
        """The database's SQL type for unbounded text."""
        return "CLOB" if self.product == "Apache Derby" else "TEXT"

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows, each in its own transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            for statement in statements:
                cursor.execute(statement)

    def numbers(self, query: str) -> list[int]:
        """Return the query's first column as integers. Intended for small result sets."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def count(self, table: str) -> int:
        """Return the table's row count."""
        return self.numbers(f"SELECT COUNT(*) FROM {table}")[0]

    def drop(self, *tables: str) -> None:
        """Drop ``tables`` in the given order, skipping any that do not exist."""
        self.execute(
            *(f"DROP TABLE {table}" for table in tables if self._has_table(table))
        )

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``key`` if given.

        The partition count grows with the table, and partitions are evenly sized even when the
        keys are not uniformly distributed.
        """
        predicates = (
            _build_partition_predicates(key, self._even_cuts(table, key))
            if key
            else None
        )
        # The database cannot compare CLOB columns, so disable predicate pushdown if text is CLOB.
        options = {"pushDownPredicate": str(self.text_type != "CLOB"), **self._options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert ``rows``, creating the table if needed. Omitted columns use their defaults."""
        options = {"numPartitions": str(self.connections), **self._options}
        rows.write.jdbc(self.url, table, "append", options)

    def fill(self, table: str, rows: DataFrame) -> None:
        """Insert ``rows`` exactly once into an empty table, preserving the table definition."""
        self._append_once(
            table, rows, undo=lambda: self.execute(f"DELETE FROM {table}")
        )

    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Drop and recreate a table with exactly ``rows``, regardless of its previous schema."""
        self.drop(table)
        self._append_once(table, rows, undo=lambda: self.drop(table))

    def _append_once(
        self, table: str, rows: DataFrame, undo: Callable[[], None]
    ) -> None:
        """Insert ``rows`` and verify the row count, calling ``undo`` and retrying on a mismatch.

        A task lost just after its commit is retried and can insert duplicates, hence the check.
        Rows are materialized using all executors first, so ``connections`` limits only the insert.
        """
        with discarding_steps(self.spark):
            materialized_df = materialize(rows)
            expected_count = materialized_df.count()
            for _ in range(MAX_WRITE_ATTEMPTS):
                self.append(table, materialized_df)
                if (actual_count := self.count(table)) == expected_count:
                    return
                log.warning(
                    "%s holds %d rows instead of %d",
                    table,
                    actual_count,
                    expected_count,
                )
                undo()
        raise ConstraintError(
            f"could not write exactly {expected_count} rows to {table}"
        )

    def _even_cuts(self, table: str, key: str) -> list[int]:
        """Return every n-th key as a partition boundary, using one scan of the key's index."""
        stride = min(ROWS_PER_READ, self.count(table) // self.connections + 1)
        ordered_sql = (
            f'SELECT "{key}" FROM {table} WHERE "{key}" IS NOT NULL ORDER BY "{key}"'
        )
        numbered_sql = f'SELECT "{key}", ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) AS ordered'
        boundaries_sql = f'SELECT "{key}" FROM ({numbered_sql}) AS numbered WHERE MOD(place, {stride}) = 0'
        return sorted(set(self.numbers(boundaries_sql)))

    def _has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            matches = metadata.getTables(None, connection.getSchema(), name, None)
            return any(
                matches.getString("TABLE_NAME") == name
                for _ in iter(matches.next, False)
            )

    @property
    def _options(self) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.properties}

    def _connect(self) -> closing:
        """Connect through Spark's connection factory, which also finds drivers in ``spark.jars``."""
        sql = self.spark._jvm.org.apache.spark.sql
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "none", properties
        )
        factory = sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options)
        return closing(factory.apply(-1))


def _build_partition_predicates(key: str, boundaries: list[int]) -> list[str] | None:
    """Build non-overlapping predicates that cover every row, including rows with a null key."""
    if not boundaries:
        return None
    return [
        f'"{key}" <= {boundaries[0]}',
        *(
            f'"{key}" > {lower} AND "{key}" <= {upper}'
            for lower, upper in pairwise(boundaries)
        ),
        f'"{key}" > {boundaries[-1]}',
        f'"{key}" IS NULL',
    ]


@contextmanager
def session_database(
    spark: SparkSession, properties: Mapping[str, str] | None = None
) -> Iterator[Database]:
    """Yield the database configured by ``URL_SETTING``, falling back to :func:`embedded_database`.

    A configured database uses the session's ``PROPERTY_SETTINGS``, overridden by ``properties``.
    """
    if url := spark.conf.get(URL_SETTING, None):
        jdbc_properties = {
            name: spark.conf.get(key, None) for name, key in PROPERTY_SETTINGS.items()
        }
        jdbc_properties |= properties or {}
        yield Database(
            spark,
            url,
            {name: value for name, value in jdbc_properties.items() if value},
        )
    else:
        with embedded_database(spark) as database:
            yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database and drop it on exit.

    It opens no port and is visible only to this process, so it works only in local mode.
    """
    if not is_single_process(spark):
        raise ValueError(
            f"executors cannot see an embedded database; set {URL_SETTING}"
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tallyhouse_{uuid4().hex}"
    # Preallocate identity values so parallel inserts don't block or time out waiting for them.
    Database(spark, f"{url};create=true").execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY"
        "('derby.language.sequence.preallocator', '1000000000')"
    )
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").execute()
