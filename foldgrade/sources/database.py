"""Parallel JDBC reads and writes for tables in a SQL database."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.session import new_folder
from foldgrade.sources import storage
from foldgrade.sources.jdbc import JdbcConnection

_JDBC_CONFIG_PREFIX = "spark.foldgrade.jdbc"
_MAX_WRITE_ATTEMPTS = 3
_ROWS_PER_REQUEST = 100

# Escape sequences for a quoted LIKE pattern with ESCAPE '!'. The last three characters are handled
# differently across databases, so they are replaced with the single-character wildcard.
_LIKE_ESCAPES = {
    "'": "''",
    "!": "!!",
    "%": "!%",
    "_": "!_",
    "\\": "_",
    "[": "_",
    "\0": "_",
}


def cast_to_comparable(column: str) -> str:
    """Return SQL that casts a text ``column`` to VARCHAR, so it is comparable even if stored as a LOB."""
    return f"CAST({column} AS VARCHAR(4000))"


def build_prefix_predicate(column: str, prefixes: Iterable[str]) -> str:
    """Build a portable SQL predicate that matches ``column`` against literal prefixes, ignoring ASCII case.

    Each letter is tested separately in upper and lower case, which is locale-independent and lets the first
    test use an index. False positives are possible, so callers must filter the result again.
    """

    def build_like(pattern: list[str]) -> str:
        return f"{column} LIKE '{''.join(pattern)}%' ESCAPE '!'"

    def starts_with(prefix: str) -> str:
        masked = [
            "_" if char in string.ascii_letters else _LIKE_ESCAPES.get(char, char)
            for char in prefix
        ]
        clauses = [
            " OR ".join(
                build_like([*masked[:i], case, *masked[i + 1 :]])
                for case in (char.upper(), char.lower())
            )
            for i, char in enumerate(prefix)
            if char in string.ascii_letters
        ]
        return " AND ".join(f"({clause})" for clause in clauses) or build_like(masked)

    return f"({' OR '.join(map(starts_with, prefixes)) or '1 = 0'})"


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` and its connection ``properties``, such as user and password.

    ``connections`` limits the number of tasks that read or write a table concurrently.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession, *, or_embedded: bool = False) -> Database:
        """The database at ``spark.foldgrade.jdbc.url``, with ``.user``, ``.password`` and ``.connections``.

        If that is unset, ``or_embedded`` gives a single-process session an :meth:`embedded` one.
        """
        url = spark.conf.get(f"{_JDBC_CONFIG_PREFIX}.url", None)
        if (
            not url
            and or_embedded
            and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        ):
            return cls.embedded(spark)
        if not url:
            raise ValueError(
                f"set {_JDBC_CONFIG_PREFIX}.url to a database that all executors can reach"
            )
        credentials = {
            name: spark.conf.get(f"{_JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        connections = int(
            spark.conf.get(f"{_JDBC_CONFIG_PREFIX}.connections", None)
            or cls.connections
        )
        return cls(
            url,
            {name: value for name, value in credentials.items() if value},
            connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for local use. It needs no server and is private to this process."""
        db_dir = unquote(
            urlparse(storage.uri(spark, new_folder(spark, "database"))).path
        )
        spark.sparkContext.setSystemProperty("derby.stream.error.file", f"{db_dir}.log")
        return cls(f"jdbc:derby:{db_dir};create=true")

    def connect(self, spark: SparkSession) -> AbstractContextManager[JdbcConnection]:
        """Open a driver-side connection for individual statements, closed on exit from the block."""
        return closing(JdbcConnection(spark, self.url, self.properties))

    def replace_table(
        self,
        table: str,
        df: DataFrame,
        column_types: str,
        key: str | None = None,
        *,
        unique: bool = False,
    ) -> None:
        """Atomically replace ``table`` with ``df``, using ``column_types`` for the new table.

        Executors write to a staging table, which gets an index on the text column ``key`` (a primary key if
        ``unique``) and is then swapped in within one short transaction. Grants on the old table are lost.
        On databases without transactional renames, such as MySQL, the table briefly does not exist.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows. A row
        count check detects this and retries the write.
        """
        spark = df.sparkSession
        expected_count = df.count()
        if unique:
            # The final literal is never reached, but it makes Spark declare the column NOT NULL.
            df = df.withColumn(
                key, F.coalesce(key, F.raise_error("a primary key is null"), F.lit(""))
            )
        writer = df.write.options(
            createTableColumnTypes=column_types,
            numPartitions=self.connections,
            batchsize=_ROWS_PER_REQUEST,
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            with self._staging_table(spark, table) as staging_table:
                writer.jdbc(self.url, staging_table, "error", dict(self.properties))
                with self.connect(spark) as connection:
                    actual_count = int(
                        connection.first_value(f"SELECT COUNT(*) FROM {staging_table}")
                    )
                    if actual_count == expected_count:
                        if key:
                            _add_key_or_index(connection, staging_table, key, unique)
                        _swap_staging_table(connection, staging_table, table)
                        return
        raise RuntimeError(
            f"table {table} would have {actual_count} rows instead of {expected_count}"
        )

    @contextmanager
    def _staging_table(self, spark: SparkSession, table: str) -> Iterator[str]:
        """Yield a unique staging table name in the schema of ``table``, and drop it on exit if it exists."""
        staging_table = _generate_temp_name(table, "staging")
        try:
            yield staging_table
        finally:
            with self.connect(spark) as connection:
                if connection.has_table(staging_table):
                    connection.execute(f"DROP TABLE {staging_table}")

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        where: str | None = None,
        key: str = "candidate_id",
    ) -> DataFrame:
        """Read the rows of ``table`` that match ``where``, range-partitioned on the text column ``key``.

        Spark pushes down as much of ``where`` as it can translate. Some databases ignore case or trailing
        spaces, so ``where`` should not negate a string comparison, and the filter is reapplied in Spark.
        """
        reader = spark.read.options(
            fetchsize=_ROWS_PER_REQUEST, pushDownPredicate=where is not None
        )
        read_jdbc = partial(
            reader.jdbc, self.url, table, properties=dict(self.properties)
        )
        df, predicate = read_jdbc(), where or "true"
        partition_column = next(
            (column for column in df.columns if column.lower() == key), None
        )
        if partition_column and self.connections > 1:
            df = read_jdbc(
                predicates=self.key_ranges(
                    df.filter(predicate), table, partition_column
                )
            )
        # Spark does not re-evaluate pushed-down filters. Wrapping a copy in an array prevents its pushdown.
        return df.filter(predicate).filter(f"array_contains(array({predicate}), true)")

    def key_ranges(self, scan_df: DataFrame, table: str, column: str) -> list[str]:
        """Return half-open range predicates on ``column`` that partition ``scan_df``, a filtered ``table``.

        The database computes the bounds in its own collation, each at an offset from the previous one, which
        takes a single index pass. Only the bounds are fetched. Every row falls in exactly one range.
        """
        with self.connect(scan_df.sparkSession) as connection:
            quoted = connection.quoted(column)
            is_lob, is_nullable = connection.describe(table, quoted)
            key = cast_to_comparable(quoted) if is_lob else quoted
            from_where = " AND ".join(
                [
                    f"FROM {table} WHERE {quoted} IS NOT NULL",
                    *connection.conditions(scan_df),
                ]
            )
            stride = (
                int(connection.first_value(f"SELECT COUNT(*) {from_where}"))
                // self.connections
            )
            raw_bounds = []
            while stride and len(raw_bounds) + 1 < self.connections:
                sql = f"SELECT {key} {from_where}{f' AND {key} > ?' if raw_bounds else ''} ORDER BY 1"
                if (
                    bound := connection.nth_value(
                        sql, stride - bool(raw_bounds), *raw_bounds[-1:]
                    )
                ) is None:
                    break
                raw_bounds.append(bound)
            # Databases parse backslashes and NUL in literals differently, which could reorder the bounds.
            bounds = [
                connection.literal(bound)
                for bound in raw_bounds
                if not re.search(r"[\\\0]", bound)
            ]
        if not bounds:
            return ["1 = 1"]
        first_range = f"{key} < {bounds[0]}" + (
            f" OR {quoted} IS NULL" if is_nullable else ""
        )
        middle_ranges = [
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
        ]
        return [first_range, *middle_ranges, f"{key} >= {bounds[-1]}"]

    def columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map each lowercase column name of ``table`` to its quoted identifier."""
        column_names = spark.read.jdbc(
            self.url, table, properties=dict(self.properties)
        ).columns
        with self.connect(spark) as connection:
            return {
                column.lower(): connection.quoted(column) for column in column_names
            }

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Read the result of an arbitrary query over a single connection."""
        reader = spark.read.format("jdbc").options(
            url=self.url, query=sql, **self.properties
        )
        return reader.load()


def _generate_temp_name(table: str, prefix: str) -> str:
    """Generate a unique name in the schema of ``table``."""
    schema, dot, _ = table.rpartition(".")
    return f"{schema}{dot}{prefix}_{uuid.uuid4().hex[:16]}"


def _add_key_or_index(
    connection: JdbcConnection, table: str, column: str, unique: bool
) -> None:
    if unique:
        connection.execute(
            f"ALTER TABLE {table} ADD PRIMARY KEY ({connection.quoted(column)})"
        )
    else:
        connection.execute(
            f"CREATE INDEX {_generate_temp_name('', 'index')} ON {table} ({connection.quoted(column)})"
        )


def _swap_staging_table(
    connection: JdbcConnection, staging_table: str, target_table: str
) -> None:
    old_table = (
        _generate_temp_name(target_table, "retired")
        if connection.has_table(target_table)
        else None
    )
    with connection.transaction():
        if old_table:
            connection.rename(target_table, old_table)
        connection.rename(staging_table, target_table)
        if old_table:
            connection.execute(f"DROP TABLE {old_table}")
