"""Driver-side JDBC connection for the DDL statements and lookups that Spark's JDBC source cannot run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# java.sql.Types codes of text types that may not support comparison: LONGVARCHAR, CLOB and NCLOB.
_LARGE_TEXT_TYPES = (-1, 2005, 2011)
_NO_NULLS = 0

# Databases that need dialect-specific syntax.
_RENAME_TABLE_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")
_LIMIT_CLAUSE_URL_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:", "jdbc:sqlite:")


class JdbcConnection:
    """A driver-side connection created by Spark's own connection factory. Not used to transfer table data."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str]
    ) -> None:
        jvm_sql = spark._jvm.org.apache.spark.sql
        scala_properties = spark._jvm.PythonUtils.toScalaMap(dict(properties))
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            url, "none", scala_properties
        )
        self._url = url
        self._dialect = jvm_sql.jdbc.JdbcDialects.get(url)
        self._java = self._dialect.createConnectionFactory(options).apply(-1)

    def close(self) -> None:
        """Close the connection."""
        self._java.close()

    def execute(self, sql: str) -> None:
        """Execute a statement that returns no result set."""
        with closing(self._java.createStatement()) as statement:
            statement.execute(sql)

    def first_value(self, sql: str, *parameters: str) -> str | None:
        """Return the first column of the query's first row as a string, or ``None`` if there are no rows."""
        with self._result(sql, *parameters) as result_set:
            return result_set.getString(1) if result_set.next() else None

    def nth_value(self, sql: str, offset: int, *parameters: str) -> str | None:
        """Like :meth:`first_value`, for the row at the zero-based ``offset``. Rows are skipped server-side."""
        is_ansi = not self._url.startswith(_LIMIT_CLAUSE_URL_PREFIXES)
        offset_clause = (
            f"OFFSET {offset:d} ROWS FETCH FIRST 1 ROW ONLY"
            if is_ansi
            else f"LIMIT 1 OFFSET {offset:d}"
        )
        return self.first_value(f"{sql} {offset_clause}", *parameters)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a transaction, committing on success and rolling back on error."""
        self._java.setAutoCommit(False)
        try:
            yield
            self._java.commit()
        finally:
            self._java.rollback()
            self._java.setAutoCommit(True)

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` is readable. Do not call in a transaction: a failed check may abort it."""
        try:
            self.first_value(self._dialect.getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True

    def rename(self, table: str, new_name: str) -> None:
        """Rename ``table`` to ``new_name`` within the same schema."""
        if self._url.startswith(_RENAME_TABLE_URL_PREFIXES):
            self.execute(f"RENAME TABLE {table} TO {new_name.rpartition('.')[2]}")
        else:
            self.execute(f"ALTER TABLE {table} RENAME TO {new_name.rpartition('.')[2]}")

    def describe(self, table: str, column: str) -> tuple[bool, bool]:
        """Return ``(is_lob, is_nullable)`` for a quoted text ``column``."""
        with self._result(f"SELECT {column} FROM {table} WHERE 1 = 0") as result_set:
            metadata = result_set.getMetaData()
            return (
                metadata.getColumnType(1) in _LARGE_TEXT_TYPES,
                metadata.isNullable(1) != _NO_NULLS,
            )

    def quoted(self, column: str) -> str:
        """Quote ``column`` as an identifier in the database's dialect."""
        return self._dialect.quoteIdentifier(column)

    def literal(self, text: str) -> str:
        """Format ``text`` as a string literal in the database's dialect."""
        return self._dialect.compileValue(text)

    def conditions(self, scan_df: DataFrame) -> list[str]:
        """Return the pushed-down filters of the JDBC scan ``scan_df``, compiled to the database's dialect."""
        scan_node = scan_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        if scan_node.getClass().getSimpleName() != "RowDataSourceScanExec":
            return ["1 = 0"]
        filters = scan_node.handledFilters().toIndexedSeq()
        compiled = (
            self._dialect.compileExpression(filters.apply(i).toV2())
            for i in range(filters.size())
        )
        return [f"({condition.get()})" for condition in compiled]

    @contextmanager
    def _result(self, sql: str, *parameters: str) -> Iterator:
        with closing(self._java.prepareStatement(sql)) as statement:
            for index, value in enumerate(parameters, 1):
                statement.setString(index, value)
            yield statement.executeQuery()
