"""JDBC database access: bulk reads and writes through Spark, and direct SQL for the rest."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ``numPartitions`` caps the number of concurrent connections per job.
DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "5000", "fetchsize": "5000"}

# SQLSTATE codes for a missing table or schema.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "42S02", "42X05", "42Y07"}

# Maximum string length that Derby can compare, including the trailing sentinel character.
_DERBY_TEXT_LIMIT = 32672

# U+FDD0 is a Unicode noncharacter reserved for internal use. Here it escapes itself and U+0000.
_NUL_ESCAPES = (("\ufdd0", "\ufdd01"), ("\0", "\ufdd00"))


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    columns = {name: F.col(name) for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        columns = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in columns.items()
        }
    return df.withColumns(columns)


def escape_nul(df: DataFrame) -> DataFrame:
    """Reversibly escape NUL (U+0000) in all string columns, so distinct values stay distinct.

    PostgreSQL rejects NUL, so a single message containing it would block a stream permanently.
    """
    return _replace_in_string_columns(df, _NUL_ESCAPES)


def unescape_nul(df: DataFrame) -> DataFrame:
    """Undo ``escape_nul``."""
    return _replace_in_string_columns(
        df, ((escaped, raw) for raw, escaped in reversed(_NUL_ESCAPES))
    )


class Database:
    """A JDBC database client. ``options`` are Spark JDBC options, including credentials."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._url = url
        self._refuses_nul = url.startswith("jdbc:postgresql:")
        self._is_derby = url.startswith("jdbc:derby:")
        # Derby stores strings as CLOBs, which it cannot compare.
        self._compares_text = not self._is_derby
        self._options = {
            **DEFAULT_OPTIONS,
            "pushDownPredicate": str(self._compares_text).lower(),
            **(options or {}),
        }

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a table. Database-level options take precedence over ``options``."""
        return self._read(table, properties={**options, **self._options})

    def read_by_remainder(self, table: str, partition_expr: str) -> DataFrame:
        """Read a table in parallel, using modulo partitioning on a non-negative SQL expression."""
        if "partitionColumn" in self._options:
            return self.read(table)
        num_partitions = int(self._options["numPartitions"])
        predicates = [
            f"MOD({partition_expr}, {num_partitions}) = {i}"
            for i in range(num_partitions)
        ]
        return self._read(table, predicates=predicates, properties=self._options)

    def _read(self, table: str, **jdbc_kwargs) -> DataFrame:
        df = self._spark.read.jdbc(self._url, table, **jdbc_kwargs)
        return unescape_nul(df) if self._refuses_nul else df

    def write(self, table: str, df: DataFrame) -> None:
        """Insert rows from the executors, creating the table if needed. This is not atomic."""
        if self._refuses_nul:
            df = escape_nul(df)
        if self._is_derby:
            # Derby fails intermittently when multiple connections generate keys concurrently.
            df = df.repartition(1)
        df.write.jdbc(self._url, table, mode="append", properties=self._options)

    def comparable_text(self, column: str) -> str:
        """Return a SQL expression for comparing a string column for exact equality."""
        # Append a sentinel character, since Derby would otherwise ignore trailing spaces.
        varchar_expr = f"CAST({column} || '.' AS VARCHAR({_DERBY_TEXT_LIMIT}))"
        return column if self._compares_text else varchar_expr

    def require_comparable(self, table: str, column: str) -> None:
        """Raise ``ValueError`` if ``comparable_text`` could truncate a value in the column."""
        max_length_query = f'SELECT MAX(LENGTH("{column}")) FROM {table}'
        if (
            not self._compares_text
            and self.number(max_length_query) + 1 >= _DERBY_TEXT_LIMIT
        ):
            raise ValueError(
                f"A value of the key {column} is too long for Derby to compare"
            )

    def has_table(self, table: str) -> bool:
        with self._transaction() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                    raise
                statement.getConnection().rollback()
                return False
        return True

    def number(self, query: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            result.next()
            return result.getLong(1)

    def execute(self, *commands: str) -> None:
        """Run SQL statements in a single transaction."""
        with self._transaction() as statement:
            for command in commands:
                statement.execute(command)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement within a transaction, using Spark's connection factory."""
        jvm = self._spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options)
        options_cls = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self._url)
        factory = dialect.createConnectionFactory(
            options_cls(self._url, "any_table", scala_options)
        )
        connection = factory.apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
