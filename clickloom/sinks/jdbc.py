"""JDBC sink for the result tables of streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from clickloom.sinks.tables import Layout
from clickloom.sinks.targets import ResultTable

# ClickHouse has no unique indexes; the table engine defines the key and sort order.
_CLICKHOUSE_URL_PREFIXES = ("jdbc:clickhouse:", "jdbc:ch:")
_CLICKHOUSE_ENGINE_CLAUSE = (
    "ENGINE = ReplacingMergeTree ORDER BY ({key}) SETTINGS allow_nullable_key = 1"
)
# Databases where Spark writes strings only as large objects (LOBs), which cannot be compared.
_LOB_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC database in which missing result tables are created along with their key.

    `options` are Spark's JDBC options, such as credentials, `batchsize` and `numPartitions`. A new
    table gets a unique index and `VARCHAR(text_length)` string columns or, on ClickHouse, an engine
    ordered by the key. `createTableOptions` replaces the index or engine clause, and may use
    `{key}` as a placeholder for the key columns.

    Spark may retry a task that has already committed its rows. Tasks therefore write to a staging
    table, `<name>_staged`, and a single statement deduplicates and inserts its rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_length: int = 4000

    def open(self, layout: Layout) -> ResultTable:
        return _JdbcTable(self, layout)

    def options_for(self, layout: Layout) -> dict[str, str]:
        """Return the JDBC options used to create, read and write a table."""
        if self.url.startswith(_CLICKHOUSE_URL_PREFIXES):
            defaults = {"createTableOptions": _CLICKHOUSE_ENGINE_CLAUSE}
        else:
            schema = StructType.fromDDL(layout.columns)
            string_cols = [
                column.name for column in schema if column.dataType == StringType()
            ]
            column_types = ", ".join(
                f"{name} VARCHAR({self.text_length})" for name in string_cols
            )
            defaults = {"createTableColumnTypes": column_types} if string_cols else {}
        options = {**defaults, **self.options, "url": self.url, "dbtable": layout.name}
        clause = options.get("createTableOptions", "").replace(
            "{key}", ", ".join(layout.sort_by)
        )
        return options | {"createTableOptions": clause}


class _JdbcTable(ResultTable):
    def __init__(self, target: JdbcTarget, layout: Layout):
        super().__init__(layout)
        self._spark = target.spark
        self._name = layout.name
        self._options = target.options_for(layout)
        self._staging = self._options | {
            "dbtable": f"{self._name}_staged",
            "truncate": "true",
        }
        self._dialect = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            target.url
        )
        empty_df = self._spark.createDataFrame([], layout.columns).limit(0)
        self._columns = empty_df.columns
        self._staged_values = list(map(self._dialect.quoteIdentifier, self._columns))
        if target.url.startswith(_LOB_URL_PREFIXES):
            self._staging.pop("createTableColumnTypes", None)
            self._staged_values = [
                (
                    f"CAST({column} AS VARCHAR({target.text_length}))"
                    if dtype == "string"
                    else column
                )
                for column, (_, dtype) in zip(self._staged_values, empty_df.dtypes)
            ]
        if not self._exists():
            empty_df.write.format("jdbc").options(**self._options).mode("append").save()
            if not self._options["createTableOptions"]:
                key_cols = self._listed(self._key)
                self._execute(
                    f"CREATE UNIQUE INDEX {self._name}_key ON {self._name} ({key_cols})"
                )

    def read(self) -> DataFrame:
        return self._spark.read.format("jdbc").options(**self._options).load()

    def _append(self, df: DataFrame) -> None:
        self._stage(df.select(*self._columns))
        self._execute(
            f"INSERT INTO {self._name} ({self._listed(self._columns)}) "
            f"SELECT DISTINCT {', '.join(self._staged_values)} FROM {self._staging['dbtable']}"
        )

    def _stage(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._staging).mode("overwrite").save()

    def _listed(self, columns: list[str] | tuple[str, ...]) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def _exists(self) -> bool:
        with self._connection() as (connection, options):
            return self._jdbc.JdbcUtils.tableExists(connection, options)

    def _execute(self, statement: str) -> None:
        with self._connection() as (connection, _), closing(
            connection.createStatement()
        ) as cursor:
            cursor.executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator[tuple]:
        """Yield a connection from Spark's connection factory, along with the JVM JDBC options."""
        scala_options = self._spark._jvm.PythonUtils.toScalaMap(self._options)
        options = self._jdbc.JdbcOptionsInWrite(scala_options)
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    @property
    def _jdbc(self):
        return self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
