"""JDBC access to relational databases, for both ingestion and publishing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.model.entities import Entity
from parcelmart.sources.base import as_extract
from parcelmart.sources.dialects import Dialect, get_dialect

SETTING_PREFIX = "spark.parcelmart.database"

# Default JDBC options, which the configuration can override. numPartitions limits concurrent connections.
DEFAULT_OPTIONS = {"numPartitions": "16", "fetchsize": "10000", "batchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `options` holds Spark's JDBC options, including credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(
        cls, spark: SparkSession, name: str, url: str | None = None
    ) -> Database | None:
        """Build a client from the `spark.parcelmart.database.<name>.<option>` settings; return None without a URL."""
        prefix = f"{SETTING_PREFIX}.{name}."
        settings = spark.conf.getAll
        options = {
            key.removeprefix(prefix): value
            for key, value in settings.items()
            if key.startswith(prefix)
        }
        configured_url = options.pop("url", None)
        return (
            cls(spark, url or configured_url, options)
            if url or configured_url
            else None
        )

    @property
    def dialect(self) -> Dialect:
        return get_dialect(self.url)

    def records(
        self, entity: Entity, run_dates: Sequence[date], keep_unreadable: bool = False
    ) -> DataFrame:
        """Read a full snapshot of table `entity.name`, using the declared schema, as the extract for one run date."""
        if len(run_dates) != 1:
            raise ValueError(
                "a database shows only its present state, so it can be ingested for one run day only"
            )
        read_options = {
            "dbtable": entity.name,
            "customSchema": f"row_id bigint, {entity.source_schema}",
        }
        db_column_names = {
            name.lower(): name for name in self.read(**read_options).columns
        }
        date_columns = [
            column.name
            for column in entity.source_fields
            if column.source_type == "date"
        ]
        if partition_candidates := [
            db_column_names[name]
            for name in ("row_id", *date_columns)
            if name in db_column_names
        ]:
            read_options |= self._ranges(entity.name, partition_candidates[0])
        row_id_columns = ["row_id"] if "row_id" in db_column_names else []
        df = self.read(**read_options).selectExpr(
            *(f"{name} AS {name}" for name in row_id_columns + entity.source_columns)
        )
        return as_extract(df, run_dates[0])

    def read(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options(**options)).load()

    def overwrite(self, rows: DataFrame, table: str) -> None:
        """Drop and recreate the table, then write `rows` to it over parallel connections."""
        options = self._options(
            dbtable=table, createTableOptions=self.dialect.table_options
        )
        rows.write.format("jdbc").options(**options).mode("overwrite").save()

    def has_table(self, name: str) -> bool:
        """Return whether a table or view exists. Unqualified names resolve to the connection's current schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema, _, table = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            ).rpartition(".")
            namespace = connection.getCatalog(), schema or connection.getSchema()
            if schema and not metadata.supportsSchemasInTableDefinitions():
                namespace = schema, None
            with closing(metadata.getTables(*namespace, table, None)) as result_set:
                return result_set.next()

    def has_schema(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            with closing(metadata.getSchemas(None, stored_name)) as result_set:
                return result_set.next()

    def execute(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _options(self, **options: str) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options, "url": self.url, **options}

    def _ranges(self, table: str, column: str) -> dict[str, str]:
        """Return the JDBC options for a parallel read partitioned on `column`. The database computes the bounds."""
        quoted_column = self.dialect.quoted(column)
        lower_bound, upper_bound = self.read(
            query=f"SELECT min({quoted_column}) AS low, max({quoted_column}) AS high FROM {table}"
        ).first()
        return (
            {}
            if lower_bound is None
            else {
                "partitionColumn": column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
            }
        )
