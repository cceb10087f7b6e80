"""Access to input tables backed by Parquet, CSV, a catalog or DataFrames."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from revpulse.errors import ConfigurationError, MissingInputError, SchemaMismatchError
from revpulse.sources import files
from revpulse.sources.catalog import quote_identifier, quoted_part
from revpulse.sources.csv_records import read_lines
from revpulse.sources.formats import read_files
from revpulse.sources.schemas import CSV_SCHEMAS, SCHEMAS


class Tables(ABC):
    """Base class for looking up input tables by name. Each table is loaded lazily on first access."""

    schemas = SCHEMAS

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Load a table that is known to exist."""

    def _stored_schema(self, name: str) -> StructType:
        return self[name].schema

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self.require(name)
            self._opened[name] = self._open(name)
        return self._opened[name]

    def refresh(self) -> None:
        """Reload each table on its next access, so that long-running jobs pick up changes."""
        self._opened.clear()

    def stored_name(self, name: str) -> str:
        """Return the table's physical name in the source."""
        return name

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        return (
            self[name]
            if self.exists(name)
            else self.spark.createDataFrame([], self.schemas[name]).limit(0)
        )

    def require(self, *names: str) -> None:
        """Check that the tables exist, raising a ``MissingInputError`` that lists all missing ones."""
        missing = [self.stored_name(name) for name in names if not self.exists(name)]
        if missing:
            raise MissingInputError(f"missing input in {self}: {', '.join(missing)}")

    def verify(self, *names: str) -> None:
        """Validate that the tables exist and have their declared columns and data types, raising otherwise."""
        self.require(*names)
        mismatches = []
        for name in names:
            actual_types = {
                field.name: field.dataType.simpleString()
                for field in self._stored_schema(name)
            }
            for field in self.schemas[name]:
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    mismatches.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))

    @property
    def reps(self) -> DataFrame:
        """One row per customer success manager."""
        return self["csm_rep"]

    @property
    def accounts(self) -> DataFrame:
        """One row per customer."""
        return self["accounts"]

    @property
    def contracts(self) -> DataFrame:
        """One row per contract."""
        return self["contracts"]

    @property
    def usage(self) -> DataFrame:
        """One row per delivered usage log. Redelivered logs appear as duplicates."""
        return self["daily_usage_logs"]

    @property
    def ratings(self) -> DataFrame:
        """One row per health rating (the "pulse") entered by a rep."""
        return self["account_health"]


class ParquetTables(Tables):
    """Tables stored at ``<folder>/<name>.parquet``, each as a single file or a folder of files.

    With an explicit schema, Spark reads columns missing from the files as null. Set ``check_schemas`` to raise
    an error instead, at the cost of reading one Parquet footer per table.
    """

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, check_schemas: bool = False
    ) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.check_schemas = check_schemas

    def __str__(self) -> str:
        return self.folder

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def _open(self, name: str) -> DataFrame:
        if self.check_schemas:
            self.verify(name)
        return read_files(self.spark, self.path(name), self.schemas[name])

    def _stored_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(self.path(name)).schema


class CsvTables(Tables):
    """Tables stored as CSV files with headers in a single folder.

    A table matches the file ``<name>.csv`` or ``<name>_data.csv`` or the subfolder ``<name>``, case-insensitively.
    Other entries, such as backups, are ignored, and multiple matches raise an error. Use ``paths`` to specify a
    table's files explicitly.

    Files are read in single-line mode, so large ones can be split across tasks. Only tables in ``multi_line`` may
    contain line breaks in quoted fields, at the cost of one task per file. A malformed line fails the read; to
    quarantine such lines instead, load the ``csv_lines`` table, which contains all raw lines.
    """

    schemas = SCHEMAS | CSV_SCHEMAS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        paths: Mapping[str, Sequence[str | PathLike]] | None = None,
        multi_line: Collection[str] = ("csm_rep", "accounts"),
    ) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.multi_line = multi_line
        self._given = {
            name: list(map(str, table_paths))
            for name, table_paths in (paths or {}).items()
        }
        self._entries = files.list_names(spark, self.folder)

    def __str__(self) -> str:
        return f"the CSV files of {self.folder}"

    def paths(self, name: str) -> list[str]:
        """Return the table's file and folder paths."""
        if name in self._given:
            return self._given[name]
        matches = sorted(
            entry
            for entry in self._entries
            if entry.lower() in (f"{name}.csv", f"{name}_data.csv", name)
        )
        if len(matches) > 1:
            raise ConfigurationError(
                f"{' and '.join(matches)} in {self.folder} could each be the table {name}"
            )
        return [f"{self.folder}/{entry}" for entry in matches]

    def exists(self, name: str) -> bool:
        return any(map(self.paths, CSV_SCHEMAS if name == "csv_lines" else [name]))

    def refresh(self) -> None:
        super().refresh()
        self._entries = files.list_names(self.spark, self.folder)

    def _open(self, name: str) -> DataFrame:
        if name == "csv_lines":
            return read_lines(
                self.spark,
                {
                    table: self.paths(table)
                    for table in CSV_SCHEMAS
                    if self.exists(table)
                },
            )
        # Line endings vary between source systems, so let Spark auto-detect the separator.
        options = {"lineSep": None, "multiLine": name in self.multi_line}
        return read_files(
            self.spark, self.paths(name), self.schemas[name], "csv", **options
        )


class CatalogTables(Tables):
    """Tables in the session catalog, looked up by their logical names in ``database`` by default.

    ``tables`` maps logical table names to physical names, qualified if the table is in another database. ``columns``
    maps column names, keyed by ``column`` for all tables or by ``table.column`` for one. Columns are cast to their
    declared types. As with CSV, ``reported_at`` is optional in the usage table.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        tables: Mapping[str, str] | None = None,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.database = database
        self.tables = dict(tables or {})
        self.columns = dict(columns or {})
        valid_keys = {
            key
            for name in SCHEMAS
            for column in SCHEMAS[name].names
            for key in (column, f"{name}.{column}")
        }
        if unknown := sorted(
            self.tables.keys() - SCHEMAS.keys() | self.columns.keys() - valid_keys
        ):
            raise ConfigurationError(
                f"there is no input table or column to bind as {', '.join(unknown)}"
            )

    def __str__(self) -> str:
        return f"database {self.database}"

    def stored_name(self, name: str) -> str:
        physical_name = self.tables.get(name, name)
        return (
            physical_name
            if "." in physical_name
            else f"{self.database}.{physical_name}"
        )

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(quote_identifier(self.stored_name(name)))

    def refresh(self) -> None:
        for name in filter(self.exists, self.schemas):
            self.spark.catalog.refreshTable(quote_identifier(self.stored_name(name)))
        super().refresh()

    def read_with(
        self, reader: DataFrameReader | DataStreamReader, name: str
    ) -> DataFrame:
        """Read the table as a batch or stream, cast to its declared schema. Raise if a required column is missing."""
        df = reader.table(quote_identifier(self.stored_name(name)))
        fields = self._stored_fields(name, df.schema)
        required = [
            column
            for column in self.schemas[name].names
            if self._stored_column(name, column) != "reported_at"
        ]
        if missing := [
            self._stored_column(name, column)
            for column in required
            if column not in fields
        ]:
            raise SchemaMismatchError(
                f"{self.stored_name(name)} has no column {', '.join(missing)}"
            )
        types = {field.name: field.dataType for field in self.schemas[name]}
        return df.select(
            *(
                col(quoted_part(fields[column].name)).cast(types[column]).alias(column)
                for column in fields
            )
        )

    def _open(self, name: str) -> DataFrame:
        return self.read_with(self.spark.read, name)

    def _stored_schema(self, name: str) -> StructType:
        fields = self._stored_fields(
            name, self.spark.table(quote_identifier(self.stored_name(name))).schema
        )
        return StructType(
            [StructField(column, field.dataType) for column, field in fields.items()]
        )

    def _stored_column(self, name: str, column: str) -> str:
        return self.columns.get(f"{name}.{column}", self.columns.get(column, column))

    def _stored_fields(
        self, name: str, physical_schema: StructType
    ) -> dict[str, StructField]:
        """Map each declared column to its physical field, if present. Catalog names are case-insensitive."""
        fields = {field.name.lower(): field for field in physical_schema}
        mapping = {
            column: self._stored_column(name, column).lower()
            for column in self.schemas[name].names
        }
        return {
            column: fields[physical_name]
            for column, physical_name in mapping.items()
            if physical_name in fields
        }


class FrameTables(Tables):
    """Tables backed by caller-supplied DataFrames."""

    def __init__(self, spark: SparkSession, **frames: DataFrame) -> None:
        super().__init__(spark)
        self.frames = frames

    def __str__(self) -> str:
        return "the given DataFrames"

    def exists(self, name: str) -> bool:
        return name in self.frames

    def _open(self, name: str) -> DataFrame:
        return self.frames[name]


Source = Tables | str | PathLike


def resolve_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument, which is either a folder of Parquet tables or a ``Tables`` instance."""
    return source if isinstance(source, Tables) else ParquetTables(spark, source)


def open_csv_folder(spark: SparkSession, source: Source) -> CsvTables:
    """Open ``source`` as CSV tables. It must refer to an existing folder."""
    tables = resolve_tables(spark, source)
    if not isinstance(tables, ParquetTables | CsvTables):
        raise ConfigurationError(f"CSV files are read from a folder, not from {tables}")
    if not files.exists(spark, tables.folder):
        raise MissingInputError(f"there is no folder {tables.folder}")
    return tables if isinstance(tables, CsvTables) else CsvTables(spark, tables.folder)
