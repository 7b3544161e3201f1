"""Reading input tables with their declared schemas, and checking columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from solvent.sources.schemas import ALTERNATIVE_COLUMNS, REQUIRED_COLUMNS, SCHEMAS


class MissingColumnsError(ValueError):
    """An input lacks columns that the rules read."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table}: missing required columns {columns}")
        self.table = table
        self.columns = columns


def missing_columns(table: str, present: list[str], required: tuple[str, ...] | None = None) -> list[str]:
    """Required columns of `table` that are absent, accepting alternative names."""
    alternatives = ALTERNATIVE_COLUMNS.get(table, {})
    have = set(present)
    missing = []
    for name in required if required is not None else REQUIRED_COLUMNS.get(table, ()):
        if not have.intersection(alternatives.get(name, (name,))):
            missing.append(name)
    return missing


def require_columns(df: DataFrame, table: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Fail while building the plan, before any data is read, if columns are absent."""
    missing = missing_columns(table, df.columns, required)
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def pick_column(df: DataFrame, table: str, name: str) -> str:
    """The column that holds `name` in `df`: the first accepted name present."""
    for candidate in ALTERNATIVE_COLUMNS.get(table, {}).get(name, (name,)):
        if candidate in df.columns:
            return candidate
    raise MissingColumnsError(table, [name])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stored_schema(spark: SparkSession, path: str, table: str, strict: bool = True) -> StructType:
    """The declared schema of `table`, as far as the files at `path` have its columns.

    The file footer is consulted only to learn which declared (or alternative)
    columns exist, so that an absent column is reported instead of silently read
    as NULL. With `strict`, absent required columns raise MissingColumnsError.
    """
    declared = SCHEMAS[table]
    found = set(spark.read.parquet(path).columns)
    if strict:
        missing = missing_columns(table, list(found))
        if missing:
            raise MissingColumnsError(table, missing)
    fields: list[StructField] = []
    for field in declared.fields:
        for name in ALTERNATIVE_COLUMNS.get(table, {}).get(field.name, (field.name,)):
            if name in found:
                fields.append(StructField(name, field.dataType, True))
    return StructType(fields)


def read_table(spark: SparkSession, path: str, table: str, strict: bool = True) -> DataFrame:
    """Read `table` at `path` with its declared schema (see `stored_schema`)."""
    return spark.read.schema(stored_schema(spark, path, table, strict)).parquet(path)


class InputTables:
    """The input tables of one closing, read lazily from a folder of parquet tables."""

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, table_path(self.data_dir, table), table, self.strict)
        return self._frames[table]

    def raw(self, table: str) -> DataFrame:
        """The table as stored, every column included (for schema checks)."""
        return self.spark.read.parquet(table_path(self.data_dir, table))
