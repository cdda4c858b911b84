"""Parquet input tables, always read with their declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow import schemas
from gaugeflow.sources import filesystem

# Parsing or tokenizing this much compressed text already keeps a core busy for seconds.
_TEXT_BYTES_PER_CORE = 4 << 20


class InputError(ValueError):
    """Raised when a job input is missing, empty or does not match the expected schema."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition `df` by `key` if its source at `path` has too few bytes and files to use every core."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.exists(spark, path)
        and filesystem.size_in_bytes(spark, path) < cores * _TEXT_BYTES_PER_CORE
    )
    return (
        df.repartition(cores, key) if is_small and len(df.inputFiles()) < cores else df
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read portal pages into enough partitions to parse them in parallel."""
    return repartition_if_small(
        read_table(spark, path, schemas.PORTAL_PAGES_SCHEMA), path, "page_id"
    )


def require_path(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise InputError(f"{path} does not exist")


def read_validated_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table and validate its schema. Spark would otherwise silently read a missing column as all nulls."""
    require_path(spark, path)
    df = read_table(spark, path, schema)
    actual_types = dict(spark.read.parquet(path).dtypes)
    missing_columns = [
        f"{name} {data_type}"
        for name, data_type in df.dtypes
        if actual_types.get(name) != data_type
    ]
    if missing_columns:
        raise InputError(f"{path} lacks the columns: {', '.join(missing_columns)}")
    return df


class InputTables:
    """The input tables in a folder, each stored as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.pages_path = f"{folder}/portal_pages.parquet"
        self.archive_path = f"{folder}/archive_files.parquet"
        self.stations_path = f"{folder}/gauge_stations.parquet"
        self.readings_path = f"{folder}/gauge_readings.parquet"
        self.denied_path = f"{folder}/denied_stations.parquet"
        self.regions_path = f"{folder}/region_vertices.parquet"
        self.template_path = f"{folder}/template_variables.parquet"

    @property
    def pages(self) -> DataFrame:
        return read_pages(self._spark, self.pages_path)

    @property
    def archive(self) -> DataFrame:
        return read_table(self._spark, self.archive_path, schemas.ARCHIVE_FILES_SCHEMA)

    @property
    def stations(self) -> DataFrame:
        return read_table(
            self._spark, self.stations_path, schemas.GAUGE_STATIONS_SCHEMA
        )

    @property
    def readings(self) -> DataFrame:
        return read_table(
            self._spark, self.readings_path, schemas.GAUGE_READINGS_SCHEMA
        )

    @property
    def denied(self) -> DataFrame:
        return read_table(self._spark, self.denied_path, schemas.DENIED_STATIONS_SCHEMA)

    @property
    def vertices(self) -> DataFrame:
        return read_table(
            self._spark, self.regions_path, schemas.REGION_VERTICES_SCHEMA
        )
