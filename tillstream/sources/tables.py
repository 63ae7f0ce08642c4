"""Batch and streaming readers for Parquet input with explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.runtime import configure
from tillstream.sources.files import Location


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return (
        configure(spark)
        .read.schema(schemas.TABLES[table_name])
        .parquet(table_path(data_dir, table_name))
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, or stream a single file."""
    if Location(spark, path).is_file():
        # Spark streams only directories and globs, so use a glob that matches just this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = configure(spark).readStream.schema(schema).options(**(options or {}))
    return reader.option("recursiveFileLookup", True).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)
