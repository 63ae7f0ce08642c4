"""Avro file I/O with explicit writer and reader schemas."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The class ships with Spark SQL, while the short name "avro" needs the separate spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(
    df: DataFrame, path: str, schema: dict, partition_by: Sequence[str] = ()
) -> None:
    """Write the columns in the Avro record schema to a new directory. Fails on nulls in non-nullable fields."""
    fields = [field["name"] for field in schema["fields"]]
    writer = (
        df.select(*fields, *partition_by)
        .write.format(AVRO_FORMAT)
        .option("avroSchema", json.dumps(schema))
    )
    writer.partitionBy(*partition_by).save(path)


def read_avro(spark: SparkSession, paths: Sequence[str], schema: dict) -> DataFrame:
    """Read all Avro files under ``paths`` with the reader schema ``schema``, using Avro schema resolution.

    Fails if a path does not exist.
    """
    reader = spark.read.format(AVRO_FORMAT).option("avroSchema", json.dumps(schema))
    return reader.option("recursiveFileLookup", True).load(list(paths))
