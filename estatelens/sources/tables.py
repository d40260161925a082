"""Stored tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan stored table ``name`` under folder ``root`` (Parquet, declared schema).

    Column pruning and filters reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """Stream the files of stored table ``name`` under ``root`` as they arrive.

    A table stored as one file is streamed from its folder with a file-name
    filter, so other tables beside it are not read.
    """
    return file_stream(spark, table_path(root, name), TABLES[name], max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A Parquet file stream over a folder, or over a single file via its folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
