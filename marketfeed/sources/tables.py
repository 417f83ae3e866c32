"""Reading the feed's tables from a folder of Parquet files (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than a single file, in any store that Spark reads."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream, file by file.

    A file source takes folders only, so a table that is a single file is picked from its folder by name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one split per core before per-record parsing.

    A large table arrives in many file splits and is left alone; a table held
    in fewer splits than the cluster has cores (one file with one row group)
    is spread round-robin, so its JSON decoding does not run in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_columns(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table, spread over the cores for per-record work."""
    df = read_table(spark, folder, name)
    return spread(df.select(*columns) if columns else df)
