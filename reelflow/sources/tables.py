"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelflow.session import is_local_path, local_path
from reelflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table stored by an earlier job, or None when nothing was stored there; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of its files, oldest file first.

    A micro-batch takes every file that has landed since the last one, unless
    ``max_files_per_trigger`` bounds it.  Merging a batch costs the parts of
    the sink that it touches, so a backlog taken file by file would rewrite
    the sink once per file.

    A table landed as a folder of files streams that folder; a table landed
    as one file streams the data folder filtered to that file's name, since a
    file stream always watches a folder.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_local_path(path) and os.path.isfile(local_path(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)
