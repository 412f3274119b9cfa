"""Header CSV export and import that round-trips text exactly.

Quotes are doubled inside quoted fields, fields with separators or line
breaks are quoted, white space is kept, a null is an empty field and an empty
string is a quoted empty field.  Files are read with declared types; a file
that is not valid UTF-8 is read as ISO-8859-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "", "emptyValue": '""', "mode": "FAILFAST"}
FALLBACK_CHARSET = "ISO-8859-1"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).option("encoding", "UTF-8").csv(path)


def files_by_charset(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a folder by charset: UTF-8 when all lines of a file are valid, else ISO-8859-1 (one distributed pass)."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.is_valid_utf8("value").alias("valid"))
    charset = F.when(F.bool_and("valid"), "UTF-8").otherwise(FALLBACK_CHARSET)
    files: dict[str, list[str]] = {}
    for r in lines.groupBy("file").agg(charset.alias("charset")).orderBy("file").toLocalIterator():
        files.setdefault(r["charset"], []).append(r["file"])
    return files


# A quoted empty field is read as this marker and turned back into '', so it
# stays distinct from an unquoted empty field, which is null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    read_opts = dict(CSV_OPTIONS)
    read_opts["emptyValue"] = _EMPTY_MARK
    df = spark.createDataFrame([], schema)
    for charset, files in files_by_charset(spark, path).items():
        df = df.unionByName(spark.read.schema(schema).options(**read_opts).option("encoding", charset).csv(files))
    return df.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields])
