"""Parsing of list cells (JSON or Python-literal text) and extraction from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Options that let the JSON reader accept Python-literal lists: single-quoted
# strings and backslash-escaped quotes inside them.
_LITERAL_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                    "mode": "PERMISSIVE"}


def record_schema(*fields: str, long_fields: tuple[str, ...] = ("id",)) -> ArrayType:
    """Schema of a list of records with only the fields a job needs (pruned parse)."""
    return ArrayType(StructType([
        StructField(f, LongType() if f in long_fields else StringType(), True) for f in fields]))


def python_literal_to_json(text: Column) -> Column:
    """Rewrite the Python constants None/True/False that stand as values into JSON."""
    out = F.regexp_replace(text, r"(:\s*)None(\s*[,}\]])", "$1null$2")
    out = F.regexp_replace(out, r"(:\s*)True(\s*[,}\]])", "$1true$2")
    return F.regexp_replace(out, r"(:\s*)False(\s*[,}\]])", "$1false$2")


def parse_records(text: Column, schema: ArrayType) -> Column:
    """List-of-records cell to ``array<struct>``; null, '' or unparseable text gives []."""
    # the JSON reader stops at the list's end, so text after it has to be looked for
    whole = F.when(F.rtrim(text).endswith("]"), text)
    parsed = F.from_json(python_literal_to_json(whole), schema, _LITERAL_OPTIONS)
    return F.coalesce(parsed, F.array().cast(schema))


def names(records: Column, field: str = "name") -> Column:
    """Names of the records in list order, null names dropped, repeats kept."""
    return F.filter(F.transform(records, lambda r: r[field]), lambda n: n.isNotNull())


def first_or(arr: Column, default: str) -> Column:
    return F.coalesce(F.get(arr, 0), F.lit(default))


def first_with_job(crew: Column, job: str, default: Column | str | None) -> Column:
    """Name of the first crew record whose job equals ``job`` exactly.

    ``default`` is returned when no record has that job; a matching record
    with a null name gives null.
    """
    hits = F.filter(crew, lambda r: r["job"] == F.lit(job))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return F.when(F.size(hits) > 0, F.get(hits, 0)["name"]).otherwise(default_col)


def top_names(records: Column, n: int) -> Column:
    """Names of the first ``n`` records by list position, then null and '' dropped."""
    return F.filter(F.transform(F.slice(records, 1, n), lambda r: r["name"]),
                    lambda x: x.isNotNull() & (x != F.lit("")))


def top_names_non_null(records: Column, n: int) -> Column:
    """Names of the first ``n`` records by list position, then nulls dropped ('' kept)."""
    return F.filter(F.transform(F.slice(records, 1, n), lambda r: r["name"]),
                    lambda x: x.isNotNull())


def join_list(arr: Column, sep: str = "|") -> Column:
    return F.array_join(arr, sep)
