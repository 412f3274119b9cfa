"""Finding the right columns in loosely named film and review tables.

Exported tables name the same thing differently.  These functions inspect
the schema once (and, for the review text, run one aggregate) and return an
aliased selection, so later jobs see canonical names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Review-text columns in order of preference after the canonical one.
TEXT_ALIASES = ("User_Review", "plot_keywords", "story", "description", "overview", "synopsis", "review",
                "movie_title")
# Title columns in order of preference.
TITLE_ALIASES = ("title", "Title", "Movie_Title", "movie_title")
# Revenue columns in order of preference; budget has one name.
REVENUE_ALIASES = ("gross", "revenue", "Revenue (Millions)")
BUDGET_ALIASES = ("budget",)


def _first_present(df: DataFrame, names) -> str | None:
    present = set(df.columns)
    return next((n for n in names if n in present), None)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def resolve_text_column(df: DataFrame) -> str:
    """The review-text column: the first alias present, else the first string column."""
    found = _first_present(df, TEXT_ALIASES) or next(iter(string_columns(df)), None)
    if found is None:
        raise ValueError("no text column to score")
    return found


def resolve_title_column(df: DataFrame) -> str | None:
    return _first_present(df, TITLE_ALIASES)


def longest_text_column(df: DataFrame) -> str | None:
    """The string column with the greatest mean length (one aggregate over the table)."""
    cols = string_columns(df)
    if not cols:
        return None
    means = df.agg(*[F.avg(F.length(F.col(f"`{c}`"))).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    scored = [(means[f"_{i}"] if means[f"_{i}"] is not None else -1.0, c) for i, c in enumerate(cols)]
    return max(scored, key=lambda t: t[0])[1]


def normalized_corpus(df: DataFrame) -> DataFrame:
    """A review corpus with trimmed, lower-cased headers; without a 'review' column the
    string column of greatest mean length becomes it."""
    out = df.toDF(*[c.strip().lower() for c in df.columns])
    if "review" not in out.columns:
        longest = longest_text_column(out.drop("sentiment") if "sentiment" in out.columns else out)
        if longest is None:
            raise ValueError("the corpus has no text column")
        out = out.withColumnRenamed(longest, "review")
    return out


def canonical_money(df: DataFrame) -> DataFrame:
    """Add ``budget`` and ``revenue`` from their first present alias, as numbers (non-numbers null)."""
    out = df
    for target, aliases in (("revenue", REVENUE_ALIASES), ("budget", BUDGET_ALIASES)):
        src = _first_present(df, aliases)
        value = F.col(f"`{src}`").try_cast("double") if src else F.lit(None).cast("double")
        out = out.withColumn(f"_{target}", value)
    return out.drop(*[c for c in ("budget", "revenue") if c in out.columns]) \
        .withColumnRenamed("_budget", "budget").withColumnRenamed("_revenue", "revenue")
