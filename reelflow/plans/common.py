"""Shared building steps of the jobs: the catalogue and the enriched catalogue."""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelflow.functions.text import preprocess_review
from reelflow.operators import catalog as cat
from reelflow.operators import sentiment
from reelflow.operators.sentiment import Lexicon
from reelflow.session import code_fingerprint, new_output_dir, shared_dir
from reelflow.sources.loose import resolve_text_column
from reelflow.sources.schemas import TABLES
from reelflow.sources.tables import read_stored, read_table, table_path

log = logging.getLogger("reelflow")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue (lazy plan): movies joined to credits, parsed, floored."""
    return cat.build_catalog(read_table(spark, data_dir, "movies"),
                             read_table(spark, data_dir, "credits"),
                             read_table(spark, data_dir, "studio_tiers"))


SOURCE = "source_file"  # a key of the input file a row came from
CATALOG_INPUTS = ("movies", "credits", "studio_tiers")


def catalog_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The film catalogue as a stored table: built and written once per version of its inputs."""
    return registered_table(spark, data_dir, "catalog", CATALOG_INPUTS, lambda: scored_films(spark, data_dir).select(
        catalog(spark, data_dir).columns), rebuild)


def scored_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with sentiment scores, joined from what is stored per input file.

    When a file of films or credits lands, only its rows are parsed and
    scored; all others are read as stored.
    """
    films = per_file_table(spark, data_dir, "movies", "scored_films", ("lexicon",), lambda movies: enrich(
        cat.film_rows(movies, SOURCE), Lexicon.from_table(read_table(spark, data_dir, "lexicon"))))
    people = per_file_table(spark, data_dir, "credits", "people", (), lambda credits: cat.people_rows(credits, SOURCE))
    return cat.join_catalog(films, people, read_table(spark, data_dir, "studio_tiers"))


def enrich(catalog_df: DataFrame, lexicon: Lexicon, text_col: str | None = None) -> DataFrame:
    """Clean each film's review text, score it, and band the score.

    The text column is ``review_text`` when present, else found by its
    aliases (``resolve_text_column``).
    """
    text_col = text_col or ("review_text" if "review_text" in catalog_df.columns
                            else resolve_text_column(catalog_df))
    scored = sentiment.score_text(catalog_df.withColumn("clean_text", preprocess_review(F.col(text_col))),
                                  "clean_text", lexicon, prefix="lx")
    return (scored.withColumnRenamed("lx_compound", "sentiment_score")
            .withColumnRenamed("lx_pos_share", "pos_share")
            .withColumnRenamed("lx_neg_share", "neg_share")
            .withColumnRenamed("lx_neu_share", "neu_share")
            .withColumn("sentiment_category", sentiment.category(F.col("sentiment_score")))
            .withColumn("category_rank", sentiment.category_rank(F.col("sentiment_score"))))


def input_fingerprint(spark: SparkSession, data_dir: str, tables) -> str:
    """A digest of the code and of the input tables' files (path, length, modification time).

    File metadata only: the binary-file source does not read file contents
    unless they are selected, and the digest is aggregated in Spark.
    """
    parts = [code_fingerprint(), os.path.abspath(data_dir) if "://" not in data_dir else data_dir]
    for t in tables:
        files = spark.read.format("binaryFile").load(table_path(data_dir, t))
        row = files.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{t}:{row['n']}:{row['h']}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def per_file_table(spark: SparkSession, data_dir: str, table: str, name: str, also: tuple[str, ...],
                   build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build`` of a landed table, row by row, stored once per input file and read back for the files there now.

    ``build`` must treat every row on its own and keep the column ``SOURCE``, which tells its file; ``also`` names the other tables
    it reads.  Files that are new or changed are built in one job and added to
    the store; those that are gone no longer count.
    """
    version = input_fingerprint(spark, data_dir, also)
    facts = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    source = F.hex(F.xxhash64(F.lit(version), *[F.col(x) for x in facts])).alias(SOURCE)
    landed = spark.read.format("binaryFile").load(table_path(data_dir, table)).select("path", source)
    store = f"{shared_dir(spark).rstrip('/')}/file_registry/{name}"
    known = read_stored(spark, store)
    missing = (landed if known is None else landed.join(known, SOURCE, "left_anti")).collect()  # a row per new file
    if missing:
        target = new_output_dir(spark, name)
        rows = spark.read.schema(TABLES[table]).parquet(*[r["path"] for r in missing])
        build(rows.select("*", source)).write.partitionBy(SOURCE).parquet(target)
        spark.createDataFrame([(r[SOURCE], target) for r in missing], f"{SOURCE} string, folder string").coalesce(1).write.mode("append").parquet(store)
    sources = spark.read.parquet(store).join(landed, SOURCE, "left_semi").dropDuplicates([SOURCE]).collect()
    schema = build(spark.createDataFrame([], TABLES[table]).withColumn(SOURCE, F.lit(""))).drop(SOURCE).schema
    held: dict[str, list[str]] = {}
    for r in sources:
        held.setdefault(r["folder"], []).append(r[SOURCE])
    parts = [spark.read.schema(StructType([*schema, StructField(SOURCE, StringType())])).parquet(folder).where(F.col(SOURCE).isin(own)).drop(SOURCE)
             for folder, own in held.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def registered_table(spark: SparkSession, data_dir: str, name: str, inputs, build: Callable[[], DataFrame],
                     rebuild: bool = False) -> DataFrame:
    """A derived table stored once per version of its inputs and reused by later jobs.

    The table is written to a new folder and then logged in an append-only
    registry; a job finds it there by the inputs' fingerprint.  Nothing is
    overwritten: ``rebuild`` writes and logs a fresh copy.
    """
    key = f"{name}-{input_fingerprint(spark, data_dir, inputs)}"
    registry = f"{shared_dir(spark).rstrip('/')}/table_registry"
    if not rebuild:
        stored = read_stored(spark, registry)
        hit = stored.where(F.col("key") == key).orderBy(F.col("path").desc()).first() if stored is not None else None
        if hit is not None:
            return spark.read.parquet(hit["path"])
    target = new_output_dir(spark, name)
    table = write_table(spark, build(), name, target)
    spark.createDataFrame([(key, target)], "key string, path string").write.mode("append").parquet(registry)
    return table


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder (or to ``path``) and read it back.

    The target must not exist yet: nothing already stored is replaced.

    Reading the written table back cuts the lineage, so later stages and a
    retried task start from stored data instead of recomputing the plan.
    """
    target = path or new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    log.info("wrote %s to %s", name, target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the catalogue holds; tests compare the
# Spark plan with it.  The list-cell parser rewrites Python-literal text into
# JSON: single-quoted strings become double-quoted, bare None/True/False
# become JSON constants; anything still invalid is an empty list.
# ---------------------------------------------------------------------------

PY_LITERAL_TO_JSON_SQL = r"""CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(
  regexp_extract_all({x}, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+'),
  lambda p: CASE WHEN starts_with(p, '''') THEN '"' || replace(replace(p[2:-2], '\''', ''''), '"', '\"') || '"'
                 WHEN starts_with(p, '"') THEN p
                 ELSE regexp_replace(regexp_replace(regexp_replace(p, '\bNone\b', 'null', 'g'),
                      '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') END), '') END"""


def _nan_null(x: str) -> str:
    # some NaN payloads escape DuckDB's isnan(); their text form does not
    return f"CASE WHEN lower(CAST({x} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {x} END"


def parse_records_sql(x: str, schema: str) -> str:
    j = PY_LITERAL_TO_JSON_SQL.format(x=x)
    return f"coalesce(CASE WHEN json_valid({j}) THEN try(from_json({j}, '{schema}')) END, [])"


_NAME_LIST = '[{"name":"VARCHAR"}]'
_CREW_LIST = '[{"name":"VARCHAR","job":"VARCHAR"}]'

CATALOG_SQL = f"""
SELECT m.id AS movie_id, m.title, m.release_date,
       list_filter(list_transform({parse_records_sql('m.genres', _NAME_LIST)}, lambda r: r.name),
                   lambda n: n IS NOT NULL) AS genres,
       coalesce(list_filter(list_transform({parse_records_sql('m.genres', _NAME_LIST)},
                lambda r: r.name), lambda n: n IS NOT NULL)[1], 'Unknown') AS genre,
       c.director, c.top_cast, coalesce(c.top_cast[1], 'Unknown') AS lead_actor,
       CASE WHEN list_has_any(list_filter(list_transform(
                 {parse_records_sql('m.production_companies', _NAME_LIST)},
                 lambda r: r.name), lambda n: n IS NOT NULL),
                 (SELECT list(company) FROM studio_tiers WHERE tier = 'Major' AND rule = 'exact')) THEN 'Major'
            WHEN list_has_any(list_filter(list_transform(
                 {parse_records_sql('m.production_companies', _NAME_LIST)},
                 lambda r: r.name), lambda n: n IS NOT NULL),
                 (SELECT list(company) FROM studio_tiers WHERE tier = 'Mid' AND rule = 'exact')) THEN 'Mid'
            ELSE 'Indie' END AS studio_tier,
       m.budget / 1e6 AS budget_millions, m.revenue / 1e6 AS revenue_millions,
       {_nan_null('m.vote_average')} AS vote_average,
       m.vote_count,
       {_nan_null('m.popularity')} AS popularity,
       {_nan_null('m.runtime')} AS runtime,
       coalesce(m.overview, '') AS review_text
FROM movies m
JOIN (SELECT movie_id,
             CASE WHEN len(list_filter({parse_records_sql('crew', _CREW_LIST)},
                                       lambda r: r.job = 'Director')) > 0
                  THEN list_filter({parse_records_sql('crew', _CREW_LIST)},
                                   lambda r: r.job = 'Director')[1].name
                  ELSE 'Unknown' END AS director,
             list_filter(list_transform({parse_records_sql('"cast"', _NAME_LIST)}[1:3],
                                        lambda r: r.name), lambda n: n IS NOT NULL AND n <> '') AS top_cast
      FROM credits) c ON m.id = c.movie_id
WHERE m.budget >= 10000 AND m.revenue >= 10000
"""


def with_catalog(sql: str) -> str:
    """Prefix a query over ``catalog`` with the catalogue's reference SQL."""
    return f"WITH catalog AS ({CATALOG_SQL})\n{sql}"
