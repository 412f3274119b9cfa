"""Jobs that compare films with those of their series and of their opening week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import releases
from reelflow.plans.common import catalog_table, parse_records_sql, with_catalog
from reelflow.plans.ingest import normalized_title_sql
from reelflow.sources.tables import read_table


def film_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film series recognized by title, each sequel's money against its predecessor's."""
    return releases.film_series(catalog_table(spark, data_dir))


def release_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's rivals in its opening week and its share of the week's revenue."""
    return releases.release_competition(read_table(spark, data_dir, "movies"))


# Reference SQL (DuckDB) for the jobs above; tests compare the Spark plans with it.
_DATE_SQL = r"CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(release_date AS DATE) END"

FILM_SERIES_SQL = with_catalog(rf"""
, f AS (SELECT movie_id, title, {_DATE_SQL} AS released, budget_millions AS b, revenue_millions AS r,
               regexp_replace({normalized_title_sql("split_part(title, ':', 1)")},
                 ' ([2-9]|1[0-9]|20|ii|iii|iv|v|vi|vii|viii|ix|x|xi|xii|xiii|xiv|xv|xvi|xvii|xviii|xix|xx)$', '') AS series
        FROM catalog WHERE released IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY vote_count DESC, catalog NULLS FIRST) = 1)
SELECT movie_id, series, row_number() OVER w AS instalment, title, released, b, r, b / lag(b) OVER w, r / lag(r) OVER w
FROM f WHERE series <> ''
WINDOW w AS (PARTITION BY series ORDER BY released, movie_id)
QUALIFY count(*) OVER (PARTITION BY series) > 1
""")

RELEASE_COMPETITION_SQL = rf"""
WITH f AS (
  SELECT id, CAST(date_trunc('week', {_DATE_SQL}) AS DATE) AS week, CASE WHEN revenue > 0 THEN revenue END AS revenue,
         coalesce(list_filter(list_transform({parse_records_sql('genres', '[{"name":"VARCHAR"}]')}, lambda r: r.name),
                              lambda n: n IS NOT NULL)[1], 'Unknown') AS genre
  FROM movies
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC, revenue DESC, budget DESC,
                             release_date NULLS FIRST, genres NULLS FIRST) = 1)
SELECT a.id, a.week, count(b.id), count(b.id) FILTER (WHERE b.genre = a.genre AND a.genre <> 'Unknown'),
       arg_max(b.id, (b.revenue, -b.id)) FILTER (WHERE b.revenue IS NOT NULL),
       a.revenue / (coalesce(a.revenue, 0) + coalesce(sum(b.revenue), 0))
FROM f a LEFT JOIN f b ON a.week = b.week AND a.id <> b.id
WHERE a.week IS NOT NULL GROUP BY a.id, a.week, a.revenue
"""
