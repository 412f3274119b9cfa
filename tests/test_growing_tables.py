"""Derived tables when files are added to, changed in and removed from the landed tables."""

import glob
import os

import pytest

from reelflow.operators import catalog as cat
from reelflow.plans import common, enrichment
from reelflow.sources.tables import read_table, table_path
from tests.compare import rows_equal


def test_a_new_file_is_all_that_is_parsed_and_scored(spark, small_dir, tmp_path, monkeypatch):
    folder, built = str(tmp_path), []
    movies = read_table(spark, small_dir, "movies")
    movies.where("id % 3 != 0").repartition(3).write.parquet(table_path(folder, "movies"))
    for t in ("credits", "studio_tiers", "lexicon"):
        read_table(spark, small_dir, t).write.parquet(table_path(folder, t))

    def spied(name, real):
        def run(rows, *carried, **more):
            built.append((name, rows.count()))
            return real(rows, *carried, **more)
        return run

    for name in ("film_rows", "people_rows"):
        monkeypatch.setattr(cat, name, spied(name, getattr(cat, name)))

    def check(expected):
        built.clear()
        got = enrichment.enriched_table(spark, folder)
        seen = {(name, n) for name, n in built if n}
        assert seen == expected
        ok, message = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in enrichment.enriched(spark, folder).collect()])
        assert ok, message

    check({("film_rows", movies.where("id % 3 != 0").count()), ("people_rows", read_table(spark, small_dir, "credits").count())})
    late = movies.where("id % 3 = 0")
    late.coalesce(1).write.mode("append").parquet(table_path(folder, "movies"))
    check({("film_rows", late.count())})
    os.remove(max(glob.glob(f"{table_path(folder, 'movies')}/*.parquet"), key=os.path.getmtime))
    spark.catalog.refreshByPath(table_path(folder, "movies"))
    check(set())


@pytest.mark.parametrize("table", ["catalog_table", "scored_films"])
def test_tables_kept_per_file_equal_the_whole_plan(spark, odd_dir, table):
    whole = common.catalog(spark, odd_dir)
    got = getattr(common, table)(spark, odd_dir).select(whole.columns)
    ok, message = rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in whole.collect()])
    assert ok, message
