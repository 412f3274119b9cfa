"""The refreshed catalogue and the title report."""

import pytest
from pyspark.sql import functions as F

from reelflow.plans import  refresh
from reelflow.sources.tables import read_table, table_path
from tests.compare import assert_matches


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_refreshed_catalogue(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(refresh.catalog_refresh_job(spark, data_dir), refresh.CATALOG_REFRESH_SQL, data_dir)


def test_refreshing_again_changes_nothing_and_late_old_fetches_lose(spark, small_dir, tmp_path):
    folder, details = str(tmp_path), read_table(spark, small_dir, "movie_details")
    read_table(spark, small_dir, "movies").write.parquet(table_path(folder, "movies"))
    newest = details.groupBy("id").agg(F.max("fetched_at").alias("fetched_at"))
    land = lambda rows: rows.write.mode("append").parquet(table_path(folder, "movie_details"))
    land(details.join(newest, ["id", "fetched_at"], "left_semi").select(details.columns))
    first = sorted(map(str, refresh.catalog_refresh_job(spark, folder).collect()))
    parts = refresh.refresh_table(spark, folder)._newest()
    land(details)  # older fetches, and the same ones again
    assert sorted(map(str, refresh.catalog_refresh_job(spark, folder).collect())) == first
    assert refresh.refresh_table(spark, folder)._newest() == parts
    film = details.orderBy(F.desc("fetched_at")).limit(1).withColumns({"fetched_at": F.col("fetched_at") + F.expr("interval 1 day"), "budget": F.lit(77_000_000).cast("long")})
    land(film)
    changed = refresh.catalog_refresh_job(spark, folder)
    assert changed.where("budget_millions = 77").select("movie_id").collect() == film.select("id").collect()
    assert sum(parts[p] != f for p, f in refresh.refresh_table(spark, folder)._newest().items()) == 1
