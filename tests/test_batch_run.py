"""The whole batch flow, with smaller learners than its own so that the test stays short."""

from dataclasses import replace

from reelflow.plans import modeling, pipeline
from reelflow.plans.common import catalog_table


def test_the_batch_flow_writes_every_output(spark, small_dir, monkeypatch):
    monkeypatch.setattr(modeling, "TREE_SPECS", {name: replace(spec, trees=2, depth=2) for name, spec in modeling.TREE_SPECS.items()})
    rows = {r["output"]: r for r in pipeline.batch_revenue_run_job(spark, small_dir).collect()}
    films = catalog_table(spark, small_dir).count()
    assert list(rows) == ["catalog", "catalog_with_reviews", "enriched_catalog", "features", "model_comparison", "predictions"]
    assert rows["catalog"]["rows"] == films and rows["enriched_catalog"]["rows"] == rows["catalog_with_reviews"]["rows"] > 0
    assert rows["model_comparison"]["rows"] == 3 and rows["predictions"]["rows"] > 0
    assert {r["skipped"] for r in rows.values()} == {"regularized_boosting"}
