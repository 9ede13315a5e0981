"""The early forecast on held-out launches: ranking quality and calibration."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from launchpulse import queries
from launchpulse.plans.forecast import early_features
from launchpulse.sources.landed import LandedTables


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_forecast_quality_on_later_launches(spark, root, folder):
    base = str(root / folder)
    pred = queries.milestone_forecast(spark, base)
    labels = early_features(LandedTables(spark, base).post_polls).select("product_id", "label")
    scored = pred.join(labels, "product_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_over_100", labelCol="label").evaluate(scored)
    mean_p, rate, lo, hi = scored.agg(F.avg("p_over_100"), F.avg("label"),
                                      F.min("p_over_100"), F.max("p_over_100")).first()
    assert auc >= 0.80
    assert abs(mean_p - rate) <= 0.05
    assert 0.0 <= lo <= hi <= 1.0
    assert pred.count() == pred.select("product_id").distinct().count()
