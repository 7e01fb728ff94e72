"""What the classifiers' preparation costs: each step once, whatever the number of models."""
from blotter.plans.features import model_rows


def test_incident_times_are_not_parsed_for_each_feature(spark, small_dir):
    plan = model_rows(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Once each for the version, the filter and the feature.
    assert plan.count("RLIKE") <= 3
