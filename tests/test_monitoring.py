import pytest
from pyspark.sql import functions as F

from larder.operators import monitoring
from larder.plans import monitoring as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("nutrient_outliers", jobs.nutrient_outliers, jobs.NUTRIENT_OUTLIERS_SQL, False),
    ("edit_hotspots", jobs.edit_hotspots, jobs.EDIT_HOTSPOTS_SQL, True),
    ("feed_arrival_lag", jobs.feed_arrival_lag, jobs.FEED_ARRIVAL_LAG_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_monitoring_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), ordered=ordered)


def test_outlier_rules(spark):
    cols = ["energy_kcal", "sugars_g", "fat_g", "proteins_g", "carbohydrates_g", "sodium_g", "fiber_g"]
    schema = "code string, " + ", ".join(f"{c} double" for c in cols)
    df = spark.createDataFrame([("a", 901.0, 100.0, -0.1, None, 0.0, 5000.0, 1.0)], schema)
    got = {(r.nutrient, r.problem) for r in monitoring.nutrient_outliers(df).collect()}
    assert got == {("energy_kcal", "above_physical_max"), ("fat_g", "negative"), ("sodium_g", "above_physical_max")}
    assert monitoring.nutrient_outliers(df.withColumn("energy_kcal", F.lit(900.0))).count() == 2
