"""Jobs leave the tables that later steps read, and they agree with each other."""

from pyspark.sql import functions as F
from shadowsync.plans import verification as V


def test_verdict_and_repairs(spark, small_dir):
    summary = V.verify_databases(spark, small_dir)
    verdict = spark.read.parquet(summary.inputFiles()[0].rsplit("/summary/", 1)[0] + "/verdict").collect()
    assert {r.database_name for r in verdict} == {r.database_name for r in summary.select("database_name").distinct().collect()}
    assert {r.run_passed for r in verdict} == {all(r.passed for r in verdict)}
    actions = V.repair_target(spark, small_dir)
    repairs = spark.read.parquet(actions.inputFiles()[0].rsplit("/actions/", 1)[0] + "/repairs")
    assert repairs.agg(F.sum("repairs")).first()[0] == actions.count() > 0
