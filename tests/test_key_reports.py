"""The report on repeated keys compares whole rows of repeated keys only."""

from filmlake.operators.quality import duplicate_report

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def test_rows_of_single_keys_are_not_shuffled(spark, tmp_out):
    rows = [(f"k{i % 19_997}", f"text {i % 19_998} {i * 7919}") for i in range(20_000)] + [("k5", "a"), ("k5", "a"), (None, "a")]
    spark.createDataFrame(rows, "k STRING, v STRING").write.parquet(f"{tmp_out}/t")
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, "20k")
    try:
        report = duplicate_report(spark.read.parquet(f"{tmp_out}/t"), "t", ["k"])
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert tuple(report.first()) == ("t", 20_003, 1, 19_997, 1, 4)
    finally:
        spark.conf.set(THRESHOLD, before)
