"""Line jobs give each task a bounded number of lines, however large the table."""

from pyspark.sql import functions as F

from sentiflow.plans import text_jobs


def test_more_lines_make_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_jobs, "LINES_PER_TASK", 50)
    rows = spark.range(2000).selectExpr("id AS line_id", "concat('line ', id) AS line")
    rows.union(rows.limit(100)).write.parquet(f"{tmp_path}/tweet_lines.parquet")
    lines = text_jobs.distinct_lines(spark, str(tmp_path))
    per_task = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000 and max(per_task) < 150
