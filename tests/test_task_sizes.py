"""The number of tasks follows the rows, so that a task's memory does not grow with them."""

from conftest import data_dir, rows_of_spark

from kintrace import jobs, session


def test_reference_check_makes_more_tasks_of_more_rows(spark, monkeypatch):
    root = str(data_dir() / "sf0.01")
    expected = rows_of_spark(jobs.referential_check(spark, root))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    got = jobs.referential_check(spark, root)
    tasks = -(-spark.read.parquet(f"{root}/obs.parquet").count() // 1000)
    assert f", {tasks}), REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(got) == expected
