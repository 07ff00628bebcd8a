"""Reading landing text files as a stream."""

from __future__ import annotations

from clickwise.streaming import jobs


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(200).selectExpr("string(id) AS value").repartition(200).write.text(landing)
    query = jobs.append_lines(jobs.read_text_stream(spark, landing), out, str(tmp_path / "ck"))
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(out).count() == 200
