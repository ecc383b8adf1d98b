"""The account of a stream with an age limit, on made-up invoices."""

import datetime as dt
import os

from itemflow import schemas
from itemflow.streaming.intake import InvoiceStream, listing_by_core


def test_files_are_not_looked_up_one_task_each(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.mkdir(landing)
    for n in range(60):
        with open(os.path.join(landing, f"{n}.pdf"), "w") as file:
            file.write("PDF\nITEM: bolt")

    class Counting(InvoiceStream):
        def process(self, files, batch_id):
            taken.append(files.count())

    taken, setting = [], "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    stream = Counting(spark, landing, os.path.join(scratch_dir, "state"), spark.createDataFrame([], schemas.CATALOG), None, None, None)
    with listing_by_core(spark):
        query = stream.start()
        query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert taken == [60] and stages
    assert max(s.numTasks for s in stages if s) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before
