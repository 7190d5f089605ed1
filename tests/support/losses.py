"""Simulate executor loss in a single-executor Spark session."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_executors(spark):
    """Drop all shuffle output and cached blocks whenever a new job starts.

    The job's tasks then hit fetch failures, forcing Spark to recompute the upstream stages.
    """
    sc = spark.sparkContext
    stop_event = Event()
    seen_job_ids = set()
    spark_env = sc._jsc.sc().env()

    def inject_executor_loss():
        while not stop_event.wait(0.01):
            if new_job_ids := set(sc.statusTracker().getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert seen_job_ids
