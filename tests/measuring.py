"""Collect stage metrics for a block of code from Spark's status store."""

from __future__ import annotations

from contextlib import contextmanager
from types import SimpleNamespace


def _iter_stages(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    store = sc.statusStore()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    newest_first = store.stageList(
        None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
    ).iterator()
    while newest_first.hasNext():
        yield newest_first.next()


@contextmanager
def measured(spark):
    """Yield a metrics object that is populated when the block exits.

    ``written`` is the total number of output rows. The other fields have one entry per stage: ``read``
    (rows read from files), ``tasks`` (completed tasks), ``shuffled`` and ``shuffled_bytes`` (shuffle write
    records and bytes), and ``held_bytes`` (peak execution memory used by sorts and hash tables).
    """
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    metrics = SimpleNamespace(
        read=[], tasks=[], written=0, shuffled=[], shuffled_bytes=[], held_bytes=[]
    )
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.read.append(stage.inputRecords())
        metrics.tasks.append(stage.numCompleteTasks())
        metrics.written += stage.outputRecords()
        metrics.shuffled.append(stage.shuffleWriteRecords())
        metrics.shuffled_bytes.append(stage.shuffleWriteBytes())
        metrics.held_bytes.append(stage.peakExecutionMemory())
