"""Collect Spark task metrics for a workload from a dedicated event log."""

import json
import re
import tempfile
from collections import Counter
from pathlib import Path

_PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def measure_spark_work(spark, base_dir, workload):
    """Run `workload` and return its Spark metrics.

    The result counts `jobs`, rows `read`, rows `shuffled` and `shuffled_bytes`.
    `python_steps` counts the stage operators that send rows to a Python worker.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=base_dir))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        workload()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    totals = Counter()
    for event in map(json.loads, (log_dir / "work").read_bytes().splitlines()):
        totals["jobs"] += event["Event"] == "SparkListenerJobStart"
        if event["Event"] == "SparkListenerStageCompleted":
            operators = (
                rdd["Name"] + rdd.get("Scope", "")
                for rdd in event["Stage Info"]["RDD Info"]
            )
            totals["python_steps"] += sum(
                bool(_PYTHON_OPERATOR_PATTERN.search(op)) for op in operators
            )
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return totals
