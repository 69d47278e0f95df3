"""Capture Spark metrics and query plans from an event log. It covers all threads, so nothing else may run concurrently."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int


def capture_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the metrics for each completed stage."""

    def parse_stage_metrics(stage: dict) -> StageMetrics:
        totals = {metric["Name"]: metric["Value"] for metric in stage["Accumulables"]}
        metric_names = (
            "internal.metrics.input.recordsRead",
            "internal.metrics.shuffle.write.recordsWritten",
        )
        return StageMetrics(
            stage["Number of Tasks"], *(totals.get(name, 0) for name in metric_names)
        )

    events = _capture_events(spark, action)
    return [
        parse_stage_metrics(event["Stage Info"])
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]


def rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.rows_shuffled for stage in capture_stage_metrics(spark, action))


def capture_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` and return the final physical plans of all its queries as a single string."""
    field = "physicalPlanDescription"
    latest_plans = {
        event["executionId"]: event[field]
        for event in _capture_events(spark, action)
        if field in event
    }
    return "\n".join(
        plan.split("== Initial Plan ==")[0] for plan in latest_plans.values()
    )


def _capture_events(spark: SparkSession, action: Callable[[], object]) -> list[dict]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in Path(log_dir, "log").read_bytes().splitlines()
        ]
