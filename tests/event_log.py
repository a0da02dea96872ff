"""Capture executed plans and task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class CapturedEvents:
    """Spark events captured by `recording`; empty until the `with` block exits."""

    def __init__(self) -> None:
        self.events: list[dict] = []

    def nodes(self) -> list[dict]:
        """Return the nodes of every query's final plan, counting a reused exchange only once."""
        plans = {
            e["executionId"]: e["sparkPlanInfo"]
            for e in self.events
            if "sparkPlanInfo" in e
        }
        nodes = list(plans.values())
        for node in nodes:
            nodes += node["children"] if node["nodeName"] != "ReusedExchange" else []
        return nodes

    def count(self, *substrings: str) -> int:
        """Count the plan nodes whose description contains all of the substrings."""
        return sum(
            all(substring in node["simpleString"] for substring in substrings)
            for node in self.nodes()
        )

    def shuffled_rows(self) -> int:
        metrics = (e["Task Metrics"] for e in self.events if "Task Metrics" in e)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
        )

    def output_rows(self, substring: str) -> list[Counter]:
        """Return per-task output row counts for each plan node whose description has `substring`."""
        counts = {
            metric["accumulatorId"]: Counter()
            for node in self.nodes()
            for metric in node["metrics"]
            if substring in node["simpleString"]
            and metric["name"] == "number of output rows"
        }
        for task in (
            event["Task Info"] for event in self.events if "Task Metrics" in event
        ):
            for update in task["Accumulables"]:
                if update["ID"] in counts:
                    counts[update["ID"]][task["Task ID"]] += int(update["Update"])
        return list(counts.values())


@contextmanager
def recording(spark: SparkSession, folder: Path) -> Iterator[CapturedEvents]:
    """Write an event log for the `with` block only, since a full session log would be huge."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    captured = CapturedEvents()
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield captured
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with open(folder / log_name, encoding="utf-8") as log_file:
        captured.events += map(json.loads, log_file)
