"""Capture and inspect the Spark event log for a block of code."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


def _nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _nodes(child)


@dataclass
class SparkEventLog:
    """Spark events from all recorded actions, including intermediate ones."""

    events: list[dict] = field(default_factory=list)

    def _task_metrics(self) -> list[dict]:
        return [event for event in self.events if event.get("Task Metrics")]

    def steps(self) -> list[dict]:
        """Return the nodes of each action's final physical plan."""
        plans = {
            e["executionId"]: e["sparkPlanInfo"]
            for e in self.events
            if "sparkPlanInfo" in e
        }
        return [node for plan in plans.values() for node in _nodes(plan)]

    def scans_of(self, table: str) -> int:
        """Count the scans of a raw table."""
        return sum(
            f"/{table}.parquet" in s["metadata"].get("Location", "")
            for s in self.steps()
        )

    def shuffled_records(self) -> Counter[str | None]:
        """Count shuffle records written per micro-batch ID, using None for non-streaming jobs."""
        jobs = (event for event in self.events if "Stage IDs" in event)
        batch_id_by_stage = {
            stage_id: job["Properties"].get("streaming.sql.batchId")
            for job in jobs
            for stage_id in job["Stage IDs"]
        }
        record_counts = Counter()
        for task in self._task_metrics():
            num_written = task["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            record_counts[batch_id_by_stage[task["Stage ID"]]] += num_written
        return record_counts

    def largest_stage(self) -> list[int]:
        """Return per-task shuffle read counts for the stage that read the most shuffle records."""
        reads_by_stage = defaultdict(list)
        for task in self._task_metrics():
            num_read = task["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            reads_by_stage[task["Stage ID"]].append(num_read)
        return max(reads_by_stage.values(), key=sum)


@contextmanager
def recorded(spark: SparkSession, parent: Path) -> Iterator[SparkEventLog]:
    """Log this block's Spark events under ``parent``. The yielded log is populated on exit."""
    log_dir = Path(mkdtemp(dir=parent))
    jvm = spark._jvm
    sc = spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    event_log = SparkEventLog()
    try:
        yield event_log
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    event_log.events = [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]
