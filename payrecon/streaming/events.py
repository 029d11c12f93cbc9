"""The event log that pipeline updates write about themselves.

Its rows have the shape of the operational event log that the run metrics are
derived from: one ``create_update`` event, a ``flow_progress`` event with the
rows written for each micro-batch of a flow, one when the flow completes, and
the state changes of the update.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from payrecon.sources import tables

EVENT_SCHEMA = """id string, timestamp timestamp, event_type string, level string, message string,
    origin struct<pipeline_id string, pipeline_name string, update_id string, flow_name string>, details string"""


class UpdateLog:
    """Collects the events of one update and appends them to the log table when it ends."""

    def __init__(self, pipeline_id: str, update_id: str, pipeline_name: str = "payrecon"):
        self.pipeline_id, self.pipeline_name, self.update_id = pipeline_id, pipeline_name, update_id
        self.rows: list[tuple] = []
        self.add("create_update", f"Update {update_id} started")

    def add(self, event_type: str, message: str, details: dict | None = None, flow: str | None = None,
            at: datetime | None = None, level: str = "INFO") -> None:
        origin = (self.pipeline_id, self.pipeline_name, self.update_id, flow)
        self.rows.append((str(uuid.uuid4()), at or datetime.now(timezone.utc), event_type, level, message, origin,
                          json.dumps({event_type: details or {}})))

    def wrote(self, flow: str, rows: int, at: datetime | None = None) -> None:
        """``flow`` has written ``rows`` rows in one step."""
        self.add("flow_progress", f"Flow {flow} wrote {rows} rows",
                 {"status": "RUNNING", "metrics": {"num_output_rows": rows}}, flow, at)

    def completed(self, flow: str) -> None:
        self.add("flow_progress", f"Flow {flow} has completed", {"status": "COMPLETED"}, flow)

    def ended(self, state: str) -> None:
        self.add("update_progress", f"Update {self.update_id} is {state}", {"state": state},
                 level="INFO" if state == "COMPLETED" else "ERROR")

    def append_to(self, spark: SparkSession, path: str) -> None:
        tables.append_table(spark.createDataFrame(self.rows, EVENT_SCHEMA).coalesce(1), path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)
