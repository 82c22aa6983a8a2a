"""Raise alerts on oversized penalties as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanlens.jobs.penalties import alert_on_logged_inserts
from loanlens.sources.warehouse import Warehouse
from loanlens.streaming.runner import follow


def start_penalty_alert_stream(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append an alert for each penalty insert in ``log`` that exceeds its loan's threshold.

    Inserts posted or merged by another job already have an alert, so no duplicate is created.
    """
    return follow(warehouse, "penalty_alerts", log, alert_on_logged_inserts, interval)
