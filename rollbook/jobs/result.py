"""The result type returned by every job."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

_log = logging.getLogger("rollbook")


class JobResult(NamedTuple):
    """A job's main output table, for downstream use, and its reported metrics."""

    table: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, table: DataFrame, report: dict[str, Any]) -> JobResult:
    _log.info("%s finished: %s", job_name, report)
    return JobResult(table, report)
