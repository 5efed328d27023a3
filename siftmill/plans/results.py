"""The job result type and completion logging."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("siftmill")


@dataclass(frozen=True)
class JobResult:
    """A job's ``outputs``, read back from storage, and its metrics (``figures``)."""

    outputs: Mapping[str, DataFrame]
    figures: Mapping[str, int | float | None]

    def __getitem__(self, name: str) -> DataFrame:
        return self.outputs[name]


def finish(
    job_name: str, outputs: Mapping[str, DataFrame], **metrics: int | float | None
) -> JobResult:
    """Log a job's metrics and return its result."""
    log.info(
        "%s finished%s",
        job_name,
        "".join(f", {name}={value}" for name, value in metrics.items()),
    )
    return JobResult(outputs, metrics)
