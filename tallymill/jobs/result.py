"""The job result type and metrics collection."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.scratch import checkpoint
from tallymill.session import sql_settings

logger = logging.getLogger("tallymill")

# Adaptive query execution removes empty stages from the plan, which also discards their observed metrics.
_KEEP_EMPTY_STAGES = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


@dataclass(frozen=True)
class JobResult:
    """A job's typed output table and run metrics. The metrics are logged on creation."""

    table: DataFrame
    metrics: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.metrics:
            logger.info("job metrics: %s", self.metrics)


def compute_and_count(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], **counters: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``transform(rows)``, and evaluate SQL aggregates over ``rows`` during the same scan.

    ``transform`` must not shuffle or trigger an action. This keeps the observation in the job's final stage, the
    only stage in which Spark counts each task exactly once even if it is rerun.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in counters.items()),
    )
    with sql_settings(rows.sparkSession, _KEEP_EMPTY_STAGES):
        result_df = checkpoint(transform(observed_df))
    metrics = observation.get
    return result_df, {name: metrics[name] or 0 for name in counters}
