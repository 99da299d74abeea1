"""Physical plans: no Python evaluation in batch queries, pruned scans."""

import pytest
from tempora.plans import events, messages


def test_window_sums_read_only_needed_columns(spark, small):
    plan = events.tumbling_sum(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("key#" not in line.split("[")[1].split("]")[0] for line in scan)
