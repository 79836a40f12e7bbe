"""Tests that metric sync scales with history size by adding tasks rather than enlarging them."""

import re

from netlens.plans.metrics import metric_sync
from tests.support import to_multiset, recorded_plans


def test_samples_are_aligned_in_tasks_of_bounded_size(spark, sample_data, monkeypatch):
    def run_sync(rows_per_task):
        monkeypatch.setattr("netlens.workspace.ROWS_PER_TASK", rows_per_task)
        with recorded_plans(spark) as plans:
            rows = to_multiset(metric_sync(spark, sample_data, runs=1))
        return rows, int(
            re.search(
                r"hashpartitioning\(hostid#\d+L, slot#\d+, (\d+)\)", "".join(plans)
            )[1]
        )

    (base_rows, base_tasks), (scaled_rows, scaled_tasks) = run_sync(4000), run_sync(
        1000
    )
    assert (
        base_rows
        and base_rows == scaled_rows
        and 4 * (base_tasks - 1) < scaled_tasks <= 4 * base_tasks
    )
