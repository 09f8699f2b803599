"""Ticket jobs against their reference SQL, on the small tables and on the odd ones."""

import pytest

from etlkit.plans import tickets
from etlkit.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows

CHECKED = ["ticket_change_pivot", "ticket_timeline", "ticket_labels", "ticket_history",
           "ticket_status_hours", "status_duration_stats", "ticket_current_state",
           "group_assignments_daily", "status_snapshot_monthly", "ticket_group_handoffs",
           "ticket_resolution_hours", "ticket_reopen_counts", "ticket_status_paths", "ticket_worklist",
           "ticket_sla_breaches", "group_backlog_curve"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(tickets, name)(spark, folder)
    cols, expected = duck_rows(reference_sql(name), folder, ["ticket_changes", "status_limits"])
    assert result.columns == cols
    assert_same_rows(result.collect(), expected, name)
