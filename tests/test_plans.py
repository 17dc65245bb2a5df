"""Physical-plan checks: no Python in the hot path, no single-task windows, pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from clickscrub.plans import audit_queries, cleaning_queries, identity_queries


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


IDENTITY_REPORTS = [
    cleaning_queries.clean_events,
    cleaning_queries.quarantine_rejected_events,
    identity_queries.impute_user_ids,
    identity_queries.synthetic_id_map,
    identity_queries.session_dense_rank,
    identity_queries.daily_k_by_date,
]


@pytest.mark.parametrize("report", IDENTITY_REPORTS, ids=lambda f: f.__name__)
def test_identity_plans_have_no_python_and_no_unpartitioned_window(spark, tiny_tables, report):
    plan = plan_of(report(spark, tiny_tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not re.search(r"Arguments: \[.*\], \[\], \[", plan)


def test_sessions_are_numbered_by_ranges(spark, tiny_tables):
    assert "Window" not in plan_of(identity_queries.synthetic_id_map(spark, tiny_tables))


def test_sequence_check_shuffles_no_long_values(spark, tiny_tables):
    plan = plan_of(audit_queries.session_sequence_gaps(spark, tiny_tables))
    exchanges = [part.split("\n\n")[0] for part in plan.split(") Exchange")[1:]]
    assert exchanges and not any("uri" in part for part in exchanges)


def test_batch_scan_pushes_the_date_filter(spark, tiny_tables):
    plan = plan_of(identity_queries.anonymous_sessions(spark, tiny_tables))
    assert "EqualTo(delivery_date,2025-09-15)" in plan
    assert "IsNull(user_id)" in plan


def test_profile_reads_only_needed_columns(spark, tiny_tables):
    plan = plan_of(audit_queries.order_lifecycle_counts(spark, tiny_tables))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and "status" not in read_schema[0] and "order_id" not in read_schema[0]


def test_dedupe_is_a_partial_aggregate(spark, tiny_tables):
    plan = plan_of(cleaning_queries.dedupe_events(spark, tiny_tables))
    assert plan.count("Aggregate") >= 2  # map-side partial step before the shuffle
    assert "Window" not in plan
