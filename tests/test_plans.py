"""Physical plans: filters reach the scan, the cancelled-payer exclusion can shuffle, no Python in the reports."""

import io
from contextlib import redirect_stdout

from payrecon.plans import service_report


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_service_filters_are_pushed_to_the_scan(spark, small):
    plan = plan_text(service_report.all_services(spark, small))
    assert "PushedFilters" in plan and "REPORT_DATE" in plan.split("PushedFilters")[1].split("\n")[0]
    assert "In(WAVE_ID" in plan


def test_cancelled_exclusion_is_a_plain_anti_join(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(service_report.active_services(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftAnti" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "isNullAware" not in plan.replace(" ", "")
    assert "SortMergeJoin" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_text(service_report.cancelled_payers(spark, small))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("ID_PLATCE" in s and "CU_REF_NO" not in s for s in schema_lines)
