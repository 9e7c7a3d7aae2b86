"""Every report that SQL can state is compared with that SQL run by DuckDB over the same tables."""

import pytest

from payrecon.oracle import compare
from payrecon.plans import ( service_analytics,
                            )


def test_change_log_matches_sql_on_small_tables(spark, small):
    same, why = compare(service_analytics.service_change_log(spark, small), service_analytics.SERVICE_CHANGE_LOG_SQL,
                        small)
    assert same, why
