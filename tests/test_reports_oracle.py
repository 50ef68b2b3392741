"""Report and profile jobs against their SQL statements."""

from __future__ import annotations

import pytest

from orderlake.jobs import analytics as A
from orderlake.jobs import profiling as P
from tests.support import assert_same_rows, duck

CASES = [
    (A.top_products, A.TOP_PRODUCTS_SQL, True),
    (A.monthly_trend, A.MONTHLY_TREND_SQL, True),
    (A.customer_rfm, A.CUSTOMER_RFM_SQL, True),
    (A.regional_performance, A.REGIONAL_PERFORMANCE_SQL, True),
    (A.monthly_category_revenue, A.MONTHLY_CATEGORY_REVENUE_SQL, False),
    (A.customer_analytics, A.CUSTOMER_ANALYTICS_SQL, False),
    (A.analytics_cross_check, A.ANALYTICS_CROSS_CHECK_SQL, False),
    (P.profile_null_tokens, P.PROFILED_LINES_SQL, False),
    (P.file_row_counts, P.FILE_ROW_COUNTS_SQL, False),
    (P.file_null_counts, P.FILE_NULL_COUNTS_SQL, False),
    (P.file_duplicate_counts, P.FILE_DUPLICATE_COUNTS_SQL, False),
    (P.file_invalid_amounts, P.FILE_INVALID_AMOUNTS_SQL, False),
    (P.file_date_ranges, P.FILE_DATE_RANGES_SQL, False),
    (P.quality_issues, P.FILE_ISSUES_SQL, False),
    (P.quality_report, P.QUALITY_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql, ordered=ordered)
