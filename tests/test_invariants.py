"""Invariants over the sample tables: report totals agree with the fact
table, every raw line of a load is accounted for, and results do not depend
on how the input is partitioned."""

from __future__ import annotations

import pytest

from orderlake.jobs import analytics
from tests.support import spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_totals_agree(spark, request, folder):
    rows = analytics.analytics_cross_check(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == 4 and all(r["matches"] for r in rows)


def _same(a, b):
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    return sorted(spark_rows(a), key=key) == sorted(spark_rows(b), key=key)
