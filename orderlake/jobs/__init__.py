"""One callable per report or job, over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the result DataFrame. Where the
result can be stated in plain SQL, the module also holds that statement as a
constant (``*_SQL``), written for DuckDB over views named like the tables; the
tests compare the two.

Clock parameters default to the logical run time, today at 00:00 UTC, so a
rerun on the same day stamps the same time and run label.
"""

from __future__ import annotations

import datetime as _dt


def logical_run_time() -> _dt.datetime:
    """Today at 00:00 UTC."""
    today = _dt.datetime.now(_dt.timezone.utc).date()
    return _dt.datetime(today.year, today.month, today.day, tzinfo=_dt.timezone.utc)


def columns(df, names):
    """Project a result onto its published columns, in order."""
    return df.select(*names)
