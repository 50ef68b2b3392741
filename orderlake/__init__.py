"""orderlake: a PySpark engine for file-driven sales ingestion and analytics.

Raw sales files land under ``raw/``. Each file is profiled and given a
quality verdict, routed to the main load or a quality hold, cleaned,
deduplicated and typed, checked against the fact table's constraints and
appended so that the declared order key holds. Reports over the fact table
answer the business questions: top products, monthly revenue, customer
recency/frequency/value and regional performance.

Subpackages:

- ``functions``: column expressions for lenient parsing and ordering.
- ``sources``: table, landing-line, file and notification readers.
- ``operators``: DataFrame-to-DataFrame transforms and aggregations.
- ``sinks``: snapshot, fact-table, report, ledger and JDBC writers.
- ``plans``: batch jobs that chain operators, sources and sinks.
- ``streaming``: Structured Streaming versions of the jobs.
- ``jobs``: one callable per report or job over a folder of tables.
"""

__version__ = "0.1.0"
