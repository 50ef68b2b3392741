"""Batch jobs that chain sources, operators and sinks: the ETL load, the
gated load and fact-table maintenance."""
