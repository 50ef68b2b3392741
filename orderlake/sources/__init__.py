"""Readers: stored tables, landed text lines, files by format, object
notifications and stored quality reports."""
