"""DataFrame-to-DataFrame operators: cleaning, profiling, constraints,
analytics, notifications, routing, run history and fact-table audits."""
