"""Structured Streaming versions of the migration jobs.

Arbitrarily late data must be processed, so watermarks cannot be used to evict state. Each job therefore keeps its
state in tables of its output store, committed in the same version as the output. This state has no size limit, and
joins against it are batch joins, so adaptive query execution can split skewed keys.
"""
