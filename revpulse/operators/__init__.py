"""Reusable DataFrame transformations for building jobs.

Any table may be heavily skewed toward one account. Raw rows are therefore partially aggregated before any
per-account window or array, which bounds its size by the date range, and raw rows are joined only through
:func:`revpulse.operators.joins.lookup_join`.
"""
