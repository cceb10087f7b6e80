"""Spark jobs for subscription revenue retention analytics.

Jobs are defined in :mod:`revpulse.plans`, :mod:`revpulse.streaming` and :mod:`revpulse.models`. Each takes
a Spark session and the source tables and returns a DataFrame.
"""

__version__ = "0.1.0"
