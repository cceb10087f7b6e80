"""Forecasts, classifiers and scores. They are called like the jobs in :mod:`revpulse.plans`.

A fitted model logs the figures by which it can be assessed and publishes them under ``output``.
"""
