"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. The operators take DataFrames and column names;
:mod:`revpulse.llm.queries` applies each of them to a directory of corpus tables.

Operators never truncate text. Each text is processed by a single task, which needs about 40 bytes of memory per input
byte unless otherwise documented. In practice, "any length" means up to tens of megabytes on a typical executor.
"""
