"""Structured Streaming jobs that incrementally update stored tables from a file source or a catalog table.

Each job processes all available data and returns its table. When restarted with the same ``output``, it
resumes from its checkpoint. Set ``every`` to keep it running at that trigger interval instead.
``files_per_batch`` limits the size of a micro-batch.

Usage logs can arrive weeks late and must all be counted. Watermarks are therefore used only to evict state or
advance event time, and late rows that would be dropped are routed to a slower, exact path. State bounded by the
number of accounts or by a time horizon is kept in Spark's state store. State that grows with history is kept in
the stored table itself, partitioned by month, so that a micro-batch reads only the partitions it affects.
"""
