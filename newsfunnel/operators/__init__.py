"""DataFrame -> DataFrame operators over stories, articles and article events.

Every operator is lazy and built from built-in Spark expressions.  Counts
are exact distinct counts of the row key because the source tables may carry
repeated copies of a row; Spark plans them as a two-level aggregate (dedupe on
(group, key), then count per group), so the first shuffle is spread by the
key, whatever the skew of the group.
"""
