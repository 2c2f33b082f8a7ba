"""JDBC reader options (no database is started in the tests)."""

from __future__ import annotations

import pytest

from newsfunnel.sources.jdbc import jdbc_options


def test_options_slice_the_table_and_keep_wall_clock_time():
    # A made-up connection string; nothing connects to it.
    opts = jdbc_options("jdbc:postgresql://db.example/processor", "stories", partition_column="stories_id",
                        lower_bound=1, upper_bound=1_000_000, num_partitions=64, properties={"user": "reader"})
    assert opts["partitionColumn"] == "stories_id" and opts["numPartitions"] == "64"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000000"
    assert opts["preferTimestampNTZ"] == "true" and opts["user"] == "reader"


def test_options_reject_bad_slices():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="id", lower_bound=5, upper_bound=1, num_partitions=4)
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="id", lower_bound=1, upper_bound=5, num_partitions=0)
