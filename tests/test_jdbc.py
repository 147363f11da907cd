"""Range options of the parallel JDBC read (no database is started here)."""

from churnscope.sources.jdbc import key_range_options


def test_key_range_options():
    assert key_range_options(1000001, 1005035, 8) == {
        "lowerBound": "1000001", "upperBound": "1005035", "numPartitions": "8"}
    assert key_range_options(5, 5, 0)["numPartitions"] == "1"
