"""Sizing of the lake's session settings."""

from marketlake.session import MIB, lake_conf


def test_shuffle_partitions_follow_input_volume():
    small = lake_conf(input_bytes=10 * MIB, cores=8)
    large = lake_conf(input_bytes=100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * MIB)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
