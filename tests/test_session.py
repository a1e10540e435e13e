"""Task sizing settings grow with the input and never fall below the cores."""

from __future__ import annotations

from quarry.session import scale_conf


def test_small_input_keeps_several_partitions_per_core():
    conf = scale_conf(10 << 20, total_cores=8)
    assert conf["spark.sql.shuffle.partitions"] == "24"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_large_input_gets_one_partition_per_split():
    assert scale_conf(1 << 40, total_cores=800)["spark.sql.shuffle.partitions"] == "8192"
    assert scale_conf(100 << 40, total_cores=8000)["spark.sql.shuffle.partitions"] == "819200"
