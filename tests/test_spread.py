"""Parsing takes all cores, also where a file has a few more parts than there are cores."""

from tenderflow.session import parse_parallelism, spread


def test_a_few_more_parts_than_cores_are_dealt_out_again(spark):
    cores = parse_parallelism(spark)
    parts = spread(spark.range(0, 1000 * cores, 1, cores + 1), "id").rdd.glom().map(len).collect()
    assert len(parts) == 2 * cores
    assert max(parts) < 2 * min(parts)
