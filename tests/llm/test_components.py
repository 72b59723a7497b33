import random

import numpy as np
from pyspark.sql import functions as F

from tallyfold.llm.components import connected_components, find_local_roots
from tallyfold.llm.salting import with_group_min
from tests.compare import create_dataframe
from tests.llm.corpus import reference_connected_components


def test_paths_stars_and_self_loops_match_brute_force(spark):
    nodes = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:100]),
        (nodes[101], nodes[101]),
    ]
    edges += [(nodes[102], nodes[103]), (nodes[103], nodes[102])] * 2
    expected = reference_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert dict(enumerate(find_local_roots(150, *np.array(edges).T))) == expected
    components_df = connected_components(
        create_dataframe(spark, "a long, b long", edges)
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_hot_key_is_salted_across_all_partitions(spark, as_if_huge):
    skewed_df = spark.range(5, 3005).withColumn("group", F.lit("hot"))
    joined_df = with_group_min(skewed_df.checkpoint(), "group", "id", "lowest")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "lowest").count().collect()
    )
    assert len(partition_counts) == 3 and all(
        row.lowest == 5 and 800 < row["count"] < 1200 for row in partition_counts
    )
