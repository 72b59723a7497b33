"""Test that multi-measure history functions avoid sorting unpivoted rows (one per statement and measure)."""

from tallyfold.plans import histories
from tests.compare import get_executed_plan


def test_cross_measure_aggregation_avoids_sort_aggregate(spark, awkward_dir, any_size):
    assert "SortAggregate" not in get_executed_plan(
        histories.entity_cross_measure_agg(spark, awkward_dir)
    )
