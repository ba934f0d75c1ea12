"""Tests for how a tiled join distributes rows across partitions."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from molclaim.operators.skew import tiled_join
from molclaim.runtime.session import TASK_ROWS
from tests.support import table_to_rows


def test_partition_size_stays_bounded_as_input_grows(cramped):
    for row_count in (0, 400):
        left_df, right_df = (
            cramped.range(row_count).selectExpr("id AS key", f"id AS {side}")
            for side in "ab"
        )
        joined_rows = table_to_rows(
            tiled_join(left_df, right_df, ["key"]).select(
                "a", "b", spark_partition_id()
            )
        )
        assert sorted(row[:2] for row in joined_rows) == [
            (n, n) for n in range(row_count)
        ]
        assert max(
            Counter(partition_id for *_, partition_id in joined_rows).values(),
            default=0,
        ) <= TASK_ROWS.of(cramped)
