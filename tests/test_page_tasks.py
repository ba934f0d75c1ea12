"""Tests for partitioning page fetches when many patents are requested. All pages are synthetic."""

from datetime import datetime
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from molclaim.operators import pages
from molclaim.runtime.session import BROADCAST_BYTES, TASK_ROWS
from molclaim.runtime.sized import SizedTable
from tests.support import create_dataframe, page, table_to_rows
from tests.test_scaling import get_query_plan


def test_joins_large_fetch_log_in_bounded_partitions(spark, capsys):
    session = spark.newSession()
    patent_nums = [f"US{n}" for n in range(100, 500)]
    session.conf.set(BROADCAST_BYTES.setting, 0)
    session.conf.set(TASK_ROWS.setting, 400)
    fetch_log = [
        (n, patent_num, "", datetime(2024, 1, 1), 200, page(patent_num))
        for n, patent_num in enumerate(patent_nums)
    ]
    requested_patents = SizedTable.write(
        create_dataframe(session, zip(patent_nums[1:]), "patent_num string")
    )
    with patch.object(
        pages, "current_pages", wraps=pages.current_pages
    ) as current_pages_spy:
        statuses = pages.build_status_lookup(
            requested_patents, create_dataframe(session, fetch_log, "page_fetches")
        )
    assert sorted(table_to_rows(statuses, "patent_num", "title_id")) == [
        (patent_num, patent_num) for patent_num in patent_nums[1:]
    ]
    (joined_df,) = current_pages_spy.call_args.args
    assert len(set(table_to_rows(joined_df.select(spark_partition_id())))) == 10
    assert (
        get_query_plan(pages.get_latest_fetches(joined_df), capsys).count(") Exchange")
        == 2
    )
