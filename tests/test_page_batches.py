"""Tests for batch sizes in page parsing tasks."""

import pyarrow as pa

from molclaim.operators.pages import parse_pages
from tests.support import build_event_html, create_dataframe, page, table_to_rows


def test_parse_pages_yields_bounded_batches(spark, task_functions):
    patent_nums = [f"US{n}" for n in range(1500)]
    html_pages = [
        page(patent_num, build_event_html("filed", patent_num, "2001-01-01"))
        for patent_num in patent_nums
    ]
    parsed_df = parse_pages(
        create_dataframe(
            spark, zip(patent_nums, html_pages), "patent_num string, html string"
        )
    )
    actual = table_to_rows(
        parsed_df.selectExpr("patent_num", "title_id", "events[0].event_title")
    )
    assert sorted(actual) == sorted((patent_num,) * 3 for patent_num in patent_nums)
    batches = task_functions[-1](
        iter([pa.record_batch({"patent_num": patent_nums, "html": html_pages})])
    )
    assert max(map(len, batches)) <= 256
