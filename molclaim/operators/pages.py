"""Extract each patent's timeline, legal status and expiry date from the page fetch log."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from molclaim.functions.markup import parse_page
from molclaim.functions.text import first_token, iso_day
from molclaim.operators.skew import prepare_lookup, semi_join
from molclaim.runtime.session import repartition_if_small, partition_count_for_rows
from molclaim.runtime.shipping import ship_package
from molclaim.runtime.sized import SizedTable

IS_SUCCESSFUL_FETCH = "(http_status <=> 200 AND html IS NOT NULL)"
FETCH_ORDER = "struct(fetched_at, fetch_id)"
STATUS_COLUMNS = (
    "title_id",
    "expiry",
    "expiry_date",
    "status",
    "status_detail",
    "in_force",
)
# Event types that name an owner, mapped to the title prefix that precedes the name.
_OWNER_EVENT_PREFIXES = (
    "map('filed', 'Application filed by ', 'reassignment', 'Assigned to ')"
)
_PAGE_SCHEMA = "title string, events array<struct<event_type: string, event_title: string, event_date: string>>"
# One page uses about as much memory as this many typical rows.
_ROWS_PER_PAGE = 10
# Events use far more memory as Python objects than as Arrow columns, so convert them in batches of this many pages.
_PAGES_PER_BATCH = 256


def good_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches with HTTP status 200 and a non-null body."""
    return fetches.where(IS_SUCCESSFUL_FETCH).select(
        "patent_num", "fetch_id", "fetched_at", "html"
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each patent's latest fetch, breaking ties by highest id. Older fetches are dropped before the shuffle."""
    value_columns = ", ".join(name for name in fetches.columns if name != "patent_num")
    latest = expr(f"max_by(struct({value_columns}), {FETCH_ORDER}) AS latest")
    return fetches.groupBy("patent_num").agg(latest).select("patent_num", "latest.*")


def count_fetches(fetches: DataFrame, condition: str, name: str) -> DataFrame:
    """Count the distinct fetches matching ``condition`` for each patent."""
    return (
        fetches.where(condition)
        .groupBy("patent_num")
        .agg(count_distinct("fetch_id").alias(name))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``title_id`` (the first token of the page title) and an ``events`` array."""
    ship_package(pages.sparkSession)
    page_schema = StructType.fromDDL(_PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                parsed = pa.array(
                    [parse_page(html.as_py()) for html in chunk["html"]], arrow_type
                )
                yield chunk.drop_columns("html").append_column("page", parsed)

    metadata = pages.drop("html")
    parsed = repartition_if_small(pages).mapInArrow(
        parse_batches, StructType(list(metadata.schema)).add("page", page_schema)
    )
    return parsed.select(
        *metadata.columns, first_token("page.title").alias("title_id"), "page.events"
    )


def current_pages(fetches: DataFrame) -> DataFrame:
    """Parse each patent's latest successfully fetched page, ignoring any later failed fetches."""
    return parse_pages(get_latest_fetches(good_fetches(fetches)))


def explode_events(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per event, with a 1-based ``pos`` in page order."""
    events = pages.selectExpr("patent_num", "posexplode(events) AS (offset, event)")
    return events.selectExpr("patent_num", "offset + 1 AS pos", "event.*")


def is_legal_status_sql(prefix: str = "") -> str:
    """Build a SQL predicate for legal-status events. ``prefix`` qualifies the event's field names."""
    return f"{prefix}event_type = 'legal-status' AND {prefix}event_date IS NOT NULL"


def has_status_name_sql(prefix: str = "") -> str:
    """SQL for whether a legal-status event names the status, as opposed to giving a date."""
    return f"{prefix}event_date = 'Status'"


def with_status(pages: DataFrame) -> DataFrame:
    """Add the legal status columns to parsed pages.

    ``status`` comes from the last event with a status name. Independently, ``expiry`` and ``status_detail`` come
    from the last dated legal-status event. Events are taken in page order, and status is never inferred from a date.
    """

    def last_event_sql(condition: str) -> str:
        return f"try_element_at(filter(events, e -> {is_legal_status_sql('e.')} AND {condition}), -1)"

    has_name = has_status_name_sql("e.")
    last_events = pages.selectExpr(
        "*",
        f"{last_event_sql(has_name)} AS named",
        f"{last_event_sql(f'NOT {has_name}')} AS dated",
    )
    return last_events.selectExpr(
        *pages.columns,
        "dated.event_date AS expiry",
        "named.event_title AS status",
        "dated.event_title AS status_detail",
        "startswith(named.event_title, 'Active') AS in_force",
    ).withColumn("expiry_date", iso_day(col("expiry")))


def with_owner(pages: DataFrame) -> DataFrame:
    """Add ``owner`` from the last filing or reassignment event that names one, or null if there is none."""
    title_prefix = f"{_OWNER_EVENT_PREFIXES}[e.event_type]"
    owner_events = f"filter(events, e -> startswith(e.event_title, {title_prefix}))"
    owner_names = f"transform({owner_events}, e -> substr(e.event_title, len({title_prefix}) + 1))"
    return pages.withColumn("owner", expr(f"try_element_at({owner_names}, -1)"))


def extract_patent_statuses(fetches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the source fetch, ``STATUS_COLUMNS`` and ``extra_columns`` for each patent that has a page."""
    pages = with_owner(with_status(current_pages(fetches)))
    return pages.select(
        "patent_num", "fetch_id", "fetched_at", *STATUS_COLUMNS, *extra_columns
    )


def build_status_lookup(
    wanted: SizedTable, fetches: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build a lookup table with ``extract_patent_statuses``, parsing only the pages of the patents in ``wanted``."""
    patents = wanted.select("patent_num")
    if not patents.fits_broadcast:
        patents = SizedTable.write(patents.rows.distinct())
    if patents.fits_broadcast:
        return prepare_lookup(
            extract_patent_statuses(semi_join(fetches, patents), *extra_columns)
        )
    # The sort-merge join sorts full pages, so scale the partition count with the fetch log to bound task size.
    # Use an inner join because Spark would push a semi-join below the repartition.
    num_partitions = partition_count_for_rows(
        fetches.sparkSession, fetches.count() * _ROWS_PER_PAGE
    )
    fetches, patent_nums = (
        df.repartition(num_partitions, "patent_num") for df in (fetches, patents.rows)
    )
    return prepare_lookup(
        extract_patent_statuses(
            fetches.join(patent_nums.hint("merge"), "patent_num"), *extra_columns
        )
    )


def with_patent_status(patents: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left join stored patents to their status. ``fetch_id`` is null for patents without a page."""
    return patents.join(extract_patent_statuses(fetches), "patent_num", "left")
