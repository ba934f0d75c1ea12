"""Queries on the fetched patent pages: timelines, legal status and expiry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from molclaim.operators import pages, status
from molclaim.plans.common import published, read_patents_with_status
from molclaim.sources.tables import read_table


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's latest successful fetch, successful fetch count and the patent number in the page title."""
    fetches = _read_fetches(spark, data_dir)
    fetch_counts = pages.count_fetches(
        fetches, pages.IS_SUCCESSFUL_FETCH, "good_fetches"
    )
    pages_with_counts = pages.current_pages(fetches).join(fetch_counts, "patent_num")
    return pages_with_counts.select(
        "patent_num", "fetch_id", "fetched_at", "good_fetches", "title_id"
    )


def timeline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event on each patent's current page, with its type, title and date text."""
    return pages.explode_events(pages.current_pages(_read_fetches(spark, data_dir)))


def legal_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate events for ``patent_status``, flagging whether each provides a status or a date."""
    events = timeline_events(spark, data_dir).where(pages.is_legal_status_sql())
    return events.selectExpr(
        "* EXCEPT (event_type)", f"{pages.has_status_name_sql()} AS is_status"
    )


def patent_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each patent's legal status and expiry from its current page. Publishes ``status``."""
    statuses = published(
        "status", pages.extract_patent_statuses(_read_fetches(spark, data_dir)), out_dir
    )
    return statuses.select("patent_num", *pages.STATUS_COLUMNS)


def page_refresh_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = date(2024, 7, 1),
) -> DataFrame:
    """List the stored patents due a page refresh as of ``today``, with reasons. Publishes ``refresh_list``."""
    patents = read_table(spark, data_dir, "stored_patents")
    return published(
        "refresh_list",
        status.find_pages_to_refresh(patents, _read_fetches(spark, data_dir), today),
        out_dir,
    )


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches in which a patent's status or expiry changed."""
    return status.detect_status_changes(_read_fetches(spark, data_dir))


def report_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page-title numbers shared by multiple patents, which would overwrite each other in a JSON report."""
    return status.find_key_collisions(
        pages.extract_patent_statuses(_read_fetches(spark, data_dir))
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored patents by publication year and legal status, showing gaps in page coverage."""
    patents = read_table(spark, data_dir, "stored_patents")
    return status.count_statuses_by_year(
        pages.with_patent_status(patents, _read_fetches(spark, data_dir))
    )


def patent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patent terms (filing to expiry) by filing year and expiry type."""
    return status.terms_by_filing_year(_read_fetches(spark, data_dir))


def compound_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each claimed compound's in-force patents, with their earliest and latest expiry dates."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    return status.expiry_by_compound(
        mentions, read_patents_with_status(spark, data_dir)
    )


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by quarter the patents that expire and the compounds that lose all remaining protection."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    return status.expiries_by_quarter(
        mentions, read_patents_with_status(spark, data_dir)
    )
