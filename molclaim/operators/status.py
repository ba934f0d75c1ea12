"""Patent status analytics derived from fetched pages: coverage, status changes, terms and upcoming expiries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, desc, expr, transform

from molclaim.functions.text import iso_day
from molclaim.model import claims
from molclaim.operators.ordering import with_lag
from molclaim.operators.pages import (
    IS_SUCCESSFUL_FETCH,
    current_pages,
    count_fetches,
    good_fetches,
    parse_pages,
    with_patent_status,
    with_status,
)
from molclaim.runtime.scratch import materialize

MAX_PAGE_AGE_DAYS = 90


def find_pages_to_refresh(
    patents: DataFrame,
    fetches: DataFrame,
    today: date,
    max_age_days: int = MAX_PAGE_AGE_DAYS,
) -> DataFrame:
    """Find patents whose status is missing, still in force past the expiry date, or stale."""
    reason_sql = f"""CASE WHEN fetch_id IS NULL THEN 'missing' WHEN status IS NULL THEN 'no_status'
        WHEN in_force AND expiry_date < DATE '{today}' THEN 'overdue'
        WHEN (in_force OR status = 'Pending') AND age_days > {max_age_days} THEN 'stale' END AS reason"""
    return (
        with_patent_status(patents, fetches)
        .join(
            count_fetches(fetches, f"NOT {IS_SUCCESSFUL_FETCH}", "failures"),
            "patent_num",
            "left",
        )
        .withColumn("age_days", expr(f"datediff(DATE '{today}', date(fetched_at))"))
        .selectExpr(
            "patent_num", reason_sql, "age_days", "nvl(failures, 0) AS failures"
        )
        .where("reason IS NOT NULL")
    )


def detect_status_changes(fetches: DataFrame) -> DataFrame:
    """Find successful fetches whose status or expiry differs from the previous one, skipping pages with no status."""
    statuses = with_status(parse_pages(good_fetches(fetches))).where(
        "status IS NOT NULL"
    )
    statuses = statuses.selectExpr(
        "fetch_id", "patent_num", "fetched_at", "struct(status, expiry) AS new"
    ).distinct()
    lagged = with_lag(
        statuses, "old", col("new"), ["patent_num"], ["fetched_at", "fetch_id"]
    )
    change_columns = (
        f"{version}.{field} AS {version}_{field}"
        for field in ("status", "expiry")
        for version in ("old", "new")
    )
    return lagged.where("old != new").selectExpr(
        "fetch_id", "patent_num", "fetched_at", *change_columns
    )


def find_key_collisions(statuses: DataFrame) -> DataFrame:
    """Find report keys shared by multiple patents. If ``outcomes`` exceeds 1, keeping only one loses information."""
    keyed = statuses.selectExpr("*", "nvl(title_id, patent_num) AS report_key")
    outcomes = keyed.groupBy("report_key", "expiry", "status", "status_detail").agg(
        expr("count(*) AS patents"),
        expr("max(patent_num) AS winner"),
        expr("any(patent_num = report_key) AS has_owner"),
    )
    key_stats = outcomes.groupBy("report_key").agg(
        expr("sum(patents) AS patents"),
        expr("max(winner) AS winner"),
        expr("any(has_owner) AS has_owner"),
        expr("count(*) AS outcomes"),
    )
    return key_stats.where("patents > 1")


def count_statuses_by_year(patents: DataFrame) -> DataFrame:
    """Count patents by publication year and status, with separate groups for a missing page or status.

    ``patents`` must have the columns added by ``with_patent_status``.
    """
    outcome = expr("nvl(status, nvl2(fetch_id, '(no status)', '(no page)')) AS outcome")
    counts = materialize(
        patents.groupBy(expr("year(pub_date) AS pub_year"), outcome).agg(
            expr("count(*) AS patents"),
            expr("count(expiry_date) AS with_expiry"),
            expr("count_if(status_detail = 'Adjusted expiration') AS adjusted"),
            expr("min(expiry_date) AS first_expiry"),
            expr("max(expiry_date) AS last_expiry"),
        )
    )
    yearly_totals = counts.groupBy("pub_year").agg(expr("sum(patents) AS in_year"))
    return counts.join(yearly_totals, "pub_year").selectExpr(
        "pub_year",
        "outcome",
        "patents",
        "patents / in_year AS share",
        "with_expiry",
        "adjusted",
        "first_expiry",
        "last_expiry",
    )


def terms_by_filing_year(fetches: DataFrame) -> DataFrame:
    """Summarize days from filing to expiry by filing year and expiry type. The exact median comes from a histogram."""
    filing_dates = expr("filter(events, e -> e.event_type = 'filed').event_date")
    return (
        with_status(current_pages(fetches))
        .withColumn("filed", array_min(transform(filing_dates, iso_day)))
        .selectExpr(
            "year(filed) AS filing_year",
            "nvl(status_detail, '(none)') AS status_detail",
            "datediff(expiry_date, filed) AS days",
        )
        .groupBy("filing_year", "status_detail", "days")
        .agg(expr("count(days) AS count"))
        .where("count > 0")
        .groupBy("filing_year", "status_detail")
        .agg(
            expr("sum(count) AS patents"),
            expr("min(days) AS min_days"),
            expr("max(days) AS max_days"),
            expr("sum(days * count) / sum(count) AS mean_days"),
            expr("percentile(days, 0.5, count) AS median_days"),
        )
    )


def expiry_by_compound(mentions: DataFrame, patents: DataFrame) -> DataFrame:
    """Summarize in-force patent counts and expiry dates for each claimed compound.

    ``patents`` must have the columns added by ``with_patent_status``.
    """
    expiries = patents.selectExpr(
        "patent_id", "patent_num", "in_force", "if(in_force, expiry_date, NULL) AS ends"
    )
    return (
        claims(mentions)
        .join(expiries, "patent_id")
        .groupBy("compound_id")
        .agg(
            expr("count(*) AS patents"),
            expr("count_if(in_force) AS in_force_patents"),
            expr("count_if(in_force IS NULL) AS unknown_patents"),
            expr("min(ends) AS next_expiry"),
            expr("max(ends) AS last_expiry"),
            expr(
                "max_by(patent_num, struct(ends, patent_num)) FILTER (WHERE ends IS NOT NULL) AS last_patent"
            ),
        )
    )


def expiries_by_quarter(mentions: DataFrame, patents: DataFrame) -> DataFrame:
    """Count expiring in-force patents and compounds losing their last patent per quarter, including empty quarters."""
    expiries = patents.where("in_force AND expiry_date IS NOT NULL")
    expiries = expiries.selectExpr(
        "patent_id", "trunc(expiry_date, 'quarter') AS quarter_start"
    )
    claim_expiries = claims(mentions).join(expiries, "patent_id")
    last_expiries = claim_expiries.groupBy("compound_id").agg(
        F.max("quarter_start").alias("last")
    )
    quarter_range = expiries.selectExpr(
        "sequence(min(quarter_start), max(quarter_start), INTERVAL 3 MONTHS) AS quarters"
    )
    counts = (
        quarter_range.selectExpr(
            "explode(quarters) AS quarter_start", "0 AS patents", "0 AS compounds"
        )
        .union(expiries.selectExpr("quarter_start", "1 AS patents", "0 AS compounds"))
        .union(
            last_expiries.selectExpr(
                "last AS quarter_start", "0 AS patents", "1 AS compounds"
            )
        )
        .groupBy("quarter_start")
        .agg(F.sum("patents").alias("patents"), F.sum("compounds").alias("compounds"))
    )
    # There is one row per calendar quarter, so this unpartitioned window stays small regardless of input size.
    reverse_running_total = F.sum("compounds").over(
        Window.orderBy(desc("quarter_start"))
    )
    return counts.withColumn("compounds_left", reverse_running_total - col("compounds"))
