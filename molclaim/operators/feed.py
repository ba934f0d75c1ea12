"""Validate and parse raw feed lines. Each line is classified as exactly one of clean, foreign or quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    replace,
    substring,
    when,
)

from molclaim.functions.text import NON_SPACE, is_full_match, iso_day
from molclaim.model import FEED_FIELDS, FIELD_NAMES, SURPLUS_FIELDS

COMPOUND_PREFIX = "SCHEMBL"
HOME_OFFICE = "US"
MAX_PATENT_NUM_LENGTH = 32

# Maps each quarantine reason to the field that failed validation.
FIELD_BY_REJECT_REASON = {
    "surplus_fields": SURPLUS_FIELDS,
    "bad_id": "compound_ref",
    "bad_patent": "patent_ref",
    "no_smiles": "smiles",
    "bad_date": "pub_date",
    "bad_field": "field_type",
    "bad_freq": "field_freq",
}


def compound_id(compound_ref: Column | str) -> Column:
    """Extract the numeric id after the supplier prefix from a reference validated by ``classify_line``."""
    return substring(compound_ref, len(COMPOUND_PREFIX) + 1, 18).try_cast("bigint")


def patent_num(patent_ref: Column | str) -> Column:
    """Normalize a patent reference (office, number and kind code) by removing its hyphens."""
    return replace(patent_ref, lit("-"))


def classify_line(lines: DataFrame, office: str = HOME_OFFICE) -> Column:
    """Return 'clean', 'foreign' or the first applicable ``FIELD_BY_REJECT_REASON`` key. Null checks count as failed."""
    patent_number = patent_num("patent_ref")
    checks = {
        "surplus_fields": (
            isnull(SURPLUS_FIELDS) if SURPLUS_FIELDS in lines.columns else lit(True)
        ),
        "bad_id": is_full_match("compound_ref", COMPOUND_PREFIX + "[0-9]{1,18}"),
        "bad_patent": is_full_match(
            patent_number, f"{NON_SPACE}{{1,{MAX_PATENT_NUM_LENGTH}}}"
        ),
        "foreign": patent_number.startswith(office),
        # Fast path: nearly every value starts with a visible ASCII character, so the regex rarely runs.
        "no_smiles": col("smiles").between("!", "~") | col("smiles").rlike(NON_SPACE),
        "bad_date": iso_day(col("pub_date")).isNotNull(),
        "bad_field": col("field_type").isin(*map(str, FIELD_NAMES)),
        "bad_freq": is_full_match("field_freq", "[0-9]{1,9}"),
    }
    return coalesce(
        *(when(check, None).otherwise(reason) for reason, check in checks.items()),
        lit("clean"),
    )


def clean_lines(lines: DataFrame, office: str = HOME_OFFICE) -> DataFrame:
    """Return valid lines whose patent number starts with ``office``, casting fields and dropping unused ones.

    Lines are not deduplicated, and the SMILES is not parsed yet.
    """
    return lines.where(classify_line(lines, office) == "clean").select(
        *(name for name in lines.columns if name not in (*FEED_FIELDS, SURPLUS_FIELDS)),
        compound_id("compound_ref").alias("compound_id"),
        "smiles",
        patent_num("patent_ref").alias("patent_num"),
        expr("cast(try_cast(pub_date AS date) AS timestamp_ntz) AS pub_date"),
        expr("try_cast(field_type AS bigint) AS field_code"),
        expr("try_cast(field_freq AS int) AS freq"),
    )


def get_quarantined_lines(lines: DataFrame, office: str = HOME_OFFICE) -> DataFrame:
    """Return malformed lines with all original columns, the reject ``reason`` and the offending ``bad_value``."""
    when_clauses = " ".join(
        f"WHEN '{reason}' THEN {field}"
        for reason, field in FIELD_BY_REJECT_REASON.items()
        if field in lines.columns
    )
    return (
        lines.withColumn("reason", classify_line(lines, office))
        .where("reason NOT IN ('clean', 'foreign')")
        .selectExpr("*", f"CASE reason {when_clauses} END AS bad_value")
    )
