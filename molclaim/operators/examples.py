"""Labelled examples for the ML models, built by aggregating the warehouse.

Every table has its key columns, a nullable numeric ``label``, a ``held_out`` flag and a ``features`` array.
No feature depends on the label of a held-out row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molclaim.model import CLAIMS_FIELD, FIELD_NAMES, Warehouse
from molclaim.operators.skew import prepare_lookup, join_many_to_one
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable

_NUM_FOLDS = 5


def _build_feature_array(*expressions: str) -> Column:
    """Build a ``features`` array of doubles from SQL expressions, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'double(nvl({expr}, 0))' for expr in expressions)}) AS features"
    )


def build_patent_examples(
    patents: DataFrame, mentions: DataFrame, label_expr: str
) -> DataFrame:
    """Build one example per patent with date, kind code and mention features. About 20% are held out."""
    mention_counts = mentions.groupBy("patent_id").agg(
        F.expr("count(*) AS mentions"),
        F.expr("sum(freq) AS total_freq"),
        *(
            F.expr(f"count_if(field_code = {code}) AS in_section_{code}")
            for code in FIELD_NAMES
        ),
    )
    kind_code = "regexp_extract(patent_num, '([A-Z][0-9]?)$')"
    epoch_day = "unix_date(date(pub_date))"
    kind_letter = f"ascii({kind_code})"
    kind_digit = f"ascii(substr({kind_code}, 2))"
    features = _build_feature_array(
        epoch_day, kind_letter, kind_digit, *mention_counts.columns[1:]
    )
    held_out = F.expr(
        f"crc32(encode(patent_num, 'UTF-8')) % {_NUM_FOLDS} = 0 AS held_out"
    )
    with_counts = patents.join(mention_counts, "patent_id", "left")
    return with_counts.select(
        *patents.columns, F.expr(f"double({label_expr}) AS label"), held_out, features
    )


def build_claim_examples(warehouse: Warehouse, holdout_start: date) -> DataFrame:
    """Build one example per patent and compound mentioned outside its Claims, labelled by whether it is claimed.

    Features compare the compound's frequencies with those of the patent's other compounds, and include its
    claim rate among training patents, computed out-of-fold to prevent label leakage.
    """
    section_freq_cols = [f"freq_{code}" for code in FIELD_NAMES if code != CLAIMS_FIELD]
    pairs = materialize(
        warehouse.dated_mentions.groupBy("compound_id", "patent_id")
        .agg(
            F.expr(f"double(count_if(field_code = {CLAIMS_FIELD})) AS label"),
            F.expr(f"date(min(pub_date)) >= DATE '{holdout_start}' AS held_out"),
            F.expr(f"pmod(hash(patent_id), {_NUM_FOLDS}) AS fold"),
            F.expr(f"count_if(field_code != {CLAIMS_FIELD}) AS sections"),
            F.expr(f"sum(if(field_code != {CLAIMS_FIELD}, freq, 0)) AS total_freq"),
            *(
                F.expr(f"sum(if(field_code = {name[-1]}, freq, 0)) AS {name}")
                for name in section_freq_cols
            ),
        )
        .where("sections > 0")
    )

    def out_of_fold_sums_sql(expr: str) -> str:
        return f"array({', '.join(f'sum(if(held_out OR fold = {fold}, 0, {expr}))' for fold in range(_NUM_FOLDS))})"

    patent_stats = pairs.groupBy("patent_id").agg(
        F.expr("count(*) AS compounds"),
        F.expr("max(total_freq) AS top_freq"),
        F.expr("sum(total_freq) AS patent_freq"),
    )
    compound_stats = pairs.groupBy("compound_id").agg(
        F.expr("count(*) AS patents"),
        F.expr("sum(total_freq) AS compound_freq"),
        F.expr(f"{out_of_fold_sums_sql('label')} AS times_claimed"),
        F.expr(f"{out_of_fold_sums_sql('1')} AS times_seen"),
    )
    patent_stats, compound_stats = run_concurrently(
        pairs.sparkSession,
        lambda: prepare_lookup(patent_stats),
        lambda: SizedTable.write(compound_stats),
    )
    features = _build_feature_array(
        *section_freq_cols,
        *("sections", "total_freq", "compounds", "patents", "compound_freq / patents"),
        *("try_divide(total_freq, top_freq)", "try_divide(total_freq, patent_freq)"),
        "(times_claimed[fold] + 1) / (times_seen[fold] + 3)",
    )
    with_stats = join_many_to_one(pairs, compound_stats, "compound_id").join(
        patent_stats, "patent_id"
    )
    return with_stats.select(
        "compound_id", "patent_id", "total_freq", "label", "held_out", features
    )
