"""Stage clean feed lines as one batch of compounds, patents and mentions.

Deduplication keeps the first line within a file and the latest file across files; values are never summed.
All files are staged at once, using partial aggregation to reduce frequent compounds before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from molclaim.operators.molecules import SEARCH_INDEX, Salts, compute_properties
from molclaim.runtime.scratch import materialize
from molclaim.runtime.sized import SizedTable

MENTION_KEY = ("compound_id", "patent_num", "field_code")
LINE_PRECEDENCE = "struct(file_seq, ~line_no)"
STORED_PROPERTIES = ("stored_smiles", *SEARCH_INDEX)


def keep_first_per_file(
    lines: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Deduplicate by file and key, keeping the value with the lowest line number."""
    file_columns = [name for name in ("file_name", "file_seq") if name in lines.columns]
    # Group by the keys first: Spark uses sort-based aggregation for strings, and file names share a prefix.
    return (
        lines.groupBy(*keys, *file_columns)
        .agg(min_by(value_column, "line_no").alias(value_column))
        .select(*file_columns, *keys, value_column)
    )


def keep_from_latest_file(
    df: DataFrame, keys: Sequence[str], value_column: str, order_by: str = "file_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the value from the latest file and that file's name as ``source_file``."""
    latest = expr(
        f"max_by(struct({value_column}, file_name AS source_file), {order_by}) AS last"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "last.*")


class StagedFeed:
    """Compounds, patents and mentions staged from clean feed lines for loading into a warehouse.

    ``structures`` holds each distinct SMILES, parsed once across all files, with its desalted ``properties``.
    ``rejected`` holds the compounds whose first SMILES in a file is invalid or contains only salts, with the
    ``reason``. A rejection drops the compound's mentions from that file only.
    ``known`` is an optional table of previously accepted ``smiles`` and their properties; these are not reparsed.
    """

    def __init__(
        self,
        lines: DataFrame,
        salts: Salts,
        properties: Sequence[str] = STORED_PROPERTIES,
        known: DataFrame | None = None,
    ):
        self.lines = materialize(lines)
        self.first_smiles = materialize(
            keep_first_per_file(self.lines, ["compound_id"], "smiles")
        )
        distinct_smiles = self.first_smiles.select("smiles").distinct()
        if known is not None:
            known = materialize(known.join(distinct_smiles, "smiles", "left_semi"))
            distinct_smiles = materialize(
                distinct_smiles.join(known, "smiles", "left_anti")
            )
        parsed = compute_properties(
            distinct_smiles, "fragments", *properties, salts=salts
        )
        reason_sql = "if(fragments = 0, 'all_salt', error) AS reason"
        self.structures = materialize(
            parsed.selectExpr("smiles", reason_sql, *properties)
        )
        if known is not None:
            self.structures = self.structures.unionByName(
                known, allowMissingColumns=True
            )
        rejected = self.first_smiles.join(
            self.structures.where("reason IS NOT NULL"), "smiles"
        )
        self.rejected = SizedTable.write(
            rejected.select("file_name", "compound_id", "smiles", "reason")
        )

    def _with_accepted(self, df: DataFrame) -> DataFrame:
        rejected = self.rejected.select("file_name", "compound_id", "reason").for_join()
        joined = df.join(rejected, ["file_name", "compound_id"], "left")
        return joined.selectExpr(*df.columns, "reason IS NULL AS accepted")

    @property
    def file_mentions(self) -> DataFrame:
        """The first frequency of each mention per file, and whether its compound is ``accepted`` in that file."""
        return self._with_accepted(keep_first_per_file(self.lines, MENTION_KEY, "freq"))

    @property
    def file_patents(self) -> DataFrame:
        """The first date of each patent per file, rejected lines included, and whether any mention is ``accepted``."""
        return (
            self._with_accepted(self.lines)
            .groupBy("patent_num", "file_name", "file_seq")
            .agg(
                expr("min_by(pub_date, line_no) AS pub_date"),
                expr("any(accepted) AS accepted"),
            )
        )

    @property
    def compounds(self) -> DataFrame:
        """Deduplicated compounds: ``compound_id``, ``source_file`` and the desalted ``smiles`` and properties."""
        accepted = self._with_accepted(self.first_smiles).where("accepted")
        latest = keep_from_latest_file(accepted, ["compound_id"], "smiles").join(
            self.structures, "smiles"
        )
        column_renames = {"stored_smiles": "smiles", "plain_smiles": "smiles"}
        return latest.drop("smiles", "reason").withColumnsRenamed(column_renames)

    @property
    def patents(self) -> DataFrame:
        """Deduplicated patents: ``patent_num``, ``pub_date`` and ``source_file``."""
        return keep_from_latest_file(
            self.file_patents.where("accepted"), ["patent_num"], "pub_date"
        )

    @property
    def mentions(self) -> DataFrame:
        """``MENTION_KEY``, ``freq`` and ``source_file``, deduplicated within and across files in a single shuffle."""
        accepted = self._with_accepted(self.lines).where("accepted")
        return keep_from_latest_file(accepted, MENTION_KEY, "freq", LINE_PRECEDENCE)
