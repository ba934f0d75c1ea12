"""Validate search requests, apply default options, and compute their molecule properties."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, md5, struct, to_json

from molclaim.functions.links import build_site_query
from molclaim.functions.text import parse_compact_date, first_token
from molclaim.operators.molecules import (
    EXACT_INDEX,
    SIMILARITY_INDEX,
    SUBSTRUCTURE_QUERY,
    Salts,
    compute_properties,
)
from molclaim.operators.skew import join_many_to_many
from molclaim.runtime.sized import SizedTable

# The molecule properties required by each search mode.
MODE_PROPERTIES = {
    "exact": (*EXACT_INDEX, "atom_census"),
    "similarity": SIMILARITY_INDEX,
    "substructure": SUBSTRUCTURE_QUERY,
}
MODES = tuple(MODE_PROPERTIES)
DEFAULT_MODE = "exact"
DEFAULT_THRESHOLD = 0.75
EARLIEST_CUTOFF = "1962-01-01"
OPTION_COLUMNS = ("mode", "threshold", "after_day", "before_day")


def get_required_properties(modes: Iterable[str] = MODES) -> tuple[str, ...]:
    """Return the molecule properties required by the given search modes."""
    return tuple(name for mode in modes for name in MODE_PROPERTIES[mode])


@dataclass(frozen=True)
class PreparedRequests(SizedTable):
    """Materialized, validated requests: ``request_id``, ``error``, ``OPTION_COLUMNS`` and molecule properties."""

    modes: Sequence[str] = MODES  # Search modes present in the valid requests.

    @classmethod
    def write(cls, rows: DataFrame) -> PreparedRequests:
        return super().write(rows, modes="collect_set(if(error IS NULL, mode, NULL))")

    @property
    def valid(self) -> PreparedRequests:
        return self.where("error IS NULL")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where("error IS NOT NULL").select(
            "request_id", "smiles", "error"
        )

    def of_mode(self, mode: str) -> PreparedRequests:
        return self.valid.where(f"mode = '{mode}'")

    def as_similarity(self, threshold: float) -> PreparedRequests:
        """Convert the valid requests to similarity searches with the given threshold."""
        df = self.valid.rows.withColumns(
            {"mode": lit("similarity"), "threshold": lit(threshold)}
        )
        return self.shrunk_to(_with_search_id(df))

    def answer_once(
        self, compute_results: Callable[[PreparedRequests], DataFrame]
    ) -> DataFrame:
        """Run ``compute_results`` on valid requests deduplicated by ``search_id``, then join back to each request.

        Intended for aggregates over hits: a solvent's hits are processed once, however many requests search for it.
        """
        searches = self.valid.rows.withColumn(
            "request_id", col("search_id")
        ).dropDuplicates(["request_id"])
        results = compute_results(PreparedRequests.write(searches))
        id_mapping = self.valid.select(asker="request_id", request_id="search_id")
        request_results = join_many_to_many(
            results, id_mapping, ["request_id"], costly=True
        )
        return request_results.withColumn("request_id", col("asker")).select(
            *results.columns
        )


def validate_options(requests: DataFrame) -> DataFrame:
    """Add ``OPTION_COLUMNS`` with defaults applied, and ``option_error``: the first invalid option, or null.

    Only null counts as missing. The threshold is validated in every mode. Dates must fall between 1962 and
    the ``submitted_at`` date; an empty date range is allowed.
    """
    modes = ", ".join(f"'{mode}'" for mode in MODES)
    date_checks = " ".join(
        f"""WHEN {bound}_date IS NOT NULL
            AND ({bound}_day BETWEEN DATE '{EARLIEST_CUTOFF}' AND date(submitted_at)) IS NOT TRUE THEN '{bound}'"""
        for bound in ("after", "before")
    )
    return requests.withColumns(
        {
            "mode": expr(f"nvl(search_type, '{DEFAULT_MODE}')"),
            "threshold": expr(f"nvl(threshold, {DEFAULT_THRESHOLD}D)"),
            "after_day": parse_compact_date("after_date"),
            "before_day": parse_compact_date("before_date"),
        }
    ).selectExpr(
        "*",
        f"""CASE WHEN mode NOT IN ({modes}) THEN 'search_type'
            WHEN NOT (threshold > 0 AND threshold < 1) THEN 'threshold' {date_checks} END AS option_error""",
    )


def validate_requests(
    requests: DataFrame, *properties: str, salts: Salts | None = None
) -> DataFrame:
    """Return one row per request, with either an ``error`` or its ``OPTION_COLUMNS`` and molecule properties."""
    parsed = compute_properties(
        validate_options(requests.distinct()), *properties, salts=salts
    )
    validated = parsed.withColumn(
        "error", expr("nvl(option_error, nvl2(error, 'molecule', NULL))")
    )
    return validated.withColumns(
        {name: expr(f"nvl2(error, NULL, {name})") for name in OPTION_COLUMNS}
    ).drop("option_error")


def prepare_requests(
    requests: DataFrame, properties: Sequence[str] = get_required_properties()
) -> PreparedRequests:
    """Validate requests, add their ``search_id``, and materialize them for searching."""
    return PreparedRequests.write(
        _with_search_id(validate_requests(requests, *properties))
    )


def _with_search_id(validated: DataFrame) -> DataFrame:
    """Add ``search_id``, a hash of the options and molecule. Requests that share it have identical hits."""
    molecule_columns = (
        name
        for name in ("structure_key", "fingerprint", "pattern")
        if name in validated.columns
    )
    return validated.withColumn(
        "search_id", md5(to_json(struct(*OPTION_COLUMNS, *molecule_columns)))
    )


def build_site_queries(validated: DataFrame) -> DataFrame:
    """Build each valid request's patent site ``query`` for all combinations of ``is_smiles`` and ``base_filters``."""
    flags = [
        expr(f"explode(array(false, true)) AS {name}")
        for name in ("is_smiles", "base_filters")
    ]
    combinations = (
        validated.where("error IS NULL").select("*", flags[0]).select("*", flags[1])
    )
    query = build_site_query(
        first_token("smiles"),
        *map(col, ("mode", "after_date", "before_date")),
        is_smiles=col("is_smiles"),
        base_filters=col("base_filters"),
    )
    return combinations.select(
        "request_id", "is_smiles", "base_filters", query.alias("query")
    )
