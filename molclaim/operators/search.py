"""Batch search of the warehouse: match a table of requests to compounds, then join the compounds to patents."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame

from molclaim.model import Warehouse, claims
from molclaim.operators.molecules import (
    EXACT_INDEX,
    SIMILARITY_INDEX,
    SUBSTRUCTURE_INDEX,
    SUBSTRUCTURE_QUERY,
    compute_properties,
    ensure_properties,
)
from molclaim.operators.requests import DEFAULT_MODE, MODES, PreparedRequests
from molclaim.operators.similarity import similarity_join
from molclaim.operators.skew import join_many_to_many, semi_join, push_down_key_filter
from molclaim.operators.substructure import count_paths, find_substructure_matches
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable

# A request's date window: from midnight of ``after_day`` (inclusive) to midnight of ``before_day`` (exclusive).
IN_DATE_WINDOW = """(after_day IS NULL OR pub_date >= cast(after_day AS timestamp_ntz))
    AND (before_day IS NULL OR pub_date < cast(before_day AS timestamp_ntz))"""

# Request columns carried on every match, to avoid joining the requests back to their many hits.
_REQUEST_COLUMNS = ("request_id", "mode", "after_day", "before_day")
_MENTION_COLUMNS = ("patent_id", "compound_id", "field_code", "freq")


def with_search_index(compounds: DataFrame, modes: Iterable[str] = MODES) -> DataFrame:
    """Add any missing index columns required by the given search modes.

    A published warehouse already has them all. For plain SMILES they are computed once and materialized,
    except for the expensive ``structure_key``, which exact search computes only for its few candidates.
    """
    columns_by_mode = {
        "exact": (
            EXACT_INDEX if "structure_key" in compounds.columns else ("atom_census",)
        ),
        "similarity": SIMILARITY_INDEX,
        "substructure": SUBSTRUCTURE_INDEX,
    }
    return ensure_properties(
        compounds, [name for mode in modes for name in columns_by_mode[mode]]
    )


class CompoundIndex:
    """Matches requests to compounds prepared by ``with_search_index``.

    Each match has ``compound_id`` plus the request's id and options.
    """

    def __init__(self, compounds: DataFrame, path_counts: DataFrame | None = None):
        """Pass a materialized ``count_paths`` result as ``path_counts`` to reuse it across substructure searches."""
        self.compounds = compounds
        self._path_counts = path_counts

    @classmethod
    def of(cls, warehouse: Warehouse) -> CompoundIndex:
        """Build the index for a warehouse. A published warehouse requires no computation."""
        return cls(with_search_index(warehouse.compounds), warehouse.path_counts)

    def exact(self, requests: PreparedRequests) -> DataFrame:
        """Find compounds with the same structure as each request's molecule, ignoring stereochemistry."""
        queries = requests.valid.select(*_REQUEST_COLUMNS, "structure_key")
        if has_structure_key := "structure_key" in self.compounds.columns:
            candidates = push_down_key_filter(self.compounds, queries, "structure_key")
        else:
            prefiltered = semi_join(
                self.compounds, requests.valid.select("atom_census")
            )
            candidates = compute_properties(
                prefiltered.select("compound_id", "smiles"), "structure_key"
            )
        matches = join_many_to_many(
            candidates.select("compound_id", "structure_key"),
            queries,
            EXACT_INDEX,
            costly=not has_structure_key,
        )
        return matches.drop("structure_key")

    def substructure(self, requests: PreparedRequests) -> DataFrame:
        """Find compounds that contain each request's molecule as a substructure."""
        queries = requests.valid.select(*_REQUEST_COLUMNS, *SUBSTRUCTURE_QUERY)
        return find_substructure_matches(
            queries, self.compounds, self._path_counts or count_paths(self.compounds)
        )

    def similarity(self, requests: PreparedRequests) -> DataFrame:
        """Find compounds that meet each request's Tanimoto similarity threshold, with their scores."""
        queries = requests.valid.select(
            *_REQUEST_COLUMNS, "threshold", *SIMILARITY_INDEX
        )
        return similarity_join(
            queries, self.compounds.select("compound_id", *SIMILARITY_INDEX)
        )

    def matches(self, requests: PreparedRequests) -> SizedTable:
        """Match each request using its own search mode; ``tanimoto`` is null except in similarity mode."""
        matchers = {
            "exact": self.exact,
            "similarity": self.similarity,
            "substructure": self.substructure,
        }

        def run_search(mode: str) -> SizedTable:
            score_sql = (
                "tanimoto" if mode == "similarity" else "double(NULL) AS tanimoto"
            )
            return SizedTable.write(
                matchers[mode](requests.of_mode(mode)).selectExpr(
                    *_REQUEST_COLUMNS, "compound_id", score_sql
                )
            )

        # Skip modes with no requests to avoid unnecessary corpus scans.
        searches = [
            partial(run_search, mode) for mode in requests.modes or [DEFAULT_MODE]
        ]
        return reduce(
            SizedTable.union, run_concurrently(self.compounds.sparkSession, *searches)
        )


def join_mentions(matches: SizedTable, warehouse: Warehouse) -> DataFrame:
    """Join each match to its compound's mentions in stored patents within the request's date window.

    A small set of matches filters the mentions before patent dates are joined. A large set would fan them
    out, so dates are joined first and the hits need no further shuffle after the tiled join's bounded tasks.
    """
    mentions = push_down_key_filter(
        warehouse.mentions.select(*_MENTION_COLUMNS), matches, "compound_id"
    )
    if matches.fits_broadcast:
        hits = warehouse.with_tables(
            mentions=join_many_to_many(mentions, matches, ["compound_id"])
        ).dated_mentions
    else:
        hits = join_many_to_many(
            warehouse.with_tables(mentions=mentions).dated_mentions,
            matches,
            ["compound_id"],
            costly=True,
        )
    match_columns = matches.rows.drop("compound_id", "after_day", "before_day").columns
    return hits.where(IN_DATE_WINDOW).select(
        *_MENTION_COLUMNS, *match_columns, "patent_num", "pub_date"
    )


def join_claims(matches: SizedTable, warehouse: Warehouse) -> DataFrame:
    """Apply ``join_mentions`` to the Claims section only. A patent appears once per matching compound it claims."""
    return join_mentions(
        matches, warehouse.with_tables(mentions=claims(warehouse.mentions))
    )


def search(requests: PreparedRequests, warehouse: Warehouse) -> DataFrame:
    """Return the hits for all valid requests: one row per request, matching compound and claiming patent."""
    return join_claims(CompoundIndex.of(warehouse).matches(requests), warehouse)
