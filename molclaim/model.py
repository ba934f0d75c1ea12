"""Data model for the input tables and the warehouse of compounds, patents and mentions."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# The eight fields of a feed line, in order.
FEED_FIELDS = (
    "compound_ref",
    "smiles",
    "inchi_key",
    "corpus_freq",
    "patent_ref",
    "pub_date",
    "field_type",
    "field_freq",
)
FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_FIELDS)
# Extra column on lines read from a file: everything after the eighth tab, or null if there is none.
SURPLUS_FIELDS = "surplus"
_SEARCH_OPTIONS_SCHEMA = (
    "search_type string, threshold double, after_date string, before_date string"
)

INPUT_SCHEMAS = {
    "mention_feed": f"file_name string, line_no bigint, landed_at timestamp_ntz, {FEED_SCHEMA}",
    "stored_compounds": "compound_id bigint, smiles string",
    "stored_patents": "patent_id bigint, patent_num string, pub_date timestamp_ntz",
    "stored_mentions": "compound_id bigint, patent_id bigint, field_code bigint, freq int",
    "patent_fields": "field_code bigint, details string",
    "page_fetches": (
        "fetch_id bigint, patent_num string, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "search_requests": f"request_id bigint, submitted_at timestamp_ntz, smiles string, {_SEARCH_OPTIONS_SCHEMA}",
    "search_runs": (
        f"run_id bigint, submitted_at timestamp_ntz, infile string, content string, outfile string, {_SEARCH_OPTIONS_SCHEMA}"
    ),
    "salt_list": "salt_name string, smiles string",
    "watchlist": "watch_id bigint, watch_name string, smiles string",
}

# Patent section names, keyed by the feed's field code.
FIELD_NAMES = {
    1: "Description",
    2: "Claims",
    3: "Abstract",
    4: "Title",
    5: "Image",
    6: "MOL Attachment",
}
CLAIMS_FIELD = 2

# ``source_file`` is the feed file a row was ingested from; it is null for rows that predate the feed.
WAREHOUSE_SCHEMAS = {
    "compounds": """compound_id bigint, smiles string, structure_key string, bit_count int, bits array<smallint>,
        fingerprint array<bigint>, paths array<int>, screen array<bigint>, source_file string""",
    "patents": "patent_id bigint, patent_num string, pub_date timestamp_ntz, source_file string",
    "mentions": "compound_id bigint, patent_id bigint, freq int, source_file string, field_code bigint",
    "fields": "field_code bigint, details string",
}
WAREHOUSE_KEYS = {
    "compounds": ("compound_id",),
    "patents": ("patent_id",),
    "mentions": ("compound_id", "patent_id", "field_code"),
    "fields": ("field_code",),
}


@dataclass(frozen=True)
class Warehouse:
    """The four warehouse tables. A mention records how often a compound occurs in one section (field) of a patent.

    A published warehouse also has ``path_counts``, which substructure searches use to choose their join keys.
    """

    compounds: DataFrame
    patents: DataFrame
    mentions: DataFrame
    fields: DataFrame
    path_counts: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        return replace(self, **tables)

    @property
    def dated_mentions(self) -> DataFrame:
        """Mentions inner-joined to patents to add ``patent_num`` and ``pub_date``."""
        return self.mentions.join(
            self.patents.select("patent_id", "patent_num", "pub_date"), "patent_id"
        )


def claims(mentions: DataFrame) -> DataFrame:
    """Filter to mentions in the Claims section, regardless of frequency. Reads one partition of a published warehouse."""
    return mentions.where(f"field_code = {CLAIMS_FIELD}")
