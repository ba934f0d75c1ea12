"""URL builders for the patent site: patent pages, searches and search result downloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit, when

from molclaim.functions.text import apply_replacements

DEFAULT_SITE = "https://patents.example"

# The site's query syntax. Replacements are case-sensitive and applied in order.
SMILES_ESCAPES = {"%": "%25", "+": "%2b", "=": "%3d", "/": "%2f", "#": "%23"}
DOWNLOAD_ESCAPES = {
    "%3d": "%253d",
    "=": "%3D",
    "&": "%26",
    ":": "%3A",
    "[": "%5B",
    "]": "%5D",
    "%2b": "%252b",
}
CLAIMS_QUERY = "q=CL%3d"
SUBSTRUCTURE_OPERATOR = "SSS%3d"
SIMILARITY_OPERATOR = "~"
BASE_FILTERS = "&country=US&language=ENGLISH&type=PATENT"


def build_site_query(
    compound: Column,
    mode: Column,
    after: Column,
    before: Column,
    *,
    is_smiles: Column,
    base_filters: Column,
) -> Column:
    """Build the query string for patents claiming a compound, given as SMILES or by name. Dates are yyyyMMdd or null."""
    return concat_ws(
        "",
        lit(CLAIMS_QUERY),
        when(mode == "substructure", SUBSTRUCTURE_OPERATOR).when(
            mode == "similarity", SIMILARITY_OPERATOR
        ),
        format_string(
            "(%s)",
            when(is_smiles, apply_replacements(compound, SMILES_ESCAPES)).otherwise(
                compound
            ),
        ),
        when(base_filters, BASE_FILTERS),
        concat(lit("&after=priority:"), after),
        concat(lit("&before=priority:"), before),
    )


def search_url(query: Column, site: str = DEFAULT_SITE) -> Column:
    """Return the results page URL for a query from ``build_site_query``."""
    return concat(lit(f"{site}/?"), query)


def download_url(query: Column, site: str = DEFAULT_SITE) -> Column:
    """Return the results download URL for a query from ``build_site_query``, URL-encoding the query a second time."""
    escaped = apply_replacements(query, DOWNLOAD_ESCAPES)
    return concat(lit(f"{site}/xhr/query?url="), escaped, lit("&exp=&download=true"))


def page_url(patent_num: Column | str, site: str = DEFAULT_SITE) -> Column:
    """Return the URL of a patent's page."""
    return concat(lit(f"{site}/patent/"), patent_num)
