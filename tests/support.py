"""Test helpers for building sample data and comparing rows."""

from __future__ import annotations

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molclaim.model import INPUT_SCHEMAS


def create_arrow_table(rows, schema):
    """Create an Arrow table from rows; ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def table_to_rows(table, *columns):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(actual, expected):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)


def write_feed_file(path: Path, *lines):
    """Write (compound id, SMILES, patent, date, field, frequency) lines in the supplier's format."""
    path.parent.mkdir(parents=True, exist_ok=True)
    tsv_lines = (
        "\t".join(map(str, (f"SCHEMBL{key}", smiles, "KEY", 1, *rest))) + "\n"
        for key, smiles, *rest in lines
    )
    path.write_bytes(gzip.compress("".join(tsv_lines).encode()))


def build_event_html(event_type, title, event_date):
    fields = f'<time itemprop="date">{event_date}</time><span itemprop="title">{title}</span><span itemprop="type">{event_type}</span>'
    return f'<dd itemprop="events">{fields}</dd>'


def page(title, *events):
    return f"<html><head><title>{title} - Example</title></head><body><dl>{''.join(events)}</dl></body></html>"


def build_v2000_molblock(title, symbols, bonds, *properties):
    lines = [
        title,
        "  test",
        "",
        f"{len(symbols):3}{len(bonds):3}  0  0  0  0  0  0  0  0999 V2000",
    ]
    lines += [
        f"    0.0000    0.0000    0.0000 {symbol:3} 0  0  0  0" for symbol in symbols
    ]
    return "\n".join(
        [
            *lines,
            *(f"{a:3}{b:3}{bond_type:3}  0" for a, b, bond_type in bonds),
            *properties,
            "M  END",
        ]
    )


def build_v3000_molblock(title, atoms, bonds):
    ctab = ["BEGIN CTAB", f"COUNTS {len(atoms)} {len(bonds)} 0 0 0", "BEGIN ATOM"]
    ctab += [
        f"{n} {atom.partition(' ')[0]} 0.0 0.0 0.0 0 {atom.partition(' ')[2]}".strip()
        for n, atom in enumerate(atoms, 1)
    ]
    ctab += [
        "END ATOM",
        "BEGIN BOND",
        *(f"{n} {bond_type} {a} {b}" for n, (a, b, bond_type) in enumerate(bonds, 1)),
    ]
    header = [title, "  test", "", "  0  0  0     0  0            999 V3000"]
    return "\n".join(
        [
            *header,
            *(f"M  V30 {line}" for line in (*ctab, "END BOND", "END CTAB")),
            "M  END",
        ]
    )
