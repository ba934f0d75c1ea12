"""Read query molecules from SMILES text files and SDF files.

Files are read line by line, with line numbers and record boundaries computed in Spark, so no file has to fit in
a single row or task. Records have ``file_name``, ``record_no``, ``mol_name``, ``smiles`` and ``error`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    when,
)

from molclaim.functions.text import after_first_token, first_token, trim_to_null
from molclaim.operators.molecules import compute_properties, compute_sdf_properties
from molclaim.operators.ordering import with_row_number, with_running_sums
from molclaim.runtime.session import run_concurrently
from molclaim.sources.named_files import unescape_name, write_many_files

SMILES_EXTENSIONS = ("txt", "smi")
SDF_EXTENSIONS = ("sdf",)
SDF_RECORD_END = "$$$$"


def molecule_extension(file_name: Column | str) -> Column:
    """Return the file extension if it is a supported molecule format (case-sensitive), otherwise null."""
    return regexp_substr(
        file_name, lit(rf"(?<=\.)({'|'.join(SMILES_EXTENSIONS + SDF_EXTENSIONS)})\z")
    )


def _read_lines(
    spark: SparkSession, path: str, extensions: tuple[str, ...], line_sep: str | None
) -> DataFrame:
    """Read lines as ``file_name``, ``text`` and ``place``, a sort key that preserves line order across splits."""
    raw_df = spark.read.text(
        path, lineSep=line_sep, pathGlobFilter=f"*.{{{','.join(extensions)}}}"
    )
    sort_key = expr(
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS row_id) AS place"
    )
    file_name = unescape_name(col("_metadata.file_name"))
    return raw_df.select(
        file_name.alias("file_name"), sort_key, col("value").alias("text")
    )


def read_smiles_files(spark: SparkSession, path: str, *properties: str) -> DataFrame:
    """Read a SMILES and optional name from each non-blank line. Blank lines still count toward ``record_no``."""
    lines = with_row_number(
        _read_lines(spark, path, SMILES_EXTENSIONS, None),
        "line_no",
        ["file_name"],
        ["place"],
    )
    records = lines.select(
        "file_name",
        expr("int(line_no) AS record_no"),
        after_first_token("text").alias("mol_name"),
        first_token("text").alias("smiles"),
    )
    return compute_properties(records.where("smiles IS NOT NULL"), *properties)


def read_sdf_files(spark: SparkSession, path: str, *properties: str) -> DataFrame:
    """Read one record per V2000 or V3000 molblock, named by its title line. The final terminator is optional."""
    lines = _read_lines(spark, path, SDF_EXTENSIONS, "\n").withColumn(
        "text", regexp_replace("text", r"\r\z", "")
    )
    lines = lines.selectExpr("*", f"int(text = '{SDF_RECORD_END}') AS is_end")
    records = (
        with_running_sums(lines, {"ends": col("is_end")}, ["file_name"], ["place"])
        .groupBy("file_name", expr("int(ends - is_end + 1) AS record_no"))
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(place, text))).text, '\n') AS record"
            )
        )
        .where(first_token("record").isNotNull())
        .withColumn(
            "mol_name",
            trim_to_null(
                expr(rf"nullif(substring_index(record, '\n', 1), '{SDF_RECORD_END}')")
            ),
        )
    )
    parsed_df = compute_sdf_properties(
        records, *dict.fromkeys(("canonical_smiles", *properties))
    )
    smiles = col("canonical_smiles").alias("smiles")
    return parsed_df.select(
        "file_name", "record_no", "mol_name", smiles, "error", *properties
    )


def read_molecule_files(spark: SparkSession, path: str, *properties: str) -> DataFrame:
    """Read a file or folder, choosing each file's reader by extension. Invalid records do not affect the others."""
    readers = (
        lambda: read_smiles_files(spark, path, *properties),
        lambda: read_sdf_files(spark, path, *properties),
    )
    return DataFrame.unionByName(*run_concurrently(spark, *readers))


def save_uploads(runs: DataFrame, upload_dir: str) -> DataFrame:
    """Write each run's ``content`` to the UTF-8 file ``<run_id>.<extension>``.

    Returns the runs with ``content`` replaced by ``file_name``, which is null for runs without a molecule file.
    """
    file_name = when(
        col("content").isNotNull(),
        concat("run_id", lit("."), molecule_extension("infile")),
    )
    runs = runs.withColumn("file_name", file_name)
    # Strip the trailing newline because the writer appends its own.
    files = runs.selectExpr(
        "file_name AS name", r"regexp_replace(content, '\n\\z', '') AS text"
    )
    write_many_files(files.where("name IS NOT NULL"), upload_dir, [])
    return runs.drop("content")


def with_run_id(records: DataFrame) -> DataFrame:
    """Replace ``file_name`` with ``run_id`` in records read from files written by ``save_uploads``."""
    return records.selectExpr(
        "bigint(substring_index(file_name, '.', 1)) AS run_id", "* EXCEPT (file_name)"
    )
