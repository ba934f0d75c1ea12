"""Read and write the supplier's feed: headerless gzip files with eight unquoted, tab-separated fields.

Earlier lines take precedence within a file and later files take precedence over earlier ones, so every line
has a ``line_no`` (its position in the file) and a ``file_seq`` (its file's rank when sorted by name).

Gzip is not splittable, so each file is read by a single task. A very large file can instead be stored as
numbered parts (``NAME~1of8.txt.gz``, ``NAME~2of8.txt.gz``, ...), which are read in parallel and treated
as one logical file, ``NAME``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    endswith,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
    xxhash64,
)

from molclaim.functions.text import natural_sort_key
from molclaim.model import FEED_FIELDS, FEED_SCHEMA, SURPLUS_FIELDS
from molclaim.operators.ordering import with_running_sums
from molclaim.operators.skew import prepare_lookup
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import default_partition_count
from molclaim.runtime.sized import SizedTable
from molclaim.sources.named_files import escape_name, unescape_name, write_named_files

FEED_SUFFIX = ".txt.gz"
_SUFFIX_PATTERN = r"\.txt\.gz\z"
_PART_PATTERN = r"~(-?[0-9]+)of([0-9]+)" + _SUFFIX_PATTERN
_MIN_LINES_PER_PART = 20_000
_PARTS_PER_TASK = 4


def list_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List each ``file_name`` with its ``sources`` and completeness flag ``is_whole``, without reading contents.

    The ``stamp`` column changes whenever one of the file's sources is rewritten.
    """
    listing = spark.read.load(feed_dir, "binaryFile", pathGlobFilter=f"*{FEED_SUFFIX}")
    sources = _with_part_metadata(
        listing.selectExpr(
            "_metadata.file_name AS source", "length", "modificationTime"
        )
    )
    return sources.groupBy("file_name").agg(
        expr("collect_list(source) AS sources"),
        expr("min(parts) = count(*) AND max(parts) = count(*) AS is_whole"),
        expr("bit_xor(xxhash64(source, length, modificationTime)) AS stamp"),
    )


def _with_part_metadata(sources: DataFrame) -> DataFrame:
    """Add ``file_name``, ``part_no`` and the part count ``parts``, parsed from the ``source`` name."""
    physical_name = unescape_name(col("source"))  # Spark returns the name URL-encoded.
    part_no, part_count = (
        regexp_extract(physical_name, _PART_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    file_name = unescape_name(regexp_replace(physical_name, _PART_PATTERN, ""))
    return sources.withColumns(
        {"file_name": file_name, "part_no": part_no, "parts": nvl(part_count, lit(1))}
    )


def compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Compute a ``checksum`` per ``file_name`` over the content and order of its numbered lines."""
    content_cols = (
        nvl(name, lit(""))
        for name in lines.drop("file_name", "file_seq", "line_no").columns
    )
    return lines.groupBy("file_name").agg(
        bit_xor(xxhash64("line_no", *content_cols)).alias("checksum")
    )


def scan_feed_text(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read a folder's feed files as unnumbered lines with ``source`` (the physical file name) and ``text``."""
    return _with_source(spark.read.text(feed_dir, pathGlobFilter=f"*{FEED_SUFFIX}"))


def scan_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Like ``scan_feed_text``, but parse the text into the eight ``FEED_SCHEMA`` columns plus any extra fields."""
    return _split_fields(scan_feed_text(spark, feed_dir))


def stream_feed(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream whole feed files, with the same columns as ``scan_feed``."""
    # Files moved into the folder keep their modification time, so raise maxFileAge to avoid skipping them.
    reader = spark.readStream.options(
        pathGlobFilter=f"*{FEED_SUFFIX}", maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _split_fields(_with_source(reader.text(landing_dir)))


def _with_source(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr("_metadata.file_name AS source", "value AS text")


def number_lines(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with ``file_name``, ``file_seq`` and ``line_no``, and a table with one row per ``source``.

    ``raw_df`` must be an unshuffled scan. The task reading a source assigns consecutive row IDs and writes
    the lines to Parquet, which can be read in parallel. Per-source offsets then convert row IDs to line
    numbers, so the lines are never shuffled or sorted.
    """
    lines = materialize(raw_df.withColumn("row_id", monotonically_increasing_id()))
    part_window = Window.partitionBy("file_name").orderBy("part_no", "source")
    sources = (
        lines.groupBy("source")
        .agg(expr("min(row_id) AS first_id"), expr("count(*) AS lines"))
        .transform(_with_part_metadata)
        .withColumn("lines_before", F.sum("lines").over(part_window) - col("lines"))
    )
    sources = SizedTable.write(_rank_files(sources))
    content_cols = raw_df.drop("source").columns
    line_no_sql = "lines_before + row_id - first_id + 1 AS line_no"
    return (
        lines.join(sources.for_join(), "source").selectExpr(
            "file_name", "file_seq", line_no_sql, *content_cols
        ),
        sources.rows,
    )


def with_file_seq(lines: DataFrame) -> DataFrame:
    """Add ``file_seq`` to feed lines read from a table."""
    files = _rank_files(
        lines.select("file_name").distinct().withColumn("lines_before", lit(0))
    )
    return lines.join(files.drop("lines_before"), "file_name")


def _rank_files(parts: DataFrame) -> DataFrame:
    """Add ``file_seq`` to each file part, computed as a running count of first parts."""
    keyed_df = parts.withColumn("file_order", natural_sort_key("file_name"))
    ranked_df = with_running_sums(
        keyed_df,
        {"files": expr("int(lines_before = 0)")},
        [],
        ["file_order", "lines_before"],
    )
    return ranked_df.selectExpr(*parts.columns, "int(files) AS file_seq")


def _split_fields(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with the eight ``FEED_SCHEMA`` columns. Empty or missing fields become null.

    Spark's CSV reader is not used because it skips lines of empty fields, which would shift line numbers.
    Materialize the result before filtering it: predicate pushdown would split the text once per predicate.
    """
    fields_sql = ", ".join(
        f"nullif(get(parts, {position}), '')" for position in range(len(FEED_FIELDS))
    )
    split_df = lines.withColumn("parts", split("text", "\t", len(FEED_FIELDS) + 1))
    typed_df = split_df.withColumn(
        "fields", expr(f"struct({fields_sql})").cast(f"struct<{FEED_SCHEMA}>")
    )
    surplus_fields = get("parts", len(FEED_FIELDS)).alias(SURPLUS_FIELDS)
    return typed_df.select("*", "fields.*", surplus_fields).drop(
        "text", "parts", "fields"
    )


def read_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read all feed lines with ``file_name``, ``file_seq``, ``line_no`` and the eight fields as strings."""
    lines, _ = number_lines(scan_feed(spark, feed_dir))
    return lines


def write_feed_files(
    lines: DataFrame, feed_dir: str, name_col: Column, *, overwrite: bool = False
) -> None:
    """Write feed lines in the supplier's format, replacing tabs and line breaks within values with spaces."""
    fields = [coalesce(field, lit("")) for field in FEED_FIELDS]
    sanitized = [regexp_replace(field, r"[\t\r\n]", " ") for field in fields]
    # Checking the concatenated fields first avoids eight regex replacements on nearly every line.
    has_tab, has_return, has_newline = map(concat(*fields).contains, "\t\r\n")
    text = when(
        has_tab | has_return | has_newline, concat_ws("\t", *sanitized)
    ).otherwise(concat_ws("\t", *fields))
    write_feed_text(
        lines.withColumn("text", text), feed_dir, name_col, overwrite=overwrite
    )


def write_feed_text(
    lines: DataFrame, feed_dir: str, name_col: Column, *, overwrite: bool = False
) -> None:
    """Write ``text`` in ``line_no`` order to gzip files named by ``unsplit_file_name`` or ``part_name``."""
    output_df = lines.select(name_col.alias("name"), "line_no", "text")
    write_named_files(
        output_df, feed_dir, ["line_no"], compression="gzip", overwrite=overwrite
    )


def unsplit_file_name(file_name: Column | str) -> Column:
    """Return the physical name of an unsplit file. A file without the feed suffix is named as part 1 of 1."""
    has_suffix = endswith(file_name, lit(FEED_SUFFIX))
    return when(has_suffix, escape_name(file_name)).otherwise(
        part_name(file_name, lit(1), lit(1))
    )


def part_name(
    file_name: Column | str, part_no: Column | str, part_count: Column | str
) -> Column:
    """Return the physical name of one part of a file."""
    return concat(
        escape_name(file_name),
        lit("~"),
        part_no,
        lit("of"),
        part_count,
        lit(FEED_SUFFIX),
    )


def with_part_names(lines: DataFrame) -> DataFrame:
    """Add ``part_name`` to each line, limiting each part to a fraction of the lines per task."""
    spans = lines.groupBy("file_name").agg(
        expr("double(max(line_no)) - min(line_no) + 1 AS span")
    )
    total_span = spans.agg(F.sum("span")).first()[0] or 0
    lines_per_part = max(
        _MIN_LINES_PER_PART,
        int(
            total_span / (_PARTS_PER_TASK * default_partition_count(lines.sparkSession))
        ),
    )
    part_no = expr(f"line_no div {lines_per_part} + 1")
    part_counts = prepare_lookup(
        lines.groupBy("file_name").agg(size(collect_set(part_no)).alias("parts"))
    )
    return lines.join(part_counts, "file_name").withColumn(
        "part_name", part_name("file_name", part_no, "parts")
    )


def shard_name(file_name: Column | str, shard_no: Column | str) -> Column:
    """Return the name of a shard. Unlike a part, a shard is treated as a separate logical file."""
    return concat(
        regexp_replace(file_name, _SUFFIX_PATTERN, ""),
        lit("_"),
        shard_no,
        lit(FEED_SUFFIX),
    )
