"""Backfill a streaming job from archived data in several deliveries, stopping the query after each one."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from molclaim.runtime.folders import Folder
from molclaim.runtime.scratch import new_scratch_path
from molclaim.sources.feed_files import with_part_names, write_feed_files

DEFAULT_DELIVERY_COUNT = 3
# Spark's file listing skips names that start with an underscore, so staged files stay hidden until delivered.
_STAGING_FOLDER = "_waiting"

StreamStarter = Callable[[str], StreamingQuery]


def backfill_table(
    df: DataFrame,
    arrival_col: str,
    start_stream: StreamStarter,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay a table through a streaming job by landing it as Parquet files, oldest ``arrival_col`` first."""
    landing = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "landing"))
    day_expr = f"unix_date(date({arrival_col}))"
    cutoffs = df.selectExpr(f"{day_expr} AS day").approxQuantile(
        "day", [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    delivery_expr = " + ".join(
        ["0", *(f"int({day_expr} > {cutoff})" for cutoff in cutoffs)]
    )
    df.withColumn("delivery", expr(delivery_expr)).write.partitionBy(
        "delivery"
    ).parquet(landing / _STAGING_FOLDER)
    if (
        not cutoffs
    ):  # For empty input, write one empty file so the job still publishes its empty tables.
        df.write.parquet(landing / f"{_STAGING_FOLDER}/delivery=0")
    _process_deliveries(
        landing,
        [
            [name.removeprefix(f"{_STAGING_FOLDER}/")]
            for name in landing.find(f"{_STAGING_FOLDER}/delivery=*")
        ],
        start_stream,
    )


def backfill_feed_files(
    lines: DataFrame,
    start_stream: StreamStarter,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay feed lines as gzip files in arrival order, delivering all parts of a file together."""
    landing = Folder(
        lines.sparkSession, new_scratch_path(lines.sparkSession, "landing")
    )
    lines = with_part_names(lines)
    part_name_col = col("part_name")
    write_feed_files(lines, landing / _STAGING_FOLDER, part_name_col)
    # Safe to collect: one row per file, comparable to the listing a file stream already holds in memory.
    files = sorted(
        lines.groupBy("file_name")
        .agg(F.min("landed_at"), collect_set(part_name_col))
        .drop("file_name")
        .collect()
    )
    file_groups = batched(files, max(1, math.ceil(len(files) / num_deliveries)))
    _process_deliveries(
        landing,
        [[part for _, parts in group for part in parts] for group in file_groups],
        start_stream,
    )


def _process_deliveries(
    landing: Folder, deliveries: Sequence[Sequence[str]], start_stream: StreamStarter
) -> None:
    """Move each delivery into the landing folder, start the query, and wait for it to catch up and terminate."""
    for names in deliveries:
        for name in names:
            landing.rename(f"{_STAGING_FOLDER}/{name}", name)
        start_stream(landing.path).awaitTermination()
