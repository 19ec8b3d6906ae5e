"""Merge and replace text spans using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tripsieve.llm.documents import DOC_KEY_COLUMNS
from tripsieve.sources import scratch


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` spans and return a sorted ``cuts`` array per document."""
    window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered_df = flagged_df.withColumn("cut", count_if("opens").over(window))
    merged_df = numbered_df.groupBy(*DOC_KEY_COLUMNS, "cut").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("cuts")
    )


def replace_spans(
    keyed_df: DataFrame, spans_df: DataFrame, replacement: str
) -> DataFrame:
    """Add the ``cuts`` from ``merge_spans`` and an ``edited`` text with ``replacement`` substituted for each span.

    Both columns are null for documents without spans. Offsets are in code points.
    """

    def slice_text(start: Column, end: Column) -> Column:
        # Array indexing stays linear for any number of spans; substring would rescan the text from the start.
        positions = when(start < end, sequence(start, end - 1))
        return concat_ws("", transform(positions, lambda pos: col("characters")[pos]))

    keyed_df = keyed_df.join(
        scratch.broadcast_if_small(spans_df), DOC_KEY_COLUMNS, "left"
    )
    keyed_df = keyed_df.withColumn(
        "characters", when(col("cuts").isNotNull(), split("text", ""))
    )
    starts = array_prepend("cuts.end", lit(0).cast("long"))
    ends = array_append("cuts.start", size("characters").cast("long"))
    return keyed_df.withColumn(
        "edited", array_join(zip_with(starts, ends, slice_text), replacement)
    ).drop("characters")
