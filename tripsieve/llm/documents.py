"""Common document representation for the operators, independent of the input's other columns.

Ids are integers but may be null or duplicated, so documents use a composite key: ``doc``, the id
with null mapped to the maximum value, and ``version``, a hash of the text. Rows with the same
key are duplicates of one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tripsieve.sources import scratch

DOC_KEY_COLUMNS = ["doc", "version"]

_MAX_ID = 2**63 - 1


def text_or_empty(text_col: str | Column) -> Column:
    return coalesce(text_col, lit(""))


def wrap_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project documents to ``id``, ``doc``, ``version`` and a non-null ``text``.

    The original columns are nested in the ``row`` struct to avoid name collisions with operator columns.
    """
    doc_id = col(id_col).cast("long")
    text = text_or_empty(text_col)
    return docs.select(
        doc_id.alias("id"),
        coalesce(doc_id, lit(_MAX_ID)).alias("doc"),
        xxhash64(text, doc_id.isNull()).alias("version"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def unwrap_documents(wrapped_df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Restore the original columns from ``wrap_documents`` output, adding or replacing ``columns``."""
    # Select by position, since the original column names are arbitrary.
    names = wrapped_df.schema["row"].dataType.names
    override_indices = {name.lower(): len(names) + i for i, name in enumerate(columns)}
    flattened_df = wrapped_df.select("row.*", *columns.values())
    names = names + [
        name for name in columns if name.lower() not in map(str.lower, names)
    ]
    selected_cols = (
        f"_{override_indices.get(name.lower(), i)}" for i, name in enumerate(names)
    )
    return (
        flattened_df.toDF(*(f"_{i}" for i in range(len(flattened_df.columns))))
        .select(*selected_cols)
        .toDF(*names)
    )


def find_dropped_or_repeated(decisions: DataFrame) -> DataFrame:
    """Return the documents that are dropped or have duplicate rows, given a ``kept`` flag per wrapped row."""
    doc_stats = decisions.groupBy(*DOC_KEY_COLUMNS).agg(
        bool_or("kept").alias("kept"), count("*").alias("repeats")
    )
    return doc_stats.filter(~col("kept") | (col("repeats") > 1)).drop("repeats")


def apply_dedup_decisions(wrapped_df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply ``find_dropped_or_repeated`` output, returning one row per kept document with its original columns."""
    decisions = scratch.broadcast_if_small(decisions)
    unaffected_df = wrapped_df.join(decisions, DOC_KEY_COLUMNS, "left_anti").select(
        "row.*"
    )
    duplicate_keys = decisions.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_df
    # Duplicates may differ in their other columns, so pick one by hash to be independent of row order.
    selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unaffected_df.union(
        wrapped_df.join(duplicate_keys, DOC_KEY_COLUMNS, "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(selected_row)
        .select("row.*")
    )
