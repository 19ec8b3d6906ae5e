"""Find exact duplicates with a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition forms one run, with one entry per digest. Each round merges ``fan_in`` adjacent
runs, as in a binomial tree, keeping only the best row and the count for each entry. Merged runs are
repartitioned by digest, so task size stays constant as the runs grow. This also avoids skew: even a
text with a billion duplicates never has more than ``fan_in`` entries in a single merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tripsieve.llm.documents import (
    DOC_KEY_COLUMNS,
    find_dropped_or_repeated,
    wrap_documents,
    apply_dedup_decisions,
)
from tripsieve.llm.workspace import Workspace, workspace
from tripsieve.sources import scratch

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# To guard against digest collisions, entries must also match on text length and an independent hash.
_CONTENT_KEY = ["digest", "n_bytes", "witness"]


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose texts are identical after removing ``WHITE_SPACE``.

    For each row, returns its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Exactly
    one row per group is kept: the one with the most code points, then the smallest id (nulls last).
    Ties between duplicate rows are broken arbitrarily. Null, empty and blank texts form one group.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as work:
        decisions = _dedup_decisions(
            work, wrap_documents(docs, id_col, text_col), fan_in
        )
        columns = (
            "keep_id",
            "group_size",
            "kept",
            lower(F.hex("digest")).alias("text_sha256"),
        )
        return scratch.stored(
            work.gathered(decisions.select(col("id").alias(id_col), *columns))
        )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    wrapped_df = wrap_documents(docs, id_col, text_col)
    with workspace(docs.sparkSession) as work:
        return apply_dedup_decisions(
            wrapped_df,
            work.gathered(
                find_dropped_or_repeated(_dedup_decisions(work, wrapped_df, fan_in))
            ),
        )


def merge_runs(entries: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merge runs 0 to ``n_runs - 1`` into a single run, in ceil(log(n_runs) / log(fan_in)) rounds."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    while n_runs > 1:
        reassigned_df = entries.withColumn("run", expr(f"run DIV {fan_in}"))
        entries = _merged(reassigned_df.repartition("run", "digest"))
        n_runs = -(-n_runs // fan_in)
    return entries.drop("run")


def _merged(entries: DataFrame) -> DataFrame:
    """Aggregate entries by run and content key in a single pass over sorted partitions."""
    sorted_df = entries.sortWithinPartitions("run", *_CONTENT_KEY)
    return sorted_df.groupBy("run", *_CONTENT_KEY).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )


def _dedup_decisions(work: Workspace, wrapped_df: DataFrame, fan_in: int) -> DataFrame:
    normalised_text = col("text")
    for character in WHITE_SPACE:
        normalised_text = replace(normalised_text, lit(character))
    # The row with the smallest sort key is kept. Materialising the table keeps the generated row ids stable.
    row_id = monotonically_increasing_id().alias("serial")
    sort_key = struct(
        (-length("text")).alias("shortness"), *DOC_KEY_COLUMNS, row_id, "id"
    )
    digests = work.store(
        wrapped_df.select(
            normalised_text.alias("bare"), sort_key.alias("claim")
        ).select(
            spark_partition_id().cast("long").alias("run"),
            unhex(sha2("bare", 256)).alias("digest"),
            octet_length("bare").alias("n_bytes"),
            xxhash64("bare").alias("witness"),
            "claim",
        )
    )
    leaf_runs = work.store(
        _merged(digests.withColumns({"best": col("claim"), "copies": lit(1)}))
    )
    duplicate_groups = work.lookup(
        merge_runs(leaf_runs, work.scan_tasks, fan_in).filter("copies > 1")
    )
    # Join each group's best row back to its runs first, so large groups are joined per run to avoid skew.
    best_by_run = work.lookup(
        leaf_runs.select("run", *_CONTENT_KEY).join(duplicate_groups, _CONTENT_KEY)
    )
    best_row = coalesce("best", "claim")
    return digests.join(best_by_run, ["run", *_CONTENT_KEY], "left").select(
        "claim.*",
        "digest",
        best_row["id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (best_row["serial"] == col("claim.serial")).alias("kept"),
    )
