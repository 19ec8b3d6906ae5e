"""Check that queries expressible in SQL return the same columns, types and rows as DuckDB."""

import pytest

from tests.support import assert_same_rows, collect_rows
from tripsieve.forest.store import MODELS_TABLE, NODES_TABLE
from tripsieve.plans import statements
from tripsieve.plans.catalog import QUERIES
from tripsieve.sources.dataset import TABLE_SCHEMAS

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]


@pytest.fixture(scope="module")
def resplit_dir(spark, hostile_dir, tmp_path_factory):
    """Write a repartitioned copy of the edge-case dataset, with a different row order and file layout."""
    output_dir = tmp_path_factory.mktemp("resplit")
    for name in (
        *(f"{table}.parquet" for table in TABLE_SCHEMAS),
        MODELS_TABLE,
        NODES_TABLE,
    ):
        spark.read.parquet(f"{hostile_dir}/{name}").repartition(5).write.parquet(
            f"{output_dir}/{name}"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in (*QUERIES_WITH_SQL, "stream_batch_latency")
    ],
)
def test_queries_without_sql_are_independent_of_input_partitioning(
    spark, hostile_dir, resplit_dir, name
):
    # Each export generates new file names and may distribute trips across the files differently.
    nondeterministic_columns = (
        ("file_name", "item_no") if name == "export_import_trips" else ("processed_at",)
    )
    original_rows, repartitioned_rows = (
        collect_rows(QUERIES[name](spark, path).drop(*nondeterministic_columns))
        for path in (hostile_dir, resplit_dir)
    )
    assert original_rows
    assert_same_rows(original_rows, repartitioned_rows)
