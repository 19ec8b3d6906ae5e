import hashlib
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    make_documents_df,
    has_other_columns,
    edge_case_rows,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_by_key, physical_plan, collect_rows
from tripsieve.llm import exact_dedup, queries, statements


def remove_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "a\vb"),
        (4, "a b"),
        (5, "A b"),
        (6, None),
        (7, ""),
        (None, "a\nb"),
    ]
    actual = collect_by_key(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, rows)), "doc_id"
    )
    assert {
        doc_id: (row["keep_id"], row["group_size"], row["kept"])
        for doc_id, row in actual.items()
    } == {
        1: (2, 4, False),
        2: (2, 4, True),
        3: (2, 4, False),
        None: (2, 4, False),
        4: (4, 1, True),
        5: (5, 1, True),
        6: (6, 2, True),
        7: (6, 2, False),
    }
    assert actual[3]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()


@pytest.mark.usefixtures("large_input_plans")
def test_counts_hot_key_across_multiple_binomial_merge_rounds(spark):
    rows = [
        (i, "hot" + " " * (i % 7) if i % 3 == 0 else random_text(i % 50, 5))
        for i in range(300)
    ] + edge_case_rows()
    actual = collect_rows(
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, rows, partitions=13), fan_in=2
        )
    )
    expected_sizes = Counter(
        hashlib.sha256(remove_whitespace(text).encode()).hexdigest() for _, text in rows
    )
    assert len(actual) == len(rows)
    assert all(
        row["group_size"] == expected_sizes[row["text_sha256"]] for row in actual
    )
    assert sorted(row["text_sha256"] for row in actual if row["kept"]) == sorted(
        expected_sizes
    )
    assert {row["keep_id"] for row in actual if row["group_size"] == 100} == {6}


@pytest.mark.parametrize(
    ("runs", "fan_in", "rounds"), [(1, 2, 0), (13, 2, 4), (64, 8, 2), (65, 8, 3)]
)
def test_merge_tree_shuffles_once_per_level(spark, runs, fan_in, rounds):
    columns = (
        "id AS run",
        "id AS digest",
        "id AS n_bytes",
        "id AS witness",
        "struct(id) AS best",
        "1 AS copies",
    )
    entries_df = (
        spark.range(0, 100, 1, 4)
        .selectExpr("xxhash64(id) % 13 AS id")
        .selectExpr(*columns)
    )
    assert (
        physical_plan(exact_dedup.merge_runs(entries_df, runs, fan_in)).count(
            "Exchange hashpartitioning"
        )
        == rounds
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents_df(spark, edge_case_rows())
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(
        remove_whitespace(row["text"]) for row in collect_rows(deduped_df)
    ) == sorted({remove_whitespace(text) for _, text in edge_case_rows()})
    assert all(map(has_other_columns, collect_rows(deduped_df)))


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        collect_rows(queries.exact_copies(spark, data_dir)),
        run_reference_sql(data_dir, statements.EXACT_COPIES),
    )
