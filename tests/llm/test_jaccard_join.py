import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    are_similar,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    has_other_columns,
    edge_case_rows,
    random_text,
    shingles,
    min_id,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_rows
from tripsieve.llm import jaccard_join, queries, set_index, statements
from tripsieve.llm.components import connected_components
from tripsieve.llm.words import Words
from tripsieve.llm.workspace import workspace
from tripsieve.sources.literals import create_small_dataframe


def assert_matches_all_pairs(spark, rows):
    shingle_sets = [shingles(text) for _, text in rows]
    components, degrees = brute_force_components(shingle_sets, are_similar)
    expected = [
        (
            row[0],
            len(shingle_sets[i]),
            min_id(rows[j][0] for j in components[i]),
            degrees[i],
        )
        for i, row in enumerate(rows)
    ]
    assert Counter(
        map(
            tuple,
            jaccard_join.find_similar_documents(
                make_documents_df(spark, rows)
            ).collect(),
        )
    ) == Counter(expected)


def test_threshold_ties_short_texts_chains_and_edge_cases_match_brute_force(spark):
    words = random_text(1, 400).split()
    rows = [
        (1, " ".join(words[:24])),
        (2, " ".join(words[:19])),
        (3, " ".join(words[100:124])),
        (4, " ".join(words[100:118])),
        (5, "Two Words"),
        (6, "two\n\twords"),
        (7, "Élan"),
        (8, "élan"),
        *(
            (50 - step, " ".join(words[200 + 6 * step : 270 + 6 * step]))
            for step in range(20)
        ),
        (None, replace_random_words(random_text(92, 70), 1, 1)),
    ]
    assert are_similar(shingles(rows[0][1]), shingles(rows[1][1]), 75)
    assert not are_similar(shingles(rows[0][1]), shingles(rows[1][1]), 76)
    assert_matches_all_pairs(spark, rows + edge_case_rows())


@pytest.mark.usefixtures("large_input_plans")
def test_large_duplicate_clusters_and_boilerplate_match_brute_force(spark):
    base = random_text(2, 200)
    footer = random_text(3, 60)
    near_duplicates = [(i, replace_random_words(base, i, i % 8)) for i in range(120)]
    boilerplate_rows = [
        (200 + i, f"{random_text(100 + i, 2 + i // 2)} {footer}") for i in range(50)
    ]
    assert_matches_all_pairs(spark, near_duplicates + boilerplate_rows)


def test_hash_collisions_do_not_merge_distinct_sets(spark, monkeypatch):
    original_digests = jaccard_join._digests
    monkeypatch.setattr(
        jaccard_join,
        "_digests",
        lambda *args: [original_digests(*args)[0] % 2, original_digests(*args)[1]],
    )
    assert_matches_all_pairs(
        spark,
        [
            (i, replace_random_words(random_text(i % 5, 80), i, i % 2))
            for i in range(15)
        ],
    )


def test_drop_near_duplicates_keeps_one_row_with_smallest_id_per_cluster(spark):
    rows = [
        (3, random_text(5, 90)),
        (2, replace_random_words(random_text(5, 90), 1, 1)),
        *edge_case_rows(),
    ]
    deduped_rows = collect_rows(
        jaccard_join.drop_near_duplicates(make_documents_df(spark, rows))
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduped_rows) == Counter(
        set(rows[1:])
    )
    assert all(map(has_other_columns, deduped_rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.find_similar_documents(make_documents_df(spark, [])).count() == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(data_dir, statements.SIMILAR_DOCUMENTS)
    assert any(row["n_links"] for row in expected)
    assert_same_rows(collect_rows(queries.similar_documents(spark, data_dir)), expected)


@given(
    st.lists(
        st.text("aAb é\n\x00", max_size=40) | st.just("x" * 70 + " " + "X" * 70),
        max_size=6,
    )
)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = Words(pa.array(texts, pa.string())).shingle_sets(2)
    hashed_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    raw_sets = [shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_pruned_search_matches_brute_force(percent):
    rng = random.Random(percent)
    bases = [rng.sample(range(1, 200), rng.randint(5, 60)) for _ in range(6)]
    sets = [
        {*base[rng.randint(0, 4) :], *rng.sample(range(1, 200), rng.randint(0, 4))}
        for base in bases * 25
    ]
    unshared_counts = [rng.choice([0, 0, 3]) for _ in sets]
    arrays = [
        np.array([set_index.UNSHARED_TOKEN] * count + sorted(tokens))
        for tokens, count in zip(sets, unshared_counts)
    ]
    full_sets = [
        frozenset({*sets[i], *((i, j) for j in range(unshared_counts[i]))})
        for i in range(len(sets))
    ]
    expected = [
        [are_similar(probe, indexed_set, percent) for indexed_set in full_sets[:70]]
        for probe in full_sets[70:]
    ]
    assert (
        set_index.similar_sets(arrays[:70], arrays[70:], percent).tolist() == expected
    )


def test_similar_probes_reuse_one_candidate_search(monkeypatch):
    calls = []
    original_candidates = set_index.SetIndex.candidates
    monkeypatch.setattr(
        set_index.SetIndex,
        "candidates",
        lambda *args: calls.append(1) or original_candidates(*args),
    )
    sets = [np.delete(np.arange(1, 101), i) for i in range(30)]
    assert set_index.similar_sets(sets, sets, 75).all()
    assert len(calls) == 1


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 200)),
        *zip(shuffled, shuffled[1:]),
        *((node, 900) for node in range(500, 900)),
    ]
    with workspace(spark) as ws:
        labels = dict(
            connected_components(
                ws, create_small_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
            ).collect()
        )
    components = (range(200), range(500, 901), range(1000, 1200))
    assert labels == {
        node: component[0] for component in components for node in component[1:]
    }
