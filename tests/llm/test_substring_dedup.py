import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests.llm.corpora import (
    WORD_PATTERN,
    are_similar,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    has_other_columns,
    edge_case_rows,
    random_text,
    shingles,
    split_words,
)
from tests.support import collect_by_key, collect_rows
from tripsieve.llm import passages, queries, substring_dedup


def similar_spans(rows, min_words):
    """Yield near-duplicate spans by comparing all pairs of lines.

    Covers long runs of duplicate lines, excluding first occurrences, and similar passages around duplicate lines.
    """
    texts = dict(rows)
    lines = {
        doc_id: list(
            re.finditer(
                rf"{WORD_PATTERN.pattern}(?:[^\n]*{WORD_PATTERN.pattern})?", text
            )
        )
        for doc_id, text in rows
    }
    locations = [
        (doc_id, line_no)
        for doc_id in sorted(lines)
        for line_no in range(len(lines[doc_id]))
    ]
    components = brute_force_components(
        [shingles(lines[doc_id][line_no][0]) for doc_id, line_no in locations],
        are_similar,
    )[0]
    representatives = {
        locations[i]: locations[min(component)]
        for i, component in enumerate(components)
        if i != min(component)
    }

    def count_words(doc_id, line_numbers):
        return sum(
            len(split_words(lines[doc_id][line_no][0])) for line_no in line_numbers
        )

    def get_boundary_words(doc_id, line_no):
        words = (
            split_words(lines[doc_id][line_no][0])
            if 0 <= line_no < len(lines[doc_id])
            else []
        )
        return set(enumerate(words[:1] + words[-1:]))

    for (doc_id, is_duplicate), run in groupby(
        locations, lambda location: (location[0], location in representatives)
    ):
        line_numbers = [line_no for _, line_no in run]
        if is_duplicate and count_words(doc_id, line_numbers) >= min_words:
            yield from (
                (doc_id, lines[doc_id][line_no].span()) for line_no in line_numbers
            )
    chains_by_alignment = defaultdict(list)
    for (doc_id, line_no), (source_id, source_line_no) in representatives.items():
        chains = chains_by_alignment[doc_id, source_id, line_no - source_line_no]
        if (
            not chains
            or count_words(doc_id, range(chains[-1][-1] + 1, line_no)) >= min_words
        ):
            chains.append([])
        chains[-1].append(line_no)
    for (doc_id, source_id, offset), chains in chains_by_alignment.items():
        for chain in chains:
            chain += [
                i
                for i in (chain[0] - 1, chain[-1] + 1)
                if get_boundary_words(doc_id, i)
                & get_boundary_words(source_id, i - offset)
            ]
            candidate_span = (
                lines[doc_id][min(chain)].start(),
                lines[doc_id][max(chain)].end(),
            )
            source_span = (
                lines[source_id][min(chain) - offset].start(),
                lines[source_id][max(chain) - offset].end(),
            )
            candidate_text = texts[doc_id][slice(*candidate_span)]
            source_text = texts[source_id][slice(*source_span)]
            is_disjoint = doc_id != source_id or source_span[1] <= candidate_span[0]
            if (
                is_disjoint
                and len(split_words(candidate_text)) >= min_words
                and are_similar(shingles(candidate_text), shingles(source_text))
            ):
                yield doc_id, candidate_span


def reference_dedup(rows, min_words=50):
    """Return each text with near-duplicate paragraphs and repeated word windows removed, keeping first occurrences."""
    removed_offsets = {doc_id: set() for doc_id, _ in rows}
    first_occurrences = {}
    for doc_id, text in sorted(rows):
        word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
        words = split_words(text)
        for i in range(len(words) - min_words + 1):
            if first_occurrences.setdefault(
                tuple(words[i : i + min_words]), (doc_id, i)
            ) != (doc_id, i):
                removed_offsets[doc_id].update(
                    range(word_spans[i][0], word_spans[i + min_words - 1][1])
                )
    for doc_id, span in similar_spans(rows, min_words):
        removed_offsets[doc_id].update(range(*span))
    return {
        doc_id: "".join(
            char for i, char in enumerate(text) if i not in removed_offsets[doc_id]
        )
        for doc_id, text in rows
    }


def texts_by_doc(df):
    return {doc_id: row["text"] for doc_id, row in collect_by_key(df, "doc_id").items()}


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9, 1.0])
def test_tuned_bands_reach_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = substring_dedup.tune_bands(threshold, 0.995, 128)
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.995
    )


def test_removes_similar_paragraphs_and_copied_passages_but_keeps_short_repeats(spark):
    paragraph = random_text(1, 120)
    passage = random_text(2, 50)
    short_passage = passage.rsplit(" ", 1)[0]
    rows = [
        (1, f"{paragraph}\n{random_text(3, 200)} {passage} {random_text(4, 200)}"),
        (2, f"😀 one\n{replace_random_words(paragraph, 1, 2)}\ntwo"),
        (3, f"{random_text(5, 150)} {passage.replace('a', 'A')} {random_text(6, 150)}"),
        (4, f"{random_text(7, 150)} {short_passage} {random_text(8, 150)}"),
        (5, f"{random_text(9, 60)}\n{random_text(9, 60)}"),
        (6, "before " + passage.replace(" ", "\n") + " after"),
    ]
    result = substring_dedup.remove_duplicate_passages(make_documents_df(spark, rows))
    assert texts_by_doc(result) == {
        1: rows[0][1],
        2: "😀 one\n\ntwo",
        3: f"{random_text(5, 150)}  {random_text(6, 150)}",
        4: rows[3][1],
        5: f"{random_text(9, 60)}\n",
        6: "before  after",
    }
    assert collect_by_key(result, "doc_id")[2]["removed"] == [
        {"start": 6, "end": len(rows[1][1]) - 4}
    ]


def test_removes_near_duplicate_runs_of_short_lines_but_keeps_isolated_repeats(spark):
    lines = [random_text(20 + i, 20) for i in range(5)]
    last_word_edited = [f"{line.rsplit(' ', 1)[0]} other" for line in lines]
    middle_word_edited = [
        line.replace(line.split()[10], "other") if i in (0, 2) else line
        for i, line in enumerate(lines)
    ]
    isolated = [lines[0], lines[1], random_text(30, 20), lines[3]]
    rows = list(
        enumerate(
            map(
                "\n".join,
                [
                    lines,
                    last_word_edited,
                    ["before", *middle_word_edited, "after"],
                    isolated,
                ],
            )
        )
    )
    result = substring_dedup.remove_duplicate_passages(
        make_documents_df(spark, [*rows, rows[3]])
    ).dropDuplicates(["doc_id", "text"])
    assert (
        texts_by_doc(result)
        == {0: rows[0][1], 1: "\n" * 4, 2: "before\n\nafter", 3: rows[3][1]}
        == reference_dedup(rows)
    )


@pytest.mark.usefixtures("large_input_plans")
def test_large_cluster_and_hot_passage_match_reference(spark):
    base = random_text(10, 130)
    passage = random_text(11, 64)
    rows = [
        (
            i,
            f"{replace_random_words(base, i, i % 7)}\n{random_text(500 + i, 40)} {passage * (i % 2)} end",
        )
        for i in range(90)
    ]
    assert texts_by_doc(
        substring_dedup.remove_duplicate_passages(
            make_documents_df(spark, rows), recall=0.99999
        )
    ) == reference_dedup(rows)


def test_deduplicates_passages_within_a_document(spark):
    passage = random_text(40, 50)
    short_passage = random_text(41, 49)
    rows = [
        (1, f"a {passage} b {passage} c"),
        (2, f"a {short_passage} b {short_passage} c"),
        (3, " ".join(["again"] * 51)),
    ]
    result = collect_rows(
        substring_dedup.remove_duplicate_passages(
            make_documents_df(spark, [*rows, rows[0]])
        )
    )
    expected = {(1, f"a {passage} b  c"): 2, rows[1]: 1, (3, "again "): 1}
    assert Counter((row["doc_id"], row["text"]) for row in result) == expected


def test_multi_pass_window_comparison_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(passages, "PASS_BYTES", 12_000)
    words = random_text(50, 90).split()
    rows = [
        (i, f"{random_text(60 + i, 60)} {' '.join(words[:size])} end{i}")
        for i, size in enumerate([90, 49, 50, 90])
    ]
    result = collect_by_key(
        substring_dedup.remove_duplicate_passages(make_documents_df(spark, rows)),
        "doc_id",
    )
    assert {doc_id: row["text"] for doc_id, row in result.items()} == reference_dedup(
        rows
    )
    assert [len(result[doc_id]["removed"]) for doc_id, _ in rows] == [0, 0, 1, 1]


def test_scratch_tables_stay_under_input_size_for_short_lines(spark, scratch_sizes):
    rows = [
        (i, "\n".join(random_text(100 * i + line, 25) for line in range(100)))
        for i in range(40)
    ]
    assert texts_by_doc(
        substring_dedup.remove_duplicate_passages(make_documents_df(spark, rows))
    ) == dict(rows)
    assert 0 < max(scratch_sizes) < sum(len(text.encode()) for _, text in rows)


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    docs = make_documents_df(
        spark, [*edge_case_rows(), (None, random_text(91, 70))]
    ).selectExpr("*", "0 AS removed")
    result = collect_rows(substring_dedup.remove_duplicate_passages(docs))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        [*edge_case_rows(), (None, "")]
    )
    assert all(has_other_columns(row) and list(row) == docs.columns for row in result)


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_duplicate_passages(make_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in collect_rows(queries.table(spark, data_dir, "documents"))
    ]
    assert (
        texts_by_doc(queries.without_repeated_passages(spark, data_dir))
        == reference_dedup(rows)
        != dict(rows)
    )
