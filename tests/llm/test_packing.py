import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import collect_rows
from tripsieve.llm import packing, packing_plan, queries
from tripsieve.llm.tokens import SharedTokenizer, get_vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path("byte_bpe_50k.json")


def reference_pieces(vocabulary, rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_plan_assigns_each_piece_once_within_capacity(counts, groups):
    patterns = packing_plan.plan_packing(counts, 60, groups, 0.25)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            60 - sum(length * repeats for length, repeats in pattern.pieces)
            == pattern.free
            >= 0
        )
    for slot in packing_plan.assign_slots(patterns):
        assert slot.first_rank == assigned_counts[slot.length]
        assigned_counts[slot.length] = slot.end_rank
    assert assigned_counts == counts and len(patterns) <= 6 * 60


def test_rounds_up_lengths_within_equal_sized_groups():
    assert packing_plan.round_up_lengths({9: 1, 8: 3, 6: 1, 5: 3}, groups=3) == {
        9: 3,
        8: 3,
        5: 2,
    }


def test_configurations_are_optimal_where_best_fit_alone_is_not():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    sequence_counts = [
        sum(
            pattern.count
            for pattern in packing_plan.plan_packing(counts, 100, 5, fraction)
        )
        for fraction in (0.2, 1.0)
    ]
    assert sequence_counts == [900, 1100]


@pytest.mark.usefixtures("large_input_plans")
def test_packs_edge_case_rows_and_skewed_lengths_without_token_loss(spark, vocabulary):
    rows = [
        (i, random_text(i, i % 40) if i % 3 else "hot") for i in range(200)
    ] + edge_case_rows()
    rows += [(300 + num_words, " a" * num_words) for num_words in (62, 63, 64, 127)]
    packed = packing.pack_documents(
        make_documents_df(spark, rows),
        SharedTokenizer(spark, vocabulary),
        2,
        capacity=64,
    )
    pieces = collect_rows(packed)
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == Counter(
        reference_pieces(vocabulary, rows, 64)
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(packing.assemble_sequences(packed))
    }
    assert len(sequences) == count_gapless_sequences(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert piece["offset"] in sequence["boundaries"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), SharedTokenizer(spark, vocabulary), 2
        ).count()
        == 0
    )


def test_query_packs_all_tokens_with_near_full_utilisation(spark, data_dir, vocabulary):
    rows = [
        (row["doc_id"], row["text"])
        for row in collect_rows(queries.table(spark, data_dir, "documents"))
    ]
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(vocabulary, rows, 1024)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        count_gapless_sequences(pieces, 1024)
        <= 1.005 * sum(piece["length"] for piece in pieces) / 1024
    )
