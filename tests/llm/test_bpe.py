import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    has_other_columns,
    edge_case_rows,
    random_text,
)
from tests.support import collect_by_key, collect_rows
from tripsieve.llm import bpe, queries
from tripsieve.llm.tokens import get_vocabulary_path
from tripsieve.llm.transducer import Transducer

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    "a",
    "Th",
    "é",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    ".",
    "!",
    "7",
    " ",
    "　",
    "\x1f",
    "日",
    "😀",
    "́",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", min_size=1, max_size=30), max_size=10),
)
@settings(deadline=None, database=None, max_examples=300)
def test_transducer_matches_tiktoken_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_transitions=7)
    reference = make_tiktoken_encoding(ranks, ".+")
    assert [transducer.encode(text.encode()) for text in texts] == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text", ["a" * 20_000, "=" * 20_000, random_text(1, 3000).replace(" ", "")], ids=len
)
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, text):
    emitted, pending = Transducer(ranks).read(text.encode())
    assert [*emitted, *pending] == make_tiktoken_encoding(ranks, ".+").encode_ordinary(
        text
    )
    assert len(pending) <= 4


def test_stream_decoder_buffers_incomplete_utf8_sequences():
    decoder = bpe.StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]
    assert (decoder.feed([0xF0, 0x9F]), decoder.finish(), decoder.feed([])) == (
        "",
        "�",
        "",
    )


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"(\S+ ?){1,3}|\s+"])
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, pattern):
    ranks = bpe.read_ranks(get_vocabulary_path(name))
    codec = bpe.BytePairCodec(spark, ranks, pattern)
    reference = make_tiktoken_encoding(ranks, pattern)
    rows = [
        (seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30)))
        for seed in range(300)
    ] + edge_case_rows()
    encoded_df = make_documents_df(spark, [*rows, (0, "<|endoftext|>")]).withColumn(
        "ids", codec.encode("text")
    )
    actual = collect_rows(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(actual) == len(rows) + 1
    for row in actual:
        assert row["ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "") and has_other_columns(row)


def test_codec_handles_nulls_unknown_ids_and_empty_input(spark):
    codec = bpe.BytePairCodec(spark, BYTE_RANKS)
    ids_df = spark.sql(
        "SELECT explode(array(array(97, NULL, -5, 256, 98), array(), NULL)) AS ids"
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "a���b",
        "",
        "",
    ]
    assert make_documents_df(spark, []).select(codec.round_trip("text")).collect() == []


def test_query_matches_tiktoken(spark, data_dir, ranks):
    actual = collect_by_key(queries.bpe_round_trip(spark, data_dir), "doc_id")
    reference = make_tiktoken_encoding(ranks)
    for doc in collect_rows(queries.table(spark, data_dir, "documents")):
        ids = reference.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            len(ids),
            *digests,
        )
