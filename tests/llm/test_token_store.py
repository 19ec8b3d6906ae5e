import json
import random
import zlib
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import collect_by_key, collect_rows
from tripsieve.llm import perfect_hash, queries, token_store
from tripsieve.llm.tokens import SharedTokenizer, WordCache, get_vocabulary_path

TEXT_FRAGMENTS = [
    "a",
    "Σ",
    "e",
    "́",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    ".",
    "42",
    " ",
    " ",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def payload(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@pytest.mark.parametrize(
    ("name", "prefix_space", "literal_specials"),
    [
        ("word_bpe_49k.json", False, False),
        ("byte_bpe_50k.json", False, True),
        ("byte_bpe_50k.json", True, False),
    ],
)
def test_per_word_encoding_matches_reference_tokenizer(
    spark, tmp_path, name, prefix_space, literal_specials
):
    config = json.loads(Path(get_vocabulary_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / name).write_text(json.dumps(config))
    reference_tokenizer = Tokenizer.from_file(str(tmp_path / name))
    reference_tokenizer.encode_special_tokens = literal_specials
    shared_tokenizer = SharedTokenizer(spark, str(tmp_path / name), literal_specials)
    for first_seed in (0, 200):
        texts = [
            "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
            for seed in range(first_seed, first_seed + 400)
        ]
        token_ids, offsets = shared_tokenizer.encode(pa.array(texts), 2)
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_word_cache_eviction_does_not_change_token_ids():
    cache = WordCache(
        lambda words: pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        ),
        500,
    )
    for seed in range(12):
        text = random_text(seed % 4, 30)
        assert cache(pa.array([text])).to_pylist() == [list(text.encode())]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 20_000])
def test_hash_is_perfect_and_minimal(size):
    fingerprints = perfect_hash.fingerprints(np.arange(size) * 1024 - 5000)
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.bucket_indices(fingerprints, size)
    ]
    assert sorted(perfect_hash.slot_indices(fingerprints, pilots, size)) == list(
        range(size)
    )


def test_opens_store_from_hadoop_s3a_uri(tmp_path, monkeypatch):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        json.dumps({"id_type": "<u2", "shard_tokens": [3], "index_keys": [1]})
    )
    # The bucket is fake; stub its manifest object with a local file.
    objects = {"s3://example/tokens/manifest.json": (LocalFileSystem(), str(manifest))}
    monkeypatch.setattr(
        token_store, "FileSystem", SimpleNamespace(from_uri=objects.__getitem__)
    )
    assert token_store.TokenStore.open("s3a://example/tokens").shard_tokens == [3]


def test_edge_case_rows_round_trip_via_scan_and_key_lookup(
    spark, tmp_path, vocabulary, payload
):
    regular_rows = [(7 * i, random_text(i, i % 9)) for i in range(60)] + [
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    store_dir = tmp_path / "a store"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = make_documents_df(spark, regular_rows + edge_case_rows())
        token_store.write_tokens(
            docs,
            str(store_dir),
            SharedTokenizer(spark, vocabulary),
            2,
            keys_per_index=2,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    store = token_store.TokenStore.open(str(store_dir))
    assert len(store.shard_tokens) > 1 and 0 in store.index_keys

    scanned = sorted(collect_rows(store.scan(spark)), key=lambda row: row["start"])
    expected = Counter(
        (doc_id, payload(text)) for doc_id, text in regular_rows + edge_case_rows()
    )
    assert Counter((row["doc_id"], row["ids"]) for row in scanned) == expected
    doc_ids = [row["doc_id"] for row in scanned]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    raw_tokens = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(store_dir.glob("shard-*.bin"))]
    ).astype("<u4")
    assert raw_tokens.tobytes() == b"".join(row["ids"] for row in scanned)
    assert all(
        raw_tokens[row["start"] :][: row["n_tokens"]].tobytes() == row["ids"]
        for row in scanned
    )

    assert all(
        store.get(doc_id).astype("<u4").tobytes() == payload(text)
        for doc_id, text in regular_rows
    )
    assert all(store.get(7 * i + 1) is None for i in range(60))
    lookup_keys = docs.select("doc_id").union(spark.range(5000, 5200))
    fetched = collect_rows(store.fetch(lookup_keys))
    unkeyed = collect_rows(store.unkeyed(spark))
    assert sorted(fetched + unkeyed, key=lambda row: row["start"]) == scanned
    assert Counter(row["doc_id"] for row in unkeyed) == {None: 2, 1005: 1, 1006: 1}


def test_large_token_ids_use_four_bytes(spark, folder, vocabulary):
    store = token_store.write_tokens(
        make_documents_df(spark, [(1, "")]),
        folder,
        SharedTokenizer(spark, vocabulary),
        70_000,
    )
    assert store.get(1).tolist() == [70_000]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, folder, vocabulary
):
    docs = make_documents_df(spark, [])
    tokenizer = SharedTokenizer(spark, vocabulary)
    store = token_store.write_tokens(docs, folder, tokenizer, 2)
    assert (
        store.get(1) is None
        and store.scan(spark).count() == store.fetch(spark.range(3), "id").count() == 0
    )
    with pytest.raises(FileExistsError):
        token_store.write_tokens(docs, folder, tokenizer, 2)


def test_query_matches_reference_tokenizer(spark, data_dir, payload):
    actual = collect_by_key(queries.stored_tokens(spark, data_dir), "doc_id")
    start = 0
    for doc_id, doc in sorted(
        collect_by_key(queries.table(spark, data_dir, "documents"), "doc_id").items()
    ):
        token_bytes = payload(doc["text"])
        assert tuple(actual.pop(doc_id).values()) == (
            doc_id,
            start,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
        )
        start += len(token_bytes) // 4
    assert not actual
