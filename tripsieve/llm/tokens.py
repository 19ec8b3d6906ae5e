"""Tokenise batches of texts within a Spark task, using a cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripsieve.llm.words import (
    between,
    to_binary_array,
    release_unused_memory,
    is_space,
    offsets,
    get_utf8_buffers,
)

# Maps texts to lists of token ids.
Encoder = Callable[[pa.Array], pa.ListArray]

# Larger slices contain more repeated words, so tokenisation uses a larger slice size than hashing.
ENCODING_SLICE_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

_WORDS_PER_CALL = 128
_PROBE_TEXT = "It's 20, or 3.14!  Ça va?\n\n  \"x\"\t-- café.\u00a0 日本 語 don't  "


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets no token spans: whitespace after non-whitespace, or punctuation after a letter."""
    is_non_space = between(data, "!", "~")
    # Count the last byte of a multibyte character, unless the preceding byte could indicate Unicode whitespace.
    prev_indices = np.flatnonzero(data[1:] >= 0x80)
    is_non_space[prev_indices + 1] = ~np.isin(
        data[prev_indices], (0x80, 0x81, 0x9A, 0xA0, 0xC2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & is_space(data[1:]) | between(
        data[:-1] | 0x20, "a", "z"
    ) & between(data[1:], "!", "/")
    return is_boundary


class WordCache:
    """A text encoder that caches token ids per word and calls ``encode_words`` only on cache misses."""

    def __init__(self, encode_words: Encoder, max_bytes: int = CACHE_BYTES) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = get_utf8_buffers(texts)
        is_boundary = find_word_boundaries(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(word_bounds, text_bounds)),
            token_ids.values,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)


class SharedTokenizer:
    """A tokenizer read once from a ``tokenizers`` file and broadcast to executors. It adds no special tokens.

    Texts are encoded through a word cache if a check on sample text shows that this gives the same ids,
    as it does for byte-level and end-of-word BPE; otherwise they are encoded whole. With
    ``literal_specials``, special token strings in the input are treated as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, literal_specials: bool = False
    ) -> None:
        self._literal_specials = literal_specials
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load(definition)
        self.vocabulary_size = tokenizer.get_vocab_size()
        special_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array([_PROBE_TEXT, f"a {special_tokens} b"])
        word_encodings = (
            WordCache(partial(encode, tokenizer))(probe_texts)
            for encode in (_encode_full_texts, _encode_words)
        )
        self._by_word = all(
            map(_encode_full_texts(tokenizer, probe_texts).equals, word_encodings)
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts within a task, appending ``end_id`` to each. Return the flat token ids and per-text offsets."""
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            tokenizer = self._load(worker_state["definition"])
            word_encoder = WordCache(partial(_encode_words, tokenizer))
            full_text_encoder = partial(_encode_full_texts, tokenizer)
            worker_state["encoder"] = (
                word_encoder if self._by_word else full_text_encoder
            )
        token_ids = worker_state["encoder"](texts)
        release_unused_memory()
        bounds = token_ids.offsets.to_numpy().astype(np.int64)
        return np.insert(
            token_ids.values.to_numpy(), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _load(self, definition: str) -> Tokenizer:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._literal_specials
        return tokenizer


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in to_string_list(texts)
    ]
    return pa.array(token_ids, pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word, batching words that are safe to concatenate to reduce per-call overhead."""
    data, bounds = get_utf8_buffers(words)
    is_batch_boundary = ~find_word_boundaries(data)[bounds]
    is_batch_boundary[::_WORDS_PER_CALL] = True
    char_offsets = offsets(pc.utf8_length(words.cast(pa.string())).to_numpy())
    token_ids = []
    relative_starts = []
    token_counts = []
    for text in to_string_list(to_binary_array(data, bounds[is_batch_boundary])):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        token_ids += encoding.ids
        relative_starts += [start for start, _ in encoding.offsets]
        token_counts.append(len(encoding))
    token_starts = np.array(relative_starts, np.int64) + np.repeat(
        char_offsets[is_batch_boundary][:-1], token_counts
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, char_offsets), pa.array(token_ids, pa.int32())
    )
