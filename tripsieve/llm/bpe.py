"""Column expressions for byte-level BPE encoding and decoding, based on a token ranks file."""

import base64
import codecs
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from tripsieve.llm.documents import text_or_empty
from tripsieve.llm.tokens import (
    ENCODING_SLICE_BYTES,
    Encoder,
    WordCache,
    to_string_list,
)
from tripsieve.llm.transducer import Transducer
from tripsieve.llm.words import iter_text_slices, get_utf8_buffers

# Public pre-tokenisation regex of the 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODING_STEP_IDS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class StreamDecoder:
    """Incrementally decodes token ids into text.

    A token may end in the middle of a multi-byte character, so an incremental UTF-8 decoder
    buffers incomplete characters until their remaining bytes arrive. Invalid UTF-8 bytes,
    unknown ids and null ids all decode to U+FFFD.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._spellings = pa.array(
            [
                tokens_by_rank.get(rank, "\ufffd".encode())
                for rank in range(self._unknown + 1)
            ]
        )
        self._machine = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Sequence[int] | pa.Array) -> str:
        """Decode the next ids and return the characters they complete."""
        unsigned_ids = pa.array(ids, pa.int32()).fill_null(-1).to_numpy().view("uint32")
        data, _ = get_utf8_buffers(
            self._spellings.take(unsigned_ids.clip(max=self._unknown))
        )
        return self._machine.decode(data.tobytes())

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        return self._machine.decode(b"", final=True)

    def decode(self, ids: pa.Array) -> str:
        chunk_starts = range(0, len(ids), DECODING_STEP_IDS)
        return "".join(
            [
                *(
                    self.feed(ids[start : start + DECODING_STEP_IDS])
                    for start in chunk_starts
                ),
                self.finish(),
            ]
        )


class BytePairCodec:
    """Encodes each match of ``pattern`` independently, using a lazily built ``Transducer`` and no special tokens.

    Token ids match the ``tiktoken`` library; character classes follow the Unicode version of the
    ``regex`` package. Each method returns a Column, so there is no shuffle, other columns are never
    sent to Python, and duplicate rows and empty tables need no special handling. Null texts and null
    id arrays are treated as empty, and texts are never truncated.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(byte.to_bytes() not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    def encode(self, text: str | Column) -> Column:
        """Encode text as an ``array<int>`` of token ids."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return bpe_encode(text_or_empty(text))

    def decode(self, ids: str | Column) -> Column:
        """Decode an ``array<int>`` of token ids into text; see ``StreamDecoder``."""

        @arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                partial(_decode_batch, StreamDecoder(self._ranks.value)), batches
            )

        return bpe_decode(coalesce(ids, array()).cast("array<int>"))

    def round_trip(self, text: str | Column) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""

        @arrow_udf("struct<ids: array<int>, decoded: string>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = StreamDecoder(self._ranks.value)
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_batch(decoder, ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(text_or_empty(text))

    def _encoded(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        encoder: Encoder = partial(
            _encode_batch, Transducer(self._ranks.value), self._pattern
        )
        if self._pattern == SPLIT_PATTERN:
            encoder = WordCache(encoder)
        return (
            encoder(texts[row_slice])
            for texts in batches
            for row_slice in iter_text_slices(texts, ENCODING_SLICE_BYTES)
        )


def _encode_batch(
    transducer: Transducer, pattern: str, texts: pa.Array
) -> pa.ListArray:
    splitter = regex.compile(pattern)
    pretokenise = (
        (lambda text: [match[0] for match in splitter.finditer(text)])
        if splitter.groups
        else splitter.findall
    )
    ids, offsets = [], [0]
    for text in to_string_list(texts):
        for piece in pretokenise(text):
            ids += transducer.encode(piece.encode())
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


def _decode_batch(decoder: StreamDecoder, lists: pa.ListArray) -> pa.Array:
    ids = lists.values
    return pa.array(
        [
            decoder.decode(ids[start:end])
            for start, end in pairwise(lists.offsets.to_pylist())
        ],
        pa.string(),
    )
