"""Candidate generation for edit similarity using MinHash LSH on character n-grams, in native DataFrame functions.

A band holds one MinHash each from the beginning, middle and end of a text. Two texts are candidates
if they collide in a band, and if the differences in their lengths and in the offsets of the band's
n-grams fit within the edit budget. A text gets every band, no matter how few distinct n-grams it has.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    greatest,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

# Bands are generated in sets, one per salt. The postings of one set are roughly the same size as lines of prose.
BANDS_PER_SET = 12

_NUM_PARTS = 3
# The parts of a short text overlap, so that a few edits cannot change every n-gram in a part.
_MIN_PART_GRAMS = 32
# The n-gram width drops by one below each cutoff, since random edits can alter a larger fraction of a short text's n-grams.
_WIDTH_LENGTH_CUTOFFS = (48, 160)
_MAX_WIDTH = 5
LEADING_BLANKS = _MAX_WIDTH - 1
# Number of consecutive n-grams that fit into one long.
_BATCH_SIZE = 4
# Matches all but the last byte of a multi-byte UTF-8 character.
_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"

_SIGNATURE_COLUMNS = ["width", "length", "salt"]
_EXTENT_COLUMNS = ["length", *(f"at_{part}" for part in range(_NUM_PARTS))]
_GRAM_COUNT_SQL = "(length + width - 1)"
_PART_SPAN_SQL = f"least({_GRAM_COUNT_SQL}, greatest(({_GRAM_COUNT_SQL} + {_NUM_PARTS - 1}) DIV {_NUM_PARTS}, {_MIN_PART_GRAMS}))"
_PART_STARTS_SQL = [
    f"int(({_GRAM_COUNT_SQL} - {_PART_SPAN_SQL}) * {part} DIV {_NUM_PARTS - 1})"
    for part in range(_NUM_PARTS)
]


class GramBands:
    """LSH bands that find a pair at ``percent`` edit similarity with a probability of about ``recall``.

    The estimate assumes single-character edits at random positions. Clustered edits, such as changed
    words, leave more n-grams intact and give higher recall; evenly spaced edits leave fewer.
    """

    details = ("low", "high")
    set_postings = BANDS_PER_SET

    def __init__(self, percent: int, recall: float) -> None:
        if not (0 < percent <= 100 and 0 < recall < 1):
            raise ValueError("percent must lie in (0, 100] and recall in (0, 1)")
        self.percent = percent
        # At this width a quarter of the n-grams stay intact, regardless of where the edits occur.
        self.width = max(1, min(75 // max(100 - percent, 1), _MAX_WIDTH))
        intact_prob = (percent / 100) ** self.width
        self.jaccard = intact_prob / (2 - intact_prob)
        num_bands = (
            1
            if percent == 100
            else math.log1p(-recall) / math.log1p(-self.jaccard**_NUM_PARTS)
        )
        self.salts = range(math.ceil(num_bands / BANDS_PER_SET))

    def postings(self, encoded_df: DataFrame, salts: Sequence[int]) -> DataFrame:
        """Return one row per text, width and band, with its ``key``, ``details`` and any passthrough columns.

        Expects the output of ``encode_texts``. Input bucketed by ``node`` is processed without a shuffle.
        """
        extra_cols = [
            name for name in encoded_df.columns if name not in ("length", "codes")
        ]
        num_hashes = _NUM_PARTS * BANDS_PER_SET
        minhashes_sql = (
            f"array({', '.join(f'min_{i}' for i in range(num_hashes))}) AS minima"
        )
        signatures_df = self._signatures(
            encoded_df, extra_cols, salts, num_hashes
        ).selectExpr(*extra_cols, *_SIGNATURE_COLUMNS, minhashes_sql)
        signatures_df = with_values(
            signatures_df,
            **{f"start_{part}": start for part, start in enumerate(_PART_STARTS_SQL)},
        )
        bands_df = signatures_df.withColumn(
            "band", expr(f"explode(sequence(0, size(minima) - 1, {_NUM_PARTS}))")
        )
        hashes_sql = ", ".join(
            f"minima[band + {part}] >> 31" for part in range(_NUM_PARTS)
        )
        offset_exprs = (
            f"start_{part} + (minima[band + {part}] & {2**31 - 1}) AS at_{part}"
            for part in range(_NUM_PARTS)
        )
        postings_df = bands_df.selectExpr(
            *extra_cols,
            "length",
            f"xxhash64(salt, width, band, {hashes_sql}) AS key",
            *offset_exprs,
        )
        return postings_df.select(*extra_cols, "key", *pack_extent())

    def may_match(self, left: str, right: str) -> Column:
        """Check whether the n-gram offset and text length differences of two postings fit within the edit budget."""
        left_extent, right_extent = (
            unpack_extent(f"{side}.low", f"{side}.high") for side in (left, right)
        )
        edit_budget = greatest(left_extent["length"], right_extent["length"]) * (
            100 - self.percent
        )
        length_diff, *shifts = (
            left_extent[name] - right_extent[name] for name in _EXTENT_COLUMNS
        )
        return (
            100
            * greatest(*(F.abs(shift) + F.abs(length_diff - shift) for shift in shifts))
            <= edit_budget
        )

    def _signatures(
        self,
        encoded_df: DataFrame,
        extra_cols: Sequence[str],
        salts: Sequence[int],
        num_hashes: int,
    ) -> DataFrame:
        """Compute ``num_hashes`` MinHashes, cycling through the parts. The low 31 bits hold the n-gram's offset in its part."""

        def width_for_length(length: str) -> str:
            return f"greatest({self.width}{''.join(f' - int({length} < {cutoff})' for cutoff in _WIDTH_LENGTH_CUTOFFS)}, 1)"

        # A pair is matched at the n-gram width of its longer text.
        widths_sql = f"sequence({width_for_length('length')}, {width_for_length(f'bigint(length) * 100 DIV {self.percent}')})"
        batches_df = encoded_df.withColumn("width", explode(expr(widths_sql)))
        start_offsets = {
            f"first_{part}": f"{start} + {_MAX_WIDTH} - width"
            for part, start in enumerate(_PART_STARTS_SQL)
        }
        batches_df = with_values(
            batches_df, last=f"int({_PART_SPAN_SQL} - 1)", **start_offsets
        )
        batches_df = batches_df.withColumn(
            "at", expr(f"explode(sequence(0, last, {_BATCH_SIZE}))")
        )
        batches_df = batches_df.selectExpr(
            "*", *(f"first_{part} + at AS byte_{part}" for part in range(_NUM_PARTS))
        )

        # Deduplicate batches: only the first occurrence can hold a minimum, and repetitive texts have few distinct batches.
        window_exprs = (
            expr(f"{long_at_offset(f'byte_{part}')} AS run_{part}")
            for part in range(_NUM_PARTS)
        )
        last_gram_index = expr(f"least(last - at, {_BATCH_SIZE - 1}) AS further")
        batches_df = batches_df.groupBy(
            *extra_cols, "width", "length", last_gram_index, *window_exprs
        ).agg(F.min("at").alias("at"))
        batches_df = batches_df.withColumn("salt", explode(lit(list(salts))))
        offset_exprs = (
            f"at | least({k}, further) AS at_{k}" for k in range(_BATCH_SIZE)
        )
        batches_df = batches_df.selectExpr(
            "*", "64 - 8 * width AS spare_bits", *offset_exprs
        )
        hash_exprs = (
            f"xxhash64(salt, (run_{part} << ((at_{k} ^ at) << 3)) >>> spare_bits) AS hash_{part}_{k}"
            for part in range(_NUM_PARTS)
            for k in range(_BATCH_SIZE)
        )
        batches_df = batches_df.selectExpr(
            *extra_cols,
            *_SIGNATURE_COLUMNS,
            *(f"at_{k}" for k in range(_BATCH_SIZE)),
            *hash_exprs,
        )

        def build_minhash_agg(hash_index: int) -> Column:
            # Rotate the hash so that each band ranks by different bits. Multiplying would incur an overflow check.
            band, part = divmod(hash_index, _NUM_PARTS)
            rotation = band * (64 // BANDS_PER_SET)
            mask = random.Random(hash_index).getrandbits(63)
            rotated_hashes = (
                f"((hash_{part}_{k} << {rotation}) | (hash_{part}_{k} >>> {-rotation % 64}))"
                for k in range(_BATCH_SIZE)
            )
            ranks = (
                f"(({bits} ^ {mask}) & {-(2**31)}L) | at_{k}"
                for k, bits in enumerate(rotated_hashes)
            )
            return expr(f"min(least({', '.join(ranks)})) AS min_{hash_index}")

        return batches_df.groupBy(*extra_cols, *_SIGNATURE_COLUMNS).agg(
            *map(build_minhash_agg, range(num_hashes))
        )


def encode_texts(texts_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its text ``length`` and ``codes``: one byte per character, packed eight per long.

    This lets n-grams be extracted with bit shifts, without allocating strings. Different non-ASCII
    characters can map to the same byte, which can only add n-gram matches.
    """
    padded = concat(lit(b" " * LEADING_BLANKS), last_bytes(col("text")), lit(b" " * 16))
    codes_sql = "transform(sequence(1, length(data) - 7, 8), at -> bigint(conv(hex(substring(data, at, 8)), 16, -10)))"
    bytes_df = texts_df.select(
        "node", F.length("text").alias("length"), padded.alias("data")
    )
    return bytes_df.selectExpr("node", "length", f"{codes_sql} AS codes")


def last_bytes(text: Column) -> Column:
    """Return the last UTF-8 byte of each character."""
    utf8_bytes = text.cast("binary")
    trailing_bytes = encode(
        regexp_replace(decode(utf8_bytes, "ISO-8859-1"), _LEADING_BYTES, ""),
        "ISO-8859-1",
    )
    return when(F.length(text) == F.length(utf8_bytes), utf8_bytes).otherwise(
        trailing_bytes
    )


def pack_extent() -> list[Column]:
    """Pack a posting's length and offsets for a shuffle: lower 16 bits in ``low``, upper bits (usually 0) in ``high``."""
    low = " | ".join(
        f"(bigint({name} & 65535) << {16 * i})"
        for i, name in enumerate(_EXTENT_COLUMNS)
    )
    high = " | ".join(
        f"(bigint({name} >> 16) << {16 * i})" for i, name in enumerate(_EXTENT_COLUMNS)
    )
    return [expr(low).alias("low"), expr(high).alias("high")]


def unpack_extent(low: str, high: str) -> Column:
    """Unpack the output of ``pack_extent`` into a struct of length and offsets."""
    fields = (
        f"(({low} >> {16 * i}) & 65535) | ((({high} >> {16 * i}) & 65535) << 16) AS {name}"
        for i, name in enumerate(_EXTENT_COLUMNS)
    )
    return struct(*map(expr, fields))


def long_at_offset(offset: str) -> str:
    """Return SQL that reads a long from ``codes`` at an arbitrary byte offset."""
    bit_offset = f"(({offset} & 7) << 3)"
    return f"coalesce((codes[{offset} >> 3] << {bit_offset}) | (codes[({offset} >> 3) + 1] >>> 1 >>> ({bit_offset} ^ 63)), 0)"


def with_values(df: DataFrame, **values: str) -> DataFrame:
    """Add columns that are evaluated once per row. A plain projection would be deferred until after a later explode."""
    return df.select(
        "*",
        inline(
            array(struct(*(expr(value).alias(name) for name, value in values.items())))
        ),
    )
