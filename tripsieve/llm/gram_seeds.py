"""Candidate generation for edit similarity using sampled pairs of character n-grams, in native DataFrame functions.

A seed pairs an anchor n-gram with a partner n-gram from an adjacent segment. Anchors are sampled by
their hash and partners by the hash of both (after Christiani and Pagh, "Set Similarity Search Beyond
MinHash", 2017). Unlike a MinHash, a seed cannot be displaced by the new n-grams that edits introduce,
so the same recall needs far fewer postings.

Sampling rates are derived from text length, so a repetitive text gets too few distinct seeds and
also needs ``GramBands``. Such texts are detected from their sketches.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, from_json, lit

from tripsieve.llm.gram_bands import LEADING_BLANKS, long_at_offset, with_values

# Seeds are sampled in sets, one per salt. The postings of one set are roughly the same size as lines of prose.
_NUM_SETS = 8
_SEGMENT_LENGTH = 24
# N-grams fill a long in texts of 2^8 characters or more. In shorter texts, random edits could alter every n-gram that wide.
_MAX_WIDTH = 8
# Oversample, because seeds overlap and some intact seeds fall into different cells or fail ``may_match``.
_SAFETY_FACTOR = 1.75

_SKETCH_LONGS = 12
_SKETCH_BITS = 64 * _SKETCH_LONGS
_SKETCH_GRAMS = 320
# A text is considered repetitive if its fraction of distinct n-grams is below this ratio.
_MIN_DISTINCT_RATIO = 0.75

# A context packs six bits from each of eight characters, with the anchor-to-partner gap in the upper bits.
_GAP_SHIFT = 48
_CHARACTER_MASK = sum(1 << bit for bit in range(0, _GAP_SHIFT, 6))
# N-grams include one character of padding at either end of a text.
_FIRST_OFFSET = LEADING_BLANKS - 1


class GramSeeds:
    """Seeds that find a pair at ``percent`` edit similarity with a probability of about ``recall``.

    The estimate assumes single-character edits at random positions. Clustered edits, such as changed
    words, leave more n-grams intact and give higher recall; evenly spaced edits leave fewer.
    """

    details = ("place", "context")

    def __init__(self, percent: int, recall: float) -> None:
        if not (0 < percent <= 100 and 0 < recall < 1):
            raise ValueError("percent must lie in (0, 100] and recall in (0, 1)")
        self.percent = percent
        self.salts = range(_NUM_SETS)
        # At this width about a quarter of the n-grams stay intact.
        self.width = max(1, min(120 // max(100 - percent, 1), _MAX_WIDTH))
        # Texts only collide within the same length and position cells, which span four times the maximum shift from edits.
        self._octaves = max(1, 4 * math.log2(100 / percent))
        self._cells = max(1, min(60 // max(100 - percent, 1), 4))
        # Target for the expected number of anchors per set that stay intact along with one of their partners.
        self._hits = -math.log1p(-recall) * _SAFETY_FACTOR / _NUM_SETS
        intact_prob = (percent / 100) ** self.width
        self._anchors = math.ceil(3 * self._hits / min(intact_prob, 0.3))
        self.set_postings = math.ceil(
            -math.log1p(-self._hits / self._anchors / intact_prob)
            * self._anchors
            / intact_prob
        )

    def postings(self, encoded_df: DataFrame, salts: Sequence[int]) -> DataFrame:
        """Expand ``encode_texts`` output to one row per text and seed, with its ``key``, ``details`` and any passthrough columns."""
        cell_offset = f"((salt + 0.5D) / {_NUM_SETS})"
        texts_df = encoded_df.withColumn("salt", explode(lit(list(salts))))
        texts_df = with_values(
            texts_df,
            cell=f"coalesce(floor(log2(length) / {self._octaves}D + {cell_offset}), 0)",
        )
        cell_log_length = f"least((cell + 0.5D - {cell_offset}) * {self._octaves}D, 8)"
        texts_df = with_values(
            texts_df, width=f"greatest(int({self.width} * {cell_log_length} / 8), 1)"
        )
        texts_df = with_values(
            texts_df,
            grams="greatest(length - width + 3, 1)",
            spare_bits="64 - 8 * width",
            whole=f"pow({self.percent / 100}D, width)",
            mask="xxhash64(salt, cell)",
        )
        num_seeds = (
            f"-log1p(-{self._hits / self._anchors}D / whole) * {self._anchors} / whole"
        )
        # In a short text the segment is truncated, and about two fifths of its n-grams overlap the anchor.
        num_partners = f"least(0.6D * grams, {_SEGMENT_LENGTH})"
        texts_df = with_values(
            texts_df,
            anchor_limit=_hash_threshold(f"{self._anchors} / grams"),
            partner_limit=_hash_threshold(
                f"{num_seeds} / least(grams, {self._anchors}) / {num_partners}"
            ),
            last=f"grams + {_FIRST_OFFSET - 1}",
        )

        anchors_df = _explode_gram_blocks(texts_df)
        anchors_df = anchors_df.withColumn(
            "byte",
            _explode_set_bits(_sample_mask("mask", "high", "low", "anchor_limit")),
        )
        anchors_df = _with_columns(anchors_df, at="(bundle << 3) | byte").filter(
            f"at BETWEEN {_FIRST_OFFSET} AND last"
        )
        segment_start = f"IF(at < length >> 1, least(at + width, last - {_SEGMENT_LENGTH - 1}), at - width - {_SEGMENT_LENGTH - 1})"
        anchors_df = with_values(
            anchors_df,
            anchor=_gram_hash("mask", long_at_offset("at")),
            stretch=f"greatest({segment_start}, {_FIRST_OFFSET})",
        )

        pairs_df = anchors_df.withColumn(
            "step", explode(lit(list(range(0, _SEGMENT_LENGTH, 8))))
        )
        pairs_df = _with_columns(
            pairs_df,
            start=_clamp_offset("stretch + step"),
            next=_clamp_offset("stretch + step + 8"),
        )
        pairs_df = _with_columns(
            pairs_df, near=long_at_offset("start"), far=long_at_offset("next")
        )
        pairs_df = pairs_df.withColumn(
            "further",
            _explode_set_bits(_sample_mask("anchor", "near", "far", "partner_limit")),
        )
        pairs_df = _with_columns(pairs_df, to="stretch + step + further")
        pairs_df = pairs_df.filter(
            f"to <= last AND (abs(to - at) >= width OR length < {_SEGMENT_LENGTH})"
        )

        context_offsets = ("at - 2", "at + width", "to - 2", "to + width")
        pairs_df = with_values(
            pairs_df,
            **{
                f"beside_{i}": _clamp_offset(offset)
                for i, offset in enumerate(context_offsets)
            },
        )
        windows = {
            f"run_{i}": long_at_offset(f"beside_{i}")
            for i in range(len(context_offsets))
        }
        context_bits = (
            f"(((({window} >> 50) & {63 << 6}) | (({window} >> 48) & 63)) << {12 * i})"
            for i, window in enumerate(windows)
        )
        pairs_df = with_values(
            _with_columns(
                pairs_df, seed=_gram_hash("anchor", long_at_offset("to")), **windows
            ),
            key=f"seed ^ {_stochastic_round(self._place('at'), 'seed')}",
            context=f"(bigint(to - at) << {_GAP_SHIFT}) | {' | '.join(context_bits)}",
        )
        extra_cols = (
            name for name in encoded_df.columns if name not in ("length", "codes")
        )
        return pairs_df.selectExpr(
            *extra_cols, "key", "(bigint(length) << 32) | at AS place", "context"
        )

    def may_match(self, left: str, right: str) -> Column:
        """Check whether the ``details`` of two postings for the same seed are consistent with the edit budget.

        The budget must cover the differences in anchor offset and text length. Only a few edits may
        fall between anchor and partner, or on the eight characters adjacent to them.
        """
        left_length = f"({left}.place >> 32)"
        right_length = f"({right}.place >> 32)"
        shift = f"(({left}.place & {2**32 - 1}) - ({right}.place & {2**32 - 1}))"
        min_edits = f"abs({shift}) + abs({left_length} - {right_length} - {shift})"
        # The sixth bit of each character receives the carry from the lower five.
        context_diff = f"({left}.context ^ {right}.context)"
        low_bits_mask = 31 * _CHARACTER_MASK
        num_mismatches = f"bit_count(((({context_diff} & {low_bits_mask}) + {low_bits_mask}) | {context_diff}) & {32 * _CHARACTER_MASK})"
        gap_diff = (
            f"({left}.context >> {_GAP_SHIFT}) - ({right}.context >> {_GAP_SHIFT})"
        )
        max_edit_percent = 100 - self.percent
        return expr(
            f"100 * ({min_edits}) <= greatest({left_length}, {right_length}) * {max_edit_percent}"
            f" AND abs({gap_diff}) <= {math.ceil(_SEGMENT_LENGTH * max_edit_percent / 100)}"
            f" AND {num_mismatches} <= {2 + max_edit_percent // 6}"
        )

    def sketches(self, encoded_df: DataFrame) -> DataFrame:
        """Build a bitmap sketch of sampled (n-gram, cell) pairs per ``node``, flagging repetitive texts in ``repeats``.

        Input bucketed by ``node`` is processed without a shuffle.
        """
        # Longer texts share more n-grams by chance, so they use wider ones. The width is rounded stochastically per n-gram.
        texts_df = with_values(
            encoded_df,
            width=f"int({self._sketch_width('length')} * 256)",
            gram_limit=_hash_threshold(f"{_SKETCH_GRAMS} / length"),
        )
        blocks_df = with_values(
            _explode_gram_blocks(texts_df),
            cell=self._place("(bundle << 3)"),
            left="length - (bundle << 3)",
        )
        grams_df = blocks_df.selectExpr(
            "*", *(f"{_byte_window('high', 'low', k)} AS run_{k}" for k in range(8))
        )
        prefix_shift = 64 - 8 * min(self.width, 2)
        grams_df = grams_df.selectExpr(
            "*",
            *(f"xxhash64(run_{k} >>> {prefix_shift}) AS draw_{k}" for k in range(8)),
        )

        def build_hash_expr(k: int) -> str:
            gram = f"run_{k} & ~(-1L >>> ({_stochastic_round('width', f'(draw_{k} >> 8)')} << 3))"
            return f"xxhash64(({gram}) | {_stochastic_round('cell', f'draw_{k}')}) AS hash_{k}"

        grams_df = grams_df.selectExpr(
            "node", "length", "gram_limit", "left", *map(build_hash_expr, range(8))
        )
        is_sampled = [
            f"bigint(hash_{k} < gram_limit) & bigint(left > {k - _FIRST_OFFSET})"
            for k in range(8)
        ]
        bit_exprs = (
            f"({is_sampled[k]}) << int(hash_{k} & 63) AS bit_{k}" for k in range(8)
        )
        slot_exprs = (
            f"1L << int((((hash_{k} >> 8) & 65535) * {_SKETCH_LONGS}) >> 16) AS slot_{k}"
            for k in range(8)
        )
        grams_df = grams_df.selectExpr("node", "length", *bit_exprs, *slot_exprs)
        bitmap_aggs = (
            f"bit_or({' | '.join(f'(bit_{k} & (slot_{k} << {63 - i} >> 63))' for k in range(8))}) AS col{i}"
            for i in range(_SKETCH_LONGS)
        )
        bitmaps_df = (
            grams_df.groupBy("node", "length")
            .agg(*map(expr, bitmap_aggs))
            .alias("sketch")
        )
        # Precompute the bit count. Recounting per pair would make the join's generated code too large for the JVM to compile.
        bitmaps_df = _with_columns(bitmaps_df, bits=_count_common_bits("sketch"))
        approx_distinct = f"-log1p(-bits / {_SKETCH_BITS + 1}) * {_SKETCH_BITS}"
        return bitmaps_df.selectExpr(
            "*",
            f"{approx_distinct} < {_MIN_DISTINCT_RATIO}D * least(length, {_SKETCH_GRAMS}) AS repeats",
        )

    def are_alike(self, left: str, right: str) -> Column:
        """Check whether the above-chance overlap of two ``sketches`` rows is at least half that of a pair at the threshold.

        Sketches are unreliable for repetitive texts, so two repetitive texts always pass.
        """
        left_bits = f"{left}.bits"
        right_bits = f"{right}.bits"
        chance_overlap = f"{left_bits} * {right_bits} / {_SKETCH_BITS}"
        intact_prob = f"pow({self.percent / 100}D, {self._sketch_width(f'greatest({left}.length, {right}.length)')})"
        min_overlap = f"floor({chance_overlap} + {intact_prob} / 2 * (least({left_bits}, {right_bits}) - {chance_overlap}))"
        return expr(
            f"{left}.repeats AND {right}.repeats OR {_count_common_bits(left, right)} >= {min_overlap}"
        )

    def likeness(self, left: str, right: str) -> Column:
        """Return the fraction of the denser sketch's set bits that are also set in the other sketch."""
        return expr(
            f"({_count_common_bits(left, right)}) / greatest({left}.bits, {right}.bits, 1)"
        )

    def _sketch_width(self, length: str) -> str:
        return (
            f"greatest({self.width / _MAX_WIDTH}D * least(0.6D * log2({length}), 7), 1)"
        )

    def _place(self, offset: str) -> str:
        """Return SQL for a byte's position in its text, in 256ths of a cell. Short texts occupy only the middle cells."""
        relative_position = f"({offset} - length / 2) / greatest(length, {_SEGMENT_LENGTH * self._cells}) + 0.5D"
        return f"coalesce(int(({relative_position}) * {256 * self._cells}), 0)"


def _with_columns(df: DataFrame, **values: str) -> DataFrame:
    """Add columns consumed by the very next step, avoiding the per-row array and struct that ``with_values`` allocates."""
    return df.selectExpr("*", *(f"{value} AS {name}" for name, value in values.items()))


def _explode_gram_blocks(texts_df: DataFrame) -> DataFrame:
    """Return one row per block (``bundle``) of eight n-grams, which start in the long ``high`` and may extend into ``low``."""
    blocks_df = texts_df.withColumn(
        "bundle", expr("explode(sequence(0, size(codes) - 2))")
    )
    return _with_columns(
        blocks_df,
        high="coalesce(codes[bundle], 0)",
        low="coalesce(codes[bundle + 1], 0)",
    )


def _byte_window(high: str, low: str, offset: int) -> str:
    """Return SQL for the eight-byte window over two longs that starts at byte ``offset`` of ``high``."""
    return (
        f"(({high} << {8 * offset}) | ({low} >>> {64 - 8 * offset}))"
        if offset
        else high
    )


def _gram_hash(salt: str, window: str) -> str:
    """Return SQL that hashes the n-gram at the start of a byte window."""
    return f"xxhash64({salt} ^ ({window} >>> spare_bits))"


def _sample_mask(salt: str, high: str, low: str, threshold: str) -> str:
    """Return SQL for a bitmask marking which of the eight n-grams in two longs are sampled."""
    return " | ".join(
        f"(int({_gram_hash(salt, _byte_window(high, low, offset))} < {threshold}) << {offset})"
        for offset in range(8)
    )


def _explode_set_bits(mask: str) -> Column:
    """Explode an 8-bit mask into one row per set bit, holding the bit's index."""
    lookup_table = [
        [bit for bit in range(8) if value >> bit & 1] for value in range(256)
    ]
    # As a JSON literal, the lookup table is one query plan node instead of over a thousand.
    return explode(
        from_json(lit(json.dumps(lookup_table)), "array<array<int>>")[expr(mask)]
    )


def _hash_threshold(rate: str) -> str:
    """Return SQL for the long below which a fraction ``rate`` of all hashes fall."""
    return f"coalesce(bigint((least({rate}, 1) - 0.5D) * {2**32 - 1}) << 32, 0)"


def _stochastic_round(fixed_point: str, hash_value: str) -> str:
    """Return SQL that rounds a value in 256ths up or down based on a hash. Nearby values usually round to the same integer."""
    return f"(({fixed_point} + int({hash_value} & 255)) >> 8)"


def _clamp_offset(offset: str) -> str:
    """Return SQL that caps an offset into ``codes`` at the start of the trailing padding."""
    return f"least({offset}, length + {LEADING_BLANKS})"


def _count_common_bits(*sketches: str) -> str:
    """Return SQL that counts the bits set in all of the given sketches."""
    intersections = (
        " & ".join(f"{sketch}.col{i}" for sketch in sketches)
        for i in range(_SKETCH_LONGS)
    )
    return " + ".join(f"bit_count({bits})" for bits in intersections)
