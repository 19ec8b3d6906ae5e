"""DataFrame expressions for SimHash fingerprints, pigeonhole blocking keys and edit distance checks."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    contains,
    explode,
    expr,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    log2,
    position,
    reverse,
    sequence,
    shiftright,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tripsieve.llm.gram_bands import last_bytes

BITS = 64

# Each long packs two counters, for bits i and i + 32.
_BOTH_HALVES_LSB_MASK = 1 + (1 << 32)

# Updating those counters is expensive, so each batch of features is first summed in 4-bit counters.
_BUNDLE_SIZE = 7
_NIBBLE_LSB_MASK = 0x1111_1111_1111_1111

# Larger chunks cost more but give a tighter bound on the edit distance.
_SMALL_PIECE, _LARGE_PIECE = 32, 256
_ANCHOR_LENGTH = 10
# A chunk is extended up to this length while the anchor that follows it is not found in the other string.
_EXTENDED_CHUNK_LENGTH = 128
# Probes used to find a common substring: their length, and their offsets in eighths of the string length.
_PROBE_LENGTH = 24
_PROBE_EIGHTHS = (4, 2, 6, 1, 7)


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], features: Column
) -> DataFrame:
    """Compute a SimHash ``fingerprint`` per distinct key: the bitwise majority of its feature hashes.

    A key's features must all come from one array, or from duplicates of that array. They are
    aggregated before the shuffle. Keys without features are dropped.
    """
    features_df = df.select(*keys, features.alias("features"))
    batch_starts = expr(
        f"IF(size(features) > 0, sequence(0, size(features) - 1, {_BUNDLE_SIZE}), NULL)"
    )
    hashes = [
        f"IF(at + {k} < size(features), xxhash64(features[at + {k}]), 0) AS hash_{k}"
        for k in range(_BUNDLE_SIZE)
    ]
    batches_df = features_df.withColumn("at", explode(batch_starts))
    batches_df = batches_df.selectExpr(
        *keys, f"least(size(features) - at, {_BUNDLE_SIZE}) AS features", *hashes
    )
    nibbles = (
        " + ".join(
            f"((hash_{k} >>> {bit}) & {_NIBBLE_LSB_MASK})" for k in range(_BUNDLE_SIZE)
        )
        for bit in range(4)
    )
    batches_df = batches_df.selectExpr(
        *keys,
        "features",
        *(f"{sums} AS nibbles_{bit}" for bit, sums in enumerate(nibbles)),
    )
    bit_counts = (
        f"sum((nibbles_{bit % 4} >>> {bit - bit % 4}) & {15 * _BOTH_HALVES_LSB_MASK}) AS ones_{bit}"
        for bit in range(32)
    )
    counts_df = batches_df.groupBy(*keys).agg(
        F.sum("features").alias("features"), *map(expr, bit_counts)
    )
    # With this bias added, a counter reaches 2^30 if and only if its bit is set in a majority of the hashes.
    counts_df = counts_df.withColumn(
        "handicap",
        expr(f"({(1 << 30) - 1} - features DIV 2) * {_BOTH_HALVES_LSB_MASK}"),
    )
    majority_bits = (
        expr(f"(((ones_{bit} + handicap) >> 30) & {_BOTH_HALVES_LSB_MASK}) << {bit}")
        for bit in range(BITS // 2)
    )
    return counts_df.select(
        *keys,
        reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits).alias(
            "fingerprint"
        ),
    )


def pigeonhole_keys(fingerprint: Column, blocks: int, radius: int) -> Column:
    """Return an array of blocking keys; two fingerprints share a key if at most ``radius`` blocks differ.

    By the pigeonhole principle, this holds whenever their Hamming distance is at most ``radius``.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and {BITS} at most"
        )
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(BITS * i // blocks for i in range(blocks + 1))
    ]
    key_masks = [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(block_masks, blocks - radius)
    ]
    return array(
        *(xxhash64(lit(mask), fingerprint.bitwiseAND(lit(mask))) for mask in key_masks)
    )


def within_edits(left: Column, right: Column, edits: Column) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``edits``.

    The full computation is quadratic, so it only runs on pairs that cheaper bounds cannot decide.
    """
    length_ok = F.abs(F.length(left) - F.length(right)) <= edits
    small_chunks_ok, large_chunks_ok = (
        _chunks_within_edits(left, right, edits, size)
        for size in (_SMALL_PIECE, _LARGE_PIECE)
    )
    upper_bound_ok = (
        small_chunks_ok | (F.length(left) > 8 * _LARGE_PIECE) & large_chunks_ok
    )
    exact_result = _bind_once(
        _find_common_substring(left, right),
        lambda match: _within_edits_around_match(left, right, edits, match),
    )
    lower_bound_ok = (F.length(left) < 4 * _LARGE_PIECE) | _ends_within_edits(
        left, right, edits
    )
    return length_ok & (
        upper_bound_ok
        | coalesce(
            exact_result,
            lower_bound_ok & (_bounded_levenshtein(left, right, edits) >= 0),
        )
    )


def _bounded_levenshtein(left: Column, right: Column, limit: Column) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds ``limit``."""
    return call_function("levenshtein", left, right, limit)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _find_common_substring(left: Column, right: Column) -> Column:
    """Find a possibly empty common substring; return its ``start`` and ``end`` in ``left`` and ``shift`` in ``right``."""

    def probe(eighths: Column) -> Column:
        offset = shiftright(F.length(left), 3) * eighths
        return array(
            offset, position(substring(left, offset + 1, _PROBE_LENGTH), right) - 1
        )

    def extend_match(hit: Column) -> Column:
        text_offsets = (left, hit[0]), (right, hit[1])
        chars_before = _bind_once(
            array(
                *(reverse(substring(text, 1, offset)) for text, offset in text_offsets)
            ),
            _common_prefix_length,
        )
        chars_after = _bind_once(
            array(*(substr(text, offset + 1) for text, offset in text_offsets)),
            _common_prefix_length,
        )
        start = hit[0] - chars_before
        end = hit[0] + chars_after
        shift = hit[1] - hit[0]
        return struct(start.alias("start"), end.alias("end"), shift.alias("shift"))

    hits = F.filter(
        transform(lit(list(_PROBE_EIGHTHS)), probe), lambda hit: hit[1] >= 0
    )
    return _bind_once(coalesce(get(hits, 0), lit([0, 0])), extend_match)


def _common_prefix_length(pair: Column) -> Column:
    """Return the length of the longest common prefix of the two strings in the array ``pair``."""

    def extend_prefix(length: Column, exponent: Column) -> Column:
        new_length = length + call_function("shiftleft", lit(1), exponent)
        return when(
            substring(pair[0], 1, new_length) == substring(pair[1], 1, new_length),
            new_length,
        ).otherwise(length)

    exponents = sequence(log2(F.length(pair[0]) + 1).cast("int"), lit(0))
    return least(aggregate(exponents, lit(0), extend_prefix), F.length(pair[0]))


def _within_edits_around_match(
    left: Column, right: Column, edits: Column, match: Column
) -> Column:
    """Check the edit limit exactly using the text before and after a common substring; return null if inconclusive.

    An edit affects at most one of the left string's non-overlapping n-grams. If more than ``edits`` of
    them have no match in the alignment band other than in the common substring, every alignment within
    ``edits`` must intersect that substring, and can then follow it end to end at no extra cost.
    """

    def must_intersect_match(pair: Column) -> Column:
        left_bytes = pair.ours
        right_bytes = pair.theirs
        ngram_size = pair.width
        length_diff = F.length(right_bytes) - F.length(left_bytes)

        def is_unmatched(offset: Column) -> Column:
            def occurs_in_range(start: Column, end: Column) -> Column:
                start = greatest(start, lit(0))
                return contains(
                    substring(right_bytes, start + 1, end - start),
                    substring(left_bytes, offset + 1, ngram_size),
                )

            first, last = (
                offset + shiftright(bound, 1)
                for bound in (length_diff - pair.edits, length_diff + pair.edits)
            )
            aligned = offset + match.shift
            is_inside = (offset >= match.start) & (offset + ngram_size <= match.end)
            return ~(
                occurs_in_range(first, aligned + ngram_size - is_inside.cast("int"))
                | occurs_in_range(aligned + 1, last + ngram_size)
            )

        unmatched = F.filter(
            sequence(lit(0), F.length(left_bytes) - ngram_size, ngram_size),
            is_unmatched,
        )
        return when(F.length(left_bytes) >= ngram_size, F.size(unmatched) > pair.edits)

    # Use a third more n-grams than edits, since some match by chance.
    ngram_size = greatest((0.75 * F.length(left) / (edits + 1)).cast("int"), lit(1))
    fields = {
        "ours": last_bytes(left),
        "theirs": last_bytes(right),
        "width": ngram_size,
        "edits": edits,
    }
    pair = struct(*(value.alias(name) for name, value in fields.items()))
    text_shifts = (left, 0), (right, match.shift)
    prefixes = (substring(text, 1, match.start + shift) for text, shift in text_shifts)
    suffixes = [substr(text, match.end + shift + 1) for text, shift in text_shifts]
    within_limit = _bind_once(
        _bounded_levenshtein(*prefixes, edits),
        lambda cost: (cost >= 0) & (_bounded_levenshtein(*suffixes, edits - cost) >= 0),
    )
    return when(
        _bind_once(pair, must_intersect_match), (match.end > match.start) & within_limit
    )


def _ends_within_edits(left: Column, right: Column, edits: Column) -> Column:
    """Check a lower bound on the edit distance using the strings' prefixes and suffixes.

    Trimming the same number of characters from the same end of both strings never increases their distance.
    """
    trim_length = greatest(least(F.length(left), F.length(right)) - 2 * edits, lit(0))
    prefixes = (
        substring(text, 1, F.length(text) - trim_length) for text in (left, right)
    )
    suffixes = (substr(text, trim_length + 1) for text in (left, right))
    return (_bounded_levenshtein(*suffixes, edits) >= 0) & (
        _bounded_levenshtein(*prefixes, edits) >= 0
    )


def _chunks_within_edits(
    left: Column, right: Column, edits: Column, piece: int
) -> Column:
    """Check an upper bound on the edit distance: the sum of distances between aligned chunks.

    The shorter string is split into chunks of ``piece`` characters, each aligned by the anchor text that
    follows it. Chunks of the longer string may grow by the remaining length difference (``surplus``), so
    the alignment can recover after an insertion. Guessing a boundary would add edits, so a chunk whose
    anchor is not found is carried over (``held``) into the next one.
    """

    def process_chunk(state: Column, _: Column) -> Column:
        # Keep the remaining suffixes in the state, because seeking to a string offset takes linear time.
        short_length = state.held + piece
        anchor, aligned_text = (
            substring(suffix, short_length + 1, _ANCHOR_LENGTH)
            for suffix in (state.short, state.long)
        )
        search_window = substring(
            state.long, 1, short_length + 3 * piece + greatest(state.surplus, lit(0))
        )
        # Try the expected position first, since the first match can be the wrong one in repetitive text.
        anchor_pos = when(anchor == aligned_text, short_length + 1).otherwise(
            position(anchor, search_window)
        )

        def split_at(anchor_pos: Column) -> Column:
            long_length = when(anchor_pos > 1, anchor_pos - 1).otherwise(short_length)
            short_chunk = substring(state.short, 1, short_length)
            long_chunk = substring(state.long, 1, long_length)
            cost = when(short_chunk == long_chunk, 0).otherwise(
                levenshtein(short_chunk, long_chunk)
            )
            suffixes = substr(state.short, short_length + 1), substr(
                state.long, long_length + 1
            )
            next_state = make_state(
                *suffixes,
                state.surplus + short_length - long_length,
                state.spare - cost,
            )
            return when(
                (anchor_pos > 1) | (short_length >= _EXTENDED_CHUNK_LENGTH), next_state
            ).otherwise(state.withField("held", short_length))

        return when(state.spare < 0, state).otherwise(_bind_once(anchor_pos, split_at))

    def make_state(*values: Column) -> Column:
        fields = (
            value.alias(name)
            for value, name in zip(values, ("short", "long", "surplus", "spare"))
        )
        return struct(*fields, lit(0).alias("held"))

    length_diff = F.length(right) - F.length(left)
    initial_state = when(length_diff >= 0, make_state(left, right, length_diff, edits))
    initial_state = initial_state.otherwise(
        make_state(right, left, -length_diff, edits)
    )
    chunk_starts = sequence(lit(0), least(F.length(left), F.length(right)), lit(piece))
    return aggregate(
        chunk_starts,
        initial_state,
        process_chunk,
        lambda state: (state.spare >= 0)
        & (_bounded_levenshtein(state.short, state.long, state.spare) >= 0),
    )
