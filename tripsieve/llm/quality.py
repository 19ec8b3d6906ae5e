"""Learn text quality from trusted documents and unlabelled ones, using positive-unlabelled (PU) learning.

Each text is encoded as a profile: the bin indices of a few text statistics. The number of possible
profiles is fixed, so profile counts are a bounded sufficient statistic for any corpus, and training
minimises the risk over all documents rather than over a sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_if, exp, floor, lit

from tripsieve.llm import positive_unlabelled
from tripsieve.llm.documents import text_or_empty
from tripsieve.llm.words import Words, between, is_space, segment_sums, iter_text_slices
from tripsieve.sources import scratch

# Bin edges per statistic. No statistic uses a word list, so they apply to any whitespace-delimited language.
BIN_EDGES = {
    "words": (8, 32, 128, 1024),
    "bytes_per_word": (3, 4.5, 7.5, 12),
    "capital_share": (0.002, 0.1, 0.3, 0.6),
    "digit_share": (0.01, 0.05, 0.15, 0.4),
    "symbol_share": (0.01, 0.04, 0.1, 0.25),
    "stops_per_word": (0.01, 0.04, 0.3, 0.8),
    "letterless_word_share": (0.02, 0.1, 0.25, 0.6),
    "repeated_trigram_share": (0.1, 0.3, 0.55, 0.8),
}
NUM_BINS = 5

_PLACE_VALUES = NUM_BINS ** np.arange(len(BIN_EDGES))
_SENTENCE_TERMINATORS = b".!?"
_PROSE_PUNCTUATION = b".,:;?'\"()-"


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with one weight per statistic and bin, plus the class prior it was fitted with."""

    weights: dict[str, list[float]]
    bias: float
    prior: float

    def score(self, profiles: Column) -> Column:
        """Return the probability that a text with the given profile is high quality."""
        logit = lit(self.bias)
        for name, place_value in zip(BIN_EDGES, _PLACE_VALUES.tolist()):
            logit += lit(self.weights[name])[floor(profiles / place_value) % NUM_BINS]
        return 1 / (1 + exp(-logit))


def encode_text_profile(text: str | Column) -> Column:
    """Encode the binned statistics of a full text as a single integer. Null text is treated as empty."""

    @arrow_udf("int")
    def text_profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                stats = compute_text_statistics(texts[row_slice])
                bins = [
                    np.searchsorted(edges, stats[name], "right")
                    for name, edges in BIN_EDGES.items()
                ]
                yield pa.array(_PLACE_VALUES @ bins, pa.int32())

    return text_profile(text_or_empty(text))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the statistics listed in ``BIN_EDGES``. Non-ASCII bytes count as uncased letters."""
    words = Words(texts)
    data = words.data
    word_counts = np.diff(words.firsts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.bounds)

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def is_one_of(chars: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(chars)).take(data)

    is_cased = between(data | 0x20, "a", "z")
    is_digit = between(data, "0", "9")
    is_nonspace = ~is_space(data)
    is_letter = is_cased | (data >= 0x80)
    nonspace_counts = count_bytes(is_nonspace)
    is_letterless = ~segment_sums(is_letter, np.append(words.starts, len(data)), bool)
    trigram_counts = np.maximum(word_counts - 2, word_counts > 0)
    return {
        "words": word_counts,
        "bytes_per_word": ratio(nonspace_counts, word_counts),
        "capital_share": ratio(
            count_bytes(between(data, "A", "Z")), count_bytes(is_cased)
        ),
        "digit_share": ratio(count_bytes(is_digit), nonspace_counts),
        "symbol_share": ratio(
            count_bytes(
                is_nonspace & ~(is_letter | is_digit | is_one_of(_PROSE_PUNCTUATION))
            ),
            nonspace_counts,
        ),
        "stops_per_word": ratio(
            count_bytes(is_one_of(_SENTENCE_TERMINATORS)), word_counts
        ),
        "letterless_word_share": ratio(
            segment_sums(is_letterless, words.firsts), word_counts
        ),
        "repeated_trigram_share": ratio(
            trigram_counts - np.diff(words.shingle_sets(3)[1]), trigram_counts
        ),
    }


def fit(
    trusted_df: DataFrame, unlabelled_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a quality model on two DataFrames with a ``profile`` column.

    ``prior`` is the fraction of unlabelled rows that are high quality, and is estimated if omitted.
    If either DataFrame is empty, the model scores every text 0.5.
    """
    combined_df = trusted_df.select("profile", lit(True).alias("trusted")).union(
        unlabelled_df.select("profile", lit(False))
    )
    counts_df = combined_df.groupBy("profile").agg(
        count_if("trusted"), count_if(~col("trusted"))
    )
    profiles, positive_counts, unlabelled_counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("profile").columns
    )
    if not (positive_counts.any() and unlabelled_counts.any()):
        return QualityModel(
            dict.fromkeys(BIN_EDGES, [0.0] * NUM_BINS),
            0.0,
            0.5 if prior is None else prior,
        )
    features = profiles[:, None] // _PLACE_VALUES % NUM_BINS + NUM_BINS * np.arange(
        len(BIN_EDGES)
    )
    example_counts = positive_unlabelled.ExampleCounts(
        features, NUM_BINS * len(BIN_EDGES), positive_counts, unlabelled_counts
    )
    prior = (
        positive_unlabelled.estimate_prior(example_counts) if prior is None else prior
    )
    weights, bias = positive_unlabelled.minimise_risk(example_counts, prior)
    return QualityModel(
        dict(zip(BIN_EDGES, weights.reshape(-1, NUM_BINS).tolist())), bias, prior
    )


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and ``score`` of every row, training on all rows with ``trusted_ids`` as positives.

    Scores depend only on the text, so identical texts get identical scores. Null text is treated as
    empty, and long texts are not truncated. Rows with null or duplicate ids are scored normally; null,
    duplicate and unknown trusted ids have no effect. Other columns are ignored, and empty input
    returns an empty result.
    """
    model, profiles_df = _fit_quality_model(docs, trusted_ids, prior, id_col, text_col)
    return profiles_df.select(
        col("id").alias(id_col), model.score(col("profile")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_quality`` scores at least 0.5, with all columns unchanged."""
    model, _ = _fit_quality_model(docs, trusted_ids, prior, id_col, text_col)
    return docs.filter(model.score(encode_text_profile(text_col)) >= 0.5)


def _fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None,
    id_col: str,
    text_col: str,
) -> tuple[QualityModel, DataFrame]:
    profiles_df = scratch.stored(
        docs.select(
            col(id_col).alias("id"), encode_text_profile(text_col).alias("profile")
        )
    )
    trusted_df = profiles_df.join(
        trusted_ids.select(col(id_col).alias("id")), "id", "left_semi"
    )
    return fit(trusted_df, profiles_df, prior), profiles_df
