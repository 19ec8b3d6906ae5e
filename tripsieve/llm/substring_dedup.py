"""Remove near-duplicate paragraphs and exact duplicate passages from the documents in a corpus."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    struct,
)

from tripsieve.llm.collisions import Postings, find_colliding_postings
from tripsieve.llm.documents import DOC_KEY_COLUMNS, wrap_documents, unwrap_documents
from tripsieve.llm.passages import (
    estimate_signature_count,
    document_item_id,
    find_repeated_passages,
    window_signatures,
)
from tripsieve.llm.spans import replace_spans, merge_spans
from tripsieve.llm.tiles import find_similarity_components, with_representatives
from tripsieve.llm.words import (
    Words,
    mix64,
    segment_sums,
    slice_batches,
    iter_text_slices,
)
from tripsieve.llm.workspace import Workspace, workspace

_CONTENT_COLS = ["digest", "witness"]
_SPAN_COLS = [*DOC_KEY_COLUMNS, "start", "end"]
# A paragraph's index and word range within its document, and the hashes of its first and last words.
_METADATA_COLS = ["number", "first_word", "end_word", "head", "tail"]
_PARAGRAPH_SCHEMA = ", ".join(
    f"{name} long" for name in (*_SPAN_COLS, *_METADATA_COLS, *_CONTENT_COLS)
)

_MATRIX_CELLS = 1 << 22


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    threshold: float = 0.75,
    recall: float = 0.995,
    max_hashes: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate paragraphs and passages of at least ``min_words`` words, keeping the first occurrence.

    Each line is a paragraph. Paragraphs that share a MinHash LSH band (see ``tune_bands``) are
    candidates, and match if the exact Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. In each connected component, all paragraphs except the one with the smallest id and
    position are duplicates, regardless of length. Consecutive duplicates are removed if they total at
    least ``min_words`` words, so an isolated short duplicate is kept. Edited lines between or next to
    duplicates are removed with them if the whole passage meets both ``min_words`` and the similarity
    threshold against its source.

    A passage that is embedded in a paragraph or spans several barely affects paragraph similarity,
    so runs of ``min_words`` words that appear verbatim earlier in the same document, or in one with
    a smaller id, are also removed. A self-overlapping repeat is reduced to its first period.
    Word comparison ignores ASCII case, and whitespace around removed spans is preserved.

    Returns every row with its deduplicated text and a ``removed`` column of spans, given as code point
    offsets into the original text. An existing ``removed`` column is overwritten; other columns are
    preserved. Null, empty and short texts are unchanged, and long texts are processed in full. Null ids
    sort last, and texts with the same id are ordered by hash. Duplicate rows count as one document and
    get the same result. Empty input produces empty output.
    """
    if min_words < 1 or width < 1:
        raise ValueError("min_words and width must be positive")
    num_bands, rows_per_band = tune_bands(threshold, recall, max_hashes)
    wrapped_docs = wrap_documents(docs, id_col, text_col)
    with workspace(docs.sparkSession) as work:
        extract_metadata = partial(_extract_paragraph_metadata, width)
        paragraphs, stats = work.measure(
            wrapped_docs.select(*DOC_KEY_COLUMNS, "text").mapInArrow(
                extract_metadata, _PARAGRAPH_SCHEMA
            )
        )
        total_bytes = wrapped_docs.agg(F.sum(octet_length("text"))).first()[0] or 0

        def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
            for batch in slice_batches(batches):
                words = Words(batch["text"])
                yield _paragraph_bands(words, width, num_bands, rows_per_band)
                yield from window_signatures(words, batch["item"].to_numpy(), min_words)

        expected_postings = stats["rows"] * num_bands + estimate_signature_count(
            min_words, total_bytes
        )
        collisions = work.store(
            find_colliding_postings(
                wrapped_docs.select(document_item_id(), "text"),
                generate_postings,
                expected_postings,
            )
        )
        exact_spans = find_repeated_passages(
            work, wrapped_docs, collisions, min_words, total_bytes
        )
        with work.brief() as temp_work:
            duplicates = work.store(
                _find_duplicate_paragraphs(
                    temp_work, wrapped_docs, paragraphs, collisions, width, threshold
                )
            )
        similar_spans = _filter_similar_passages(
            work,
            wrapped_docs,
            _find_candidate_passages(work, paragraphs, duplicates, min_words),
            width,
            threshold,
        )
        spans = (
            _filter_long_runs(duplicates, min_words)
            .unionByName(similar_spans)
            .unionByName(exact_spans)
        )
        edited_docs = replace_spans(wrapped_docs, work.gathered(merge_spans(spans)), "")
    removed_spans = coalesce("cuts", array())
    return unwrap_documents(
        edited_docs,
        {text_col: coalesce("edited", col("row")[text_col]), "removed": removed_spans},
    )


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH (bands, rows per band) that achieves ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        num_bands = (
            1
            if threshold == 1
            else math.log(1 - recall)
            / math.log1p(-max(threshold**rows_per_band, 1e-12))
        )
        if math.ceil(num_bands) * rows_per_band <= max_hashes:
            return math.ceil(num_bands), rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
    )


def _find_paragraph_bounds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) word indices of each paragraph."""
    boundaries = np.union1d(
        words.firsts,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    return boundaries[:-1], boundaries[1:]


def _paragraph_bands(
    words: Words, width: int, num_bands: int, rows_per_band: int
) -> Postings:
    """Compute LSH band keys per paragraph digest. They can be larger than the text, so they are never persisted."""
    multipliers = (
        np.random.default_rng(0).integers(
            0, 1 << 32, (num_bands, rows_per_band), np.uint32
        )
        | 1
    )
    starts, ends = _find_paragraph_bounds(words)
    digests, unique_indices = np.unique(
        words.hash_runs(starts, ends), return_index=True
    )
    shingles, bounds = words.shingles(
        width, starts[unique_indices], ends[unique_indices]
    )
    shingles32 = shingles.astype(np.uint32)
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) << np.uint64(32), (len(digests), 1)
    )
    for row in multipliers.T:
        keys = mix64(
            keys
            + np.column_stack(
                [
                    np.minimum.reduceat(shingles32 * multiplier, bounds[:-1])
                    for multiplier in row
                ]
            )
        )
    return {"key": keys.ravel(), "item": np.repeat(digests, num_bands)}


def _extract_paragraph_metadata(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        starts, ends = _find_paragraph_bounds(words)
        doc_indices = words.text_of(starts)
        shingles, bounds = words.shingles(width, starts, ends)
        yield pa.record_batch(
            [
                *(batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS),
                *words.character_spans(starts, ends),
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices),
                *(
                    word_indices - words.firsts[doc_indices]
                    for word_indices in (starts, ends)
                ),
                *(
                    words.hash_runs(word_indices, word_indices + 1).view(np.int64)
                    for word_indices in (starts, ends - 1)
                ),
                words.hash_runs(starts, ends).view(np.int64),
                segment_sums(shingles, bounds, np.uint64).view(np.int64),
            ],
            [*_SPAN_COLS, *_METADATA_COLS, *_CONTENT_COLS],
        )


def _find_duplicate_paragraphs(
    work: Workspace,
    docs: DataFrame,
    paragraphs: DataFrame,
    collisions: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Return all but the first paragraph of each component. Exact duplicates are collapsed before the join."""
    paragraphs = paragraphs.withColumn("place", struct(*_SPAN_COLS))
    items = paragraphs.groupBy(*_CONTENT_COLS).agg(
        count("*").alias("copies"), F.min("place").alias("first")
    )
    items = work.store(items.withColumn("item", monotonically_increasing_id()))
    postings = (
        collisions.selectExpr("key", "item AS digest")
        .join(items.select("digest", "item"), "digest")
        .distinct()
    )
    postings = work.store(postings.select("key", "item"))
    candidates = items.join(postings.select("item").distinct(), "item").select(
        "item", "copies", "first.*"
    )
    shingled_items = _join_document_texts(work, docs, candidates).select(
        "item",
        "copies",
        struct(*_SPAN_COLS).alias("first"),
        _shingles(_span_text(), width).alias("values"),
    )
    components = find_similarity_components(
        work,
        postings,
        shingled_items,
        partial(_are_similar, threshold),
        partial(_in_core, threshold),
    )
    duplicates = with_representatives(
        work, paragraphs, items, components, _CONTENT_COLS
    ).filter("place != leader")
    return duplicates.select(
        *_SPAN_COLS, "number", "first_word", "end_word", "leader"
    ).distinct()


def _join_document_texts(
    work: Workspace, docs: DataFrame, spans: DataFrame
) -> DataFrame:
    """Join spans to their documents. The distinct keys are fewer, so a semi-join can often filter before a shuffle."""
    spans = work.lookup(spans)
    return docs.join(
        work.lookup(spans.select(*DOC_KEY_COLUMNS).distinct()),
        DOC_KEY_COLUMNS,
        "left_semi",
    ).join(spans, DOC_KEY_COLUMNS)


def _filter_long_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of duplicate paragraphs in consecutive runs totalling at least ``min_words`` words."""
    run_id = col("number") - row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("number")
    )
    word_count = F.sum(col("end_word") - col("first_word")).over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "run")
    )
    return (
        duplicates.withColumn("run", run_id)
        .withColumn("words", word_count)
        .filter(col("words") >= min_words)
        .select(*_SPAN_COLS)
    )


def _find_candidate_passages(
    work: Workspace, paragraphs: DataFrame, duplicates: DataFrame, min_words: int
) -> DataFrame:
    """Return candidate span pairs: a partly duplicated passage (``copy``) and its earlier ``source``.

    A single edit can drop a short line below the threshold while the surrounding passage still matches.
    Duplicate paragraphs at the same offset from their representatives are therefore chained across gaps
    of fewer than ``min_words`` words. Each chain is extended by one line on either side if that line
    shares its first or last word with the corresponding source line.
    """
    metadata = paragraphs.select(*_SPAN_COLS, *_METADATA_COLS)
    representatives = metadata.select(
        struct(*_SPAN_COLS).alias("leader"), col("number").alias("leading")
    ).distinct()
    anchors = duplicates.join(representatives, "leader").selectExpr(
        "*",
        "leader.doc AS source_doc",
        "leader.version AS source_version",
        "number - leading AS shift",
    )
    alignment_keys = [*DOC_KEY_COLUMNS, "source_doc", "source_version", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("number")
    anchors = anchors.withColumn(
        "opens", col("first_word") - lag("end_word").over(window) >= min_words
    )
    chains = anchors.withColumn("chain", count_if("opens").over(window)).groupBy(
        *alignment_keys, "chain"
    )
    chains = chains.agg(
        *(F.min(name).alias(name) for name in ("start", "first_word")),
        *(F.max(name).alias(name) for name in ("end", "end_word")),
        expr("min(leader.start) AS source_start"),
        expr("max(leader.end) AS source_end"),
        expr("min(number) - 1 AS above"),
        expr("max(number) + 1 AS below"),
        expr("sum(end_word - first_word) AS matched"),
    )
    chains = work.store(chains.withColumn("chain", monotonically_increasing_id()))

    adjacent_lines = chains.select(
        "chain", *alignment_keys, explode(array("above", "below")).alias("number")
    )
    adjacent_lines = adjacent_lines.join(
        metadata, [*DOC_KEY_COLUMNS, "number"]
    ).distinct()
    source_metadata = metadata.toDF(*(f"source_{name}" for name in metadata.columns))
    adjacent_lines = adjacent_lines.withColumn("source_number", expr("number - shift"))
    adjacent_lines = adjacent_lines.join(
        source_metadata, ["source_doc", "source_version", "source_number"]
    )
    min_cols = ["start", "first_word", "source_start"]
    max_cols = ["end", "end_word", "source_end", "matched"]
    extended = chains.unionByName(
        adjacent_lines.filter("head = source_head OR tail = source_tail"),
        allowMissingColumns=True,
    )
    extended = extended.groupBy("chain", *alignment_keys).agg(
        *(F.min(name).alias(name) for name in min_cols),
        *(F.max(name).alias(name) for name in max_cols),
    )
    extended = extended.filter(
        f"end_word - first_word >= greatest({min_words}, matched + 1)"
    )
    non_overlapping = extended.filter(
        "doc != source_doc OR version != source_version OR source_end <= start"
    )
    source_span = struct(*(col(f"source_{name}").alias(name) for name in _SPAN_COLS))
    return non_overlapping.select(
        struct(*_SPAN_COLS).alias("copy"), source_span.alias("source")
    ).distinct()


def _filter_similar_passages(
    work: Workspace,
    docs: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Return the ``copy`` spans whose Jaccard similarity to their ``source`` is at least ``threshold``."""
    candidates = work.store(
        candidates.withColumn("stretch", monotonically_increasing_id())
    )
    span_pair = array(
        *(
            col(side).withField("is_copy", lit(side == "copy"))
            for side in ("copy", "source")
        )
    )
    passages = _join_document_texts(
        work, docs, candidates.select("stretch", inline(span_pair))
    )
    passages = work.store(
        passages.select("stretch", "is_copy", _span_text().alias("excerpt"))
    )
    passages = passages.select(
        "stretch", "is_copy", _shingles(col("excerpt"), width).alias("values")
    )
    pairs = passages.groupBy("stretch").agg(
        max_by("values", "is_copy").alias("ours"),
        min_by("values", "is_copy").alias("theirs"),
    )
    similar_pairs = pairs.filter(_in_core(threshold, col("ours"), col("theirs")))
    return work.store(
        candidates.join(similar_pairs, "stretch", "left_semi").select("copy.*")
    )


def _span_text() -> Column:
    return expr("substring(text, start + 1, end - start)")


def _shingles(text: Column, width: int) -> Column:
    """Return an array column of the distinct shingle hashes in ``text``."""

    @arrow_udf("array<long>")
    def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for shingles, bounds in (
                Words(texts[text_slice]).shingle_sets(width)
                for text_slice in iter_text_slices(texts)
            ):
                yield pa.ListArray.from_arrays(bounds, shingles.view(np.int64))

    return shingle_set(text)


def _are_similar(
    threshold: float, hosts: list[np.ndarray], probes: list[np.ndarray]
) -> np.ndarray:
    """Return a probes-by-hosts mask of the pairs whose exact Jaccard similarity is at least ``threshold``.

    Intersection sizes come from products of the incidence matrix of shingles that occur more than once.
    """
    sizes = np.array([len(shingles) for shingles in (*probes, *hosts)])
    _, columns, counts = np.unique(
        np.concatenate([*probes, *hosts]), return_inverse=True, return_counts=True
    )
    is_repeated = (counts > 1)[columns]
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_repeated]
    columns = np.cumsum(counts > 1)[columns[is_repeated]]
    intersection_sizes = np.zeros((len(probes), len(hosts)))
    num_columns = columns.max(initial=0) + 1
    block_size = _MATRIX_CELLS // len(sizes)
    for block_start in range(0, num_columns, block_size):
        incidence = np.zeros(
            (len(sizes), min(block_size, num_columns - block_start)), np.float32
        )
        in_block = (columns >= block_start) & (columns < block_start + block_size)
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        intersection_sizes += incidence[: len(probes)] @ incidence[len(probes) :].T
    return (
        intersection_sizes
        / (sizes[: len(probes), None] + sizes[len(probes) :] - intersection_sizes)
        >= threshold
    )


def _in_core(threshold: float, shingles: Column, pivot: Column) -> Column:
    """Check whether the Jaccard similarity of ``shingles`` to ``pivot`` is at least ``threshold``.

    Only connected components are needed, so paragraphs that match the pivot can skip pairwise comparison.
    """
    intersection_size = size(array_intersect(shingles, pivot))
    return (
        intersection_size / (size(shingles) + size(pivot) - intersection_size)
        >= threshold
    )
