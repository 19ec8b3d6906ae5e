import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
from pyspark.sql.functions import arrays_overlap, col, udf

from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    has_other_columns,
    edge_case_rows,
    random_text,
)
from tests.support import collect_by_key, collect_rows
from tripsieve.llm import gram_bands, gram_seeds, line_dedup, queries, simhash
from tripsieve.llm.documents import wrap_documents
from tripsieve.llm.workspace import workspace
from tripsieve.sources.literals import create_small_dataframe


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    code_points = np.array([ord(char) for char in right], int)
    row = offsets
    for char in left:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


@cache
def trigrams(line):
    counts = Counter(line[i : i + 3] for i in range(len(line) - 2))
    return frozenset(
        f"{gram}{occurrence}"
        for gram, count in counts.items()
        for occurrence in range(count)
    )


def are_linked(ours, theirs):
    """Return whether two lines have an edit similarity of at least 85%.

    The prefilter is safe because one edit changes the length by at most one and affects at most three trigrams.
    """
    max_length = max(len(ours), len(theirs))
    max_edits = 15 * max_length // 100
    if (
        abs(len(ours) - len(theirs)) > max_edits
        or len(trigrams(ours) & trigrams(theirs)) < max_length - 2 - 3 * max_edits
    ):
        return False
    return ours == theirs or edit_distance(ours, theirs) <= max_edits


def add_typos(line, seed, num_edits):
    """Return the line with `num_edits` synthetic typos: character substitutions, deletions or insertions."""
    rng, chars = random.Random(seed), list(line)
    for i in rng.sample(range(len(chars)), num_edits):
        chars[i] = rng.choice(["z", "", chars[i] + "z"])
    return "".join(chars)


def reference_removed_lines(rows):
    locations = []
    lines = []
    removed = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            if words := regex.findall(line_dedup.WORD_PATTERN, line.lower()):
                locations.append((doc_id, line_no))
                lines.append(" ".join(words))
    for i, component in enumerate(brute_force_components(lines, are_linked)[0]):
        if i != min(component):
            removed[locations[i][0]].append(locations[i][1])
    return removed


def removed_lines(df):
    return {
        doc_id: row["removed_lines"]
        for doc_id, row in collect_by_key(df, "doc_id").items()
    }


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(spark):
    line = random_text(1, 400)
    reversed_line = " ".join(reversed(line.split()))
    rows = [
        (1, f"Accept cookies\n\n{line}\n---"),
        (
            2,
            f"accept,  COOKIES!\r\n\n{replace_random_words(line, 1, 1)}\n---\nown\nOwn.",
        ),
        (3, reversed_line),
        (4, "Accept cookies"),
    ]
    result = collect_by_key(
        line_dedup.remove_repeated_lines(make_documents_df(spark, rows)), "doc_id"
    )
    assert {doc_id: row["text"] for doc_id, row in result.items()} == {
        1: rows[0][1],
        2: "\n---\nown",
        3: reversed_line,
        4: "",
    }
    assert result[2]["removed_lines"] == [0, 2, 5]


def test_deduplicates_lines_of_any_length_by_edit_similarity_only(spark):
    lines = [
        random_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 3, 5, 7, 10, 20, 22, 40, 120] * 4)
    ]
    reworded = [
        replace_random_words(line, i, (line.count(" ") + 1) // 7)
        for i, line in enumerate(lines)
    ]
    truncated = [line[len(line) * 15 // 100 :] for line in lines]
    with_typos = [
        add_typos(line, i, max(len(line) // 10, 1)) for i, line in enumerate(lines)
    ]
    rows = list(enumerate(map("\n".join, [lines, reworded, truncated, with_typos])))
    assert removed_lines(
        line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
    ) == reference_removed_lines(rows)


@pytest.mark.parametrize("percent", [75, 85])
def test_detects_lines_with_scattered_typos_at_similarity_threshold(spark, percent):
    lines = [random_text(seed, 2 + seed % 80) for seed in range(800)]
    with_typos = [
        add_typos(line, i, len(line) * (100 - percent) // 100)
        for i, line in enumerate(lines)
    ]
    docs = make_documents_df(spark, [(1, "\n".join(lines)), (2, "\n".join(with_typos))])
    removed = removed_lines(line_dedup.remove_repeated_lines(docs, percent))
    assert removed[1] == [] and len(removed[2]) >= 0.98 * len(lines)


@pytest.mark.usefixtures("large_input_plans")
def test_hot_buckets_with_dissimilar_representatives_match_brute_force(spark):
    words = random_text(2, 70).split()
    permutations = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(4)
    ]
    rows = [
        (
            i,
            f"{replace_random_words(permutations[i % 4], i, i % 3)}\nfooter\n{random_text(100 + i, 8)}",
        )
        for i in range(60)
    ]
    assert removed_lines(
        line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
    ) == reference_removed_lines(rows)


def test_sparse_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    line = random_text(6, 60)
    within_edits = simhash.within_edits
    comparisons = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_comparison(_):
        comparisons.add(1)
        return True

    monkeypatch.setattr(
        simhash,
        "within_edits",
        lambda *args: count_comparison(args[2]) & within_edits(*args),
    )
    # Every variant is a near-duplicate of the last line, but few are near-duplicates of each other.
    rows = list(
        enumerate(
            [*(add_typos(line, seed, len(line) // 11) for seed in range(200)), line]
        )
    )
    removed = removed_lines(
        line_dedup.remove_repeated_lines(make_documents_df(spark, rows, partitions=1))
    )
    assert removed == {doc_id: [0] if doc_id else [] for doc_id, _ in rows}
    assert len(rows) <= comparisons.value < 25 * len(rows)


def test_finds_match_when_higher_scoring_candidates_are_false_positives(spark):
    lines = [random_text(seed, 20) for seed in range(8)]
    lines[5] = add_typos(lines[2], 0, 3)
    docs = wrap_documents(
        make_documents_df(spark, list(enumerate(lines))), "doc_id", "text"
    )
    nodes = docs.selectExpr("doc AS node", "struct(doc, version, 0 AS line) AS first")
    pairs = spark.range(64).selectExpr("id DIV 8 AS a", "id % 8 AS b").filter("a > b")
    pairs = pairs.selectExpr(
        "*", "a AS group_a", "b AS group_b", "IF(a = 5 AND b = 2, NULL, 1D) AS likeness"
    )
    with workspace(spark) as work:
        assert collect_rows(
            line_dedup._merge_linked_groups(work, docs, nodes, pairs, 85)
        ) == [{"node": 5, "component": 2}]


def test_duplicate_rows_list_each_removed_line_once(spark):
    rows = [(1, "same line"), *[(2, "own words\nSame line\nown words")] * 2]
    result = collect_rows(
        line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
    )
    assert sorted(row["removed_lines"] for row in result) == [[], [1, 2], [1, 2]]


def count_shuffled_rows(spark, job_group):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_shuffles_fewer_than_160_rows_per_line(spark):
    rows = [
        (i, "\n".join(random_text(100 * i + line, 10 + line) for line in range(100)))
        for i in range(20)
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "lines")
    try:
        assert not any(
            removed_lines(
                line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
            ).values()
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 2000 < count_shuffled_rows(spark, "lines") < 160 * 2000


def test_repetitive_line_does_not_trigger_rescan_of_other_lines(spark):
    rows = list(
        enumerate(["again and " * 50, *(random_text(seed, 30) for seed in range(20))])
    )
    seeds = gram_seeds.GramSeeds(85, 0.99)
    bands = gram_bands.GramBands(85, 0.99)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with workspace(spark) as work:
        encoded_df = work.store(
            gram_bands.encode_texts(
                create_small_dataframe(
                    spark, rows, {"node": "bigint", "text": "string"}
                )
            )
        )
        instrumented_df = encoded_df.mapInArrow(count_rows_read, encoded_df.schema)
        indexes, _ = line_dedup._build_search_indexes(
            work,
            seeds,
            bands,
            instrumented_df,
            seeds.sketches(encoded_df),
            len(rows),
            2,
        )
        rows_read.value = 0
        postings = line_dedup._build_postings(
            indexes,
            spark.range(0).selectExpr("id AS node", "id AS component"),
            seeds.salts,
        )
        assert {row["node"] for row in postings.collect()} >= set(range(1, len(rows)))
    assert rows_read.value == len(rows)


def test_normalises_lines_to_words_regardless_of_separators(spark):
    # The random lines are synthetic test data.
    rng = random.Random(4)
    alphabet = "aZ09é\u0301日𝒜😀_-.\t\r\x00\u00a0    "
    lines = ["".join(rng.choices(alphabet, k=length % 30)) for length in range(600)] + [
        "Яя 7 x" * 50_000
    ]
    lines_df = create_small_dataframe(
        spark, list(enumerate(lines)), {"line": "int", "text": "string"}
    )
    actual = {
        i: row["text"]
        for i, row in collect_by_key(
            line_dedup._normalise_lines(lines_df), "line"
        ).items()
    }
    assert actual == {
        i: " ".join(regex.findall(line_dedup.WORD_PATTERN, line.lower()))
        for i, line in enumerate(lines)
    }


def test_deduplicates_repetitive_lines_by_edit_similarity(spark):
    lines = [
        " ".join([random_text(seed, 1 + seed % 3)] * (20 + 3 * seed))
        for seed in range(24)
    ]
    truncated = [line[: len(line) * 9 // 10] for line in lines]
    with_suffixes = [
        f"{line} {random_text(100 + i, 2)}" for i, line in enumerate(lines)
    ]
    rows = list(enumerate(map("\n".join, [lines, truncated, with_suffixes])))
    assert removed_lines(
        line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
    ) == reference_removed_lines(rows)


def test_scratch_tables_stay_under_3x_input_size_and_leave_catalog_unchanged(
    spark, scratch_sizes
):
    rows = [
        (i, "\n".join(random_text(100 * i + line, 40) for line in range(100)))
        for i in range(30)
    ]
    tables_before = spark.sql("SHOW TABLES").collect()
    assert not any(
        removed_lines(
            line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
        ).values()
    )
    assert 0 < max(scratch_sizes) < 3 * sum(len(text.encode()) for _, text in rows)
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_encodes_each_character_as_one_byte(spark):
    rows = list(enumerate(["a", "plain words only", "é", "привет 日本語 𝒜 z"]))
    result = collect_by_key(
        gram_bands.encode_texts(
            create_small_dataframe(spark, rows, {"node": "bigint", "text": "string"})
        ),
        "node",
    )
    for node, text in rows:
        encoded = b"".join(
            code.to_bytes(8, signed=True) for code in result[node]["codes"]
        )
        assert encoded.rstrip(b" ") == b"    " + bytes(
            char.encode()[-1] for char in text
        )


def test_extent_packing_round_trips_large_offsets(spark):
    extent = {"length": 2**31 - 1, "at_0": 65_535, "at_1": 65_536, "at_2": 2**31 - 2}
    packed = create_small_dataframe(
        spark, [tuple(extent.values())], dict.fromkeys(extent, "int")
    )
    packed = packed.select(*gram_bands.pack_extent())
    assert (
        packed.select(gram_bands.unpack_extent("low", "high")).first()[0].asDict()
        == extent
    )


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    docs = make_documents_df(
        spark, [*edge_case_rows(), (None, random_text(91, 70))]
    ).selectExpr("*", "0 AS removed_lines")
    result = collect_rows(line_dedup.remove_repeated_lines(docs))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        [*edge_case_rows(), (None, "")]
    )
    assert all(has_other_columns(row) and list(row) == docs.columns for row in result)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_within_edits_is_exact_at_threshold(spark):
    rng, cases = random.Random(3), []
    for seed in range(150):
        left = random_text(seed, rng.randint(0, 40))
        split_at = rng.randint(0, len(left))
        right = rng.choice(
            [
                left[split_at:],
                left[:split_at],
                left + "😀" * 50,
                left[:split_at] + random_text(-seed, 2) + left[split_at + 3 :],
            ]
        )
        distance = edit_distance(left, right)
        cases += [
            (left, right, max_edits, distance <= max_edits)
            for max_edits in {distance, max(distance - 1, 0)}
        ]
    cases_df = create_small_dataframe(
        spark,
        cases,
        {"a": "string", "b": "string", "edits": "int", "expected": "boolean"},
    )
    actual = simhash.within_edits(col("a"), col("b"), col("edits"))
    assert cases_df.filter(~actual.eqNullSafe(col("expected"))).collect() == []


def test_within_edits_is_exact_for_different_prefixes_and_suffixes(spark):
    rng, cases = random.Random(5), []
    for seed in range(150):
        affixes = [
            random_text(rng.getrandbits(40), rng.choice([0, 0, 2, 8])) for _ in range(4)
        ]
        left, right = (random_text(seed, 40).join(affixes[i : i + 2]) for i in (0, 2))
        distance = edit_distance(left, right)
        cases += [
            (left, right, max_edits, distance <= max_edits)
            for max_edits in {distance, max(distance - 1, 0)}
        ]
    cases_df = create_small_dataframe(
        spark,
        cases,
        {"a": "string", "b": "string", "edits": "int", "expected": "boolean"},
    )
    actual = simhash.within_edits(col("a"), col("b"), col("edits"))
    assert cases_df.filter(~actual.eqNullSafe(col("expected"))).collect() == []


def test_within_edits_is_exact_when_common_substring_is_misaligned(spark):
    # The random lines are synthetic test data.
    rng, cases = random.Random(7), []
    for seed in range(400):
        repeated_phrase = " ".join(
            [random_text(seed, rng.randint(1, 8))] * rng.randint(2, 12)
        )
        fragments = [
            repeated_phrase,
            random_text(seed, 30),
            random_text(1000 + seed, 6),
            random_text(2000 + seed, 2),
            "日本語😀" * 3,
            "ab" * 20,
            "",
        ]
        left = rng.choices(fragments, k=4)
        right = rng.choice(
            [
                left[1:] + left[:1],
                [*left[:3], rng.choice(fragments)],
                [rng.choice(fragments), *left],
            ]
        )
        left, right = "".join(left), "".join(right)
        right = add_typos(right, seed, min(rng.choice([0, 1, 4]), len(right)))
        distance = edit_distance(left, right)
        cases += [
            (left, right, max_edits, distance <= max_edits)
            for max_edits in {distance, max(distance - 1, 0), distance // 2}
        ]
    cases_df = create_small_dataframe(
        spark,
        cases,
        {"a": "string", "b": "string", "edits": "int", "expected": "boolean"},
    )
    for left, right in ([col(name) for name in names] for names in ("ab", "ba")):
        actual = simhash.within_edits(left, right, col("edits"))
        fast_path = simhash._within_edits_around_match(
            left, right, col("edits"), simhash._find_common_substring(left, right)
        )
        outcomes = cases_df.select("expected", actual, fast_path).distinct().collect()
        assert set(map(tuple, outcomes)) == {
            (expected, expected, fast_result)
            for expected in (True, False)
            for fast_result in (expected, None)
        }


def test_fingerprints_within_hamming_radius_share_a_key(spark):
    flip_mask = " ^ ".join(
        f"shiftleft(1L, int(pmod(xxhash64(id, {flip}), 64)))" for flip in range(3)
    )
    pairs = spark.range(5000).selectExpr(
        "xxhash64(id) AS a", f"xxhash64(id) ^ {flip_mask} AS b"
    )
    keys = [simhash.pigeonhole_keys(col(name), blocks=5, radius=3) for name in "ab"]
    assert pairs.filter(~arrays_overlap(*keys)).count() == 0


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in collect_rows(queries.table(spark, data_dir, "documents"))
    ]
    assert removed_lines(
        queries.without_repeated_lines(spark, data_dir)
    ) == reference_removed_lines(rows)
