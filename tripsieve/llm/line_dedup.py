"""Remove exact and near-duplicate lines from a corpus using only DataFrame functions.

Identical lines map to one node. Nodes that share a SimHash pigeonhole key, or a character n-gram seed
or band, form a bucket. Finding connected components does not require comparing all pairs in a bucket:
each node is first compared with its bucket leaders, which links a large near-duplicate cluster in linear
time; then only pairs still in different groups are compared, starting with each group's most similar.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tripsieve.llm import simhash
from tripsieve.llm.components import connected_components, with_component
from tripsieve.llm.documents import DOC_KEY_COLUMNS, wrap_documents, unwrap_documents
from tripsieve.llm.gram_bands import GramBands, encode_texts
from tripsieve.llm.gram_seeds import GramSeeds
from tripsieve.llm.workspace import Workspace, workspace
from tripsieve.operators.joins import Lookup
from tripsieve.sources import scratch

_WORD_CHAR = r"[\p{L}\p{N}\p{M}]"
WORD_PATTERN = f"{_WORD_CHAR}+"
# Matches words followed only by spaces. Explicitly listed letters match much faster than Unicode categories.
_PHRASE_PATTERN = f"(?:{_WORD_CHAR}[ {ascii_lowercase}]*)++"

# Larger buckets are salted into parts of roughly this many nodes.
BUCKET_PART = 1024
LINES_PER_TASK = 50_000
# Seed or band sets are batched into one pass as long as it shuffles at most this many postings.
PASS_POSTINGS = 10_000_000
# A task holds its postings in a hash table, which cannot spill.
POSTINGS_PER_TASK = 600_000
# Banding and edit distance checks are expensive relative to their data size, so their tasks are sized by row count.
BANDED_LINES_PER_TASK = 5000
PAIRS_PER_TASK = 4000

# One in this many nodes is eligible to lead an n-gram bucket. The cross-group search finds the links that leaders miss.
_LEADER_SHARE = 8
# This many pairs, including their sketches, are about the size of one line's postings for one set.
_PAIRS_PER_LINE = 4
# Above this ratio of pairs to nodes, two-stage verification skips enough pairs to justify its overhead.
_PAIRS_PER_NODE = 1.5
# Flags in the two low bits of a posting's role. The higher bits hold its component XOR its node.
_STAYS, _VISITS = 1, 2
_LINE_KEY = [*DOC_KEY_COLUMNS, "line"]
_CONTENT_KEY = ["digest", "fingerprint"]
# The two node ids, followed by the higher and lower of their group ids.
_PAIR_COLUMNS = ["a", "b", "high", "low"]


@dataclass(frozen=True)
class _SearchIndex:
    """An index over the ``codes`` of at most ``lines`` lines.

    Nodes in ``repeating`` may produce duplicate keys. ``repeating_codes`` holds a separate copy of their codes.
    """

    index: GramSeeds | GramBands
    codes: DataFrame
    lines: int
    repeating: DataFrame | None = None
    repeating_codes: DataFrame | None = None


def remove_repeated_lines(
    docs: DataFrame,
    percent: int = 85,
    blocks: int = 5,
    radius: int = 3,
    max_distance: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    recall: float = 0.99,
) -> DataFrame:
    """Keep the first line of each connected component of similar lines, ordered by id and line number.

    Lines are normalised to lower-case alphanumeric words joined by single spaces. Two lines are
    linked if their edit similarity, 1 - distance / longer length, is at least ``percent``.
    Candidate pairs come from character n-gram seeds, whose width and count are derived from
    ``percent`` and ``recall`` (see ``GramSeeds``), and for internally repetitive lines also from bands
    (see ``GramBands``). Lines are also candidates if the SimHashes of their distinct words differ in at
    most ``radius`` of the ``blocks`` and in at most ``max_distance`` bits.

    Returns every row with duplicate lines removed from its text and their zero-based line numbers in
    ``removed_lines``. An existing column of that name is replaced; other columns are preserved. Lines
    without words are always kept, null texts stay null, and long texts and lines are not truncated.
    Null ids sort last, and texts that share an id are ordered by a hash. Duplicate rows count as one
    document and get the same result. Empty input produces empty output.
    """
    rows = wrap_documents(docs, id_col, text_col)
    keys = simhash.pigeonhole_keys(col("fingerprint"), blocks, radius)
    seeds = GramSeeds(percent, recall)
    bands = GramBands(percent, recall)
    with workspace(docs.sparkSession) as work:
        with work.brief() as temp_work:
            texts = temp_work.store(
                _normalise_lines(_explode_lines(rows)).withColumn(
                    "node", monotonically_increasing_id()
                )
            )
            lines, metrics = work.measure(_compute_fingerprints(texts))
            tasks = max(
                metrics["rows"] // LINES_PER_TASK,
                docs.sparkSession.sparkContext.defaultParallelism,
            )
            work = work.narrowed(tasks)
            lines = lines.withColumn("place", struct(*_LINE_KEY))
            agg_exprs = (
                count("*").alias("copies"),
                F.min("place").alias("first"),
                F.min("node").alias("node"),
            )
            nodes = work.store(lines.groupBy(*_CONTENT_KEY).agg(*agg_exprs))
            duplicates = temp_work.lookup(
                lines.select("node").join(nodes, "node", "left_anti")
            )
            codes = work.bucketed(
                encode_texts(
                    texts.filter("text != ''").join(duplicates, "node", "left_anti")
                ),
                "node",
                tasks,
            )
        postings = nodes.select("node", "fingerprint", explode(keys).alias("key"))
        leader_pairs, followers = _pairs_with_leaders(work, postings, max_distance)

        sketches = work.bucketed(seeds.sketches(codes), "node", tasks)
        search_indexes = _build_search_indexes(
            work, seeds, bands, codes, sketches, metrics["rows"], tasks
        )
        gram_leader_pairs = work.store(
            _union_all(
                [_gram_pairs_with_leaders(work, search) for search in search_indexes]
            )
        )
        filter_similar = partial(_filter_by_sketch_similarity, seeds, sketches, tasks)
        leader_pairs = leader_pairs.toDF("a", "b").unionByName(
            filter_similar(gram_leader_pairs), allowMissingColumns=True
        )
        groups = _merge_linked_groups(
            work,
            rows,
            nodes,
            leader_pairs.selectExpr("*", "a AS group_a", "b AS group_b"),
            percent,
        )
        cross_pairs = _pairs_across_groups(work, followers, groups, max_distance)
        large_groups = work.lookup(
            groups.groupBy("component").count().filter(col("count") ** 2 > BUCKET_PART)
        )
        large_group_nodes = work.lookup(
            groups.join(large_groups, "component", "left_semi")
        )
        for search in search_indexes:
            gram_pairs = _gram_pairs_across_groups(
                work, search, groups, large_group_nodes, filter_similar
            )
            cross_pairs = cross_pairs.unionByName(gram_pairs, allowMissingColumns=True)
        cross_pairs = with_component(
            with_component(cross_pairs, "a", groups, "group_a"), "b", groups, "group_b"
        )
        merges = _merge_linked_groups(work, rows, nodes, cross_pairs, percent)

        roots = (
            groups.select("component")
            .union(merges.select("component"))
            .distinct()
            .toDF("node")
        )
        grouped = with_component(
            with_component(nodes, "node", groups), "component", merges
        )
        grouped = grouped.join(
            work.lookup(roots.withColumn("is_root", lit(True))), "node", "left"
        )
        grouped = work.store(
            grouped.filter("copies > 1 OR component != node OR is_root")
        )
        canonical = work.lookup(
            grouped.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        canonical = Lookup(
            work.gathered(
                grouped.join(canonical, "component").select(*_CONTENT_KEY, "keeper")
            ),
            _CONTENT_KEY,
        )
        removed = (
            canonical.attach(lines).filter("place != keeper").groupBy(*DOC_KEY_COLUMNS)
        )
        removed = removed.agg(sort_array(collect_set("line")).alias("removed"))
        annotated = rows.join(
            scratch.broadcast_if_small(work.gathered(removed)), DOC_KEY_COLUMNS, "left"
        )

    annotated = annotated.withColumn(
        "lines", when(col("removed").isNotNull(), split("text", "\n"))
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    )
    text = coalesce(array_join(retained_lines, "\n"), col("row")[text_col])
    return unwrap_documents(
        annotated, {text_col: text, "removed_lines": coalesce("removed", array())}
    )


def _explode_lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line", "text")
    )


def _normalise_lines(lines: DataFrame) -> DataFrame:
    phrases = lines.withColumn(
        "text",
        concat_ws(" ", regexp_extract_all(lower("text"), lit(_PHRASE_PATTERN), 0)),
    )
    return phrases.withColumn(
        "text",
        expr("rtrim(IF(contains(text, '  '), regexp_replace(text, '  +', ' '), text))"),
    )


def _get_node_texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its normalised ``text``."""
    first_occurrences = (
        _explode_lines(rows)
        .join(nodes.select("node", "first.*"), _LINE_KEY)
        .dropDuplicates(_LINE_KEY)
    )
    return _normalise_lines(first_occurrences).select("node", "text")


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    lines = texts.filter("text != ''").withColumn("digest", xxhash64("text"))
    return simhash.compute_fingerprints(
        lines, [*_LINE_KEY, "node", "digest"], array_distinct(split("text", " "))
    )


def _pairs_with_leaders(
    work: Workspace, postings: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (node, bucket leader) pairs within ``max_distance`` bits, and the followers in buckets of size > 2.

    Most buckets are chance collisions of two nodes. The bucket aggregates identify these, so they never become pairs.
    """
    buckets = postings.groupBy("key").agg(
        count("*").alias("size"),
        F.min("node").alias("leader"),
        F.max("node").alias("node"),
        min_by("fingerprint", "node").alias("leading"),
        bit_count(bit_xor("fingerprint")).alias("distance"),
    )
    buckets = work.store(
        buckets.filter(f"size > 2 OR size = 2 AND distance <= {max_distance}")
    )
    large_buckets = work.lookup(buckets.filter("size > 2").drop("node", "distance"))
    followers = work.store(postings.join(large_buckets, "key").filter("node != leader"))
    candidates = followers.filter(f"bit_count(fingerprint ^ leading) <= {max_distance}")
    return (
        buckets.filter("size = 2")
        .select("node", "leader")
        .union(candidates.select("node", "leader")),
        followers,
    )


def _pairs_across_groups(
    work: Workspace, followers: DataFrame, groups: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs of followers that share a bucket, are in different groups and are within ``max_distance`` bits.

    Every such pair has a node outside the bucket's largest group, so one side of the join only needs those nodes.
    """
    members = followers.select(
        "key", "node", "fingerprint", ceil(col("size") / BUCKET_PART).alias("parts")
    )
    members = work.store(with_component(members, "node", groups))
    largest = members.groupBy("key", "component").count().groupBy("key")
    largest = largest.agg(
        max_by("component", "count").alias("largest"), count("*").alias("groups")
    )
    members = members.join(
        work.lookup(largest.filter("groups > 1").drop("groups")), "key"
    )
    replicated = members.filter("component != largest").withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    )
    salted = members.withColumn("part", expr("pmod(xxhash64(node), parts)"))
    pairs = replicated.alias("x").join(salted.alias("y"), ["key", "part"])
    pairs = pairs.filter(
        f"x.component != y.component AND bit_count(x.fingerprint ^ y.fingerprint) <= {max_distance}"
    )
    return pairs.selectExpr(
        "greatest(x.node, y.node) AS a", "least(x.node, y.node) AS b"
    )


def _build_search_indexes(
    work: Workspace,
    seeds: GramSeeds,
    bands: GramBands,
    codes: DataFrame,
    sketches: DataFrame,
    lines: int,
    tasks: int,
) -> list[_SearchIndex]:
    """Build a seed index for all nodes, plus a band index for any internally repetitive nodes."""
    repeating, metrics = work.measure_lookup(sketches.filter("repeats").select("node"))
    if not metrics["rows"]:
        return [_SearchIndex(seeds, codes, lines)]
    tasks = min(tasks, _num_tasks(work, metrics["rows"], BANDED_LINES_PER_TASK))
    repeating_codes = work.bucketed(codes.join(repeating, "node"), "node", tasks)
    return [
        _SearchIndex(seeds, codes, lines, repeating, repeating_codes),
        _SearchIndex(bands, repeating_codes, metrics["rows"]),
    ]


def _build_postings(
    search: _SearchIndex, groups: DataFrame, salts: Sequence[int]
) -> DataFrame:
    """Build postings with their ``component``. Repetitive nodes are deduplicated to one posting per key."""
    index = search.index
    codes = with_component(search.codes, "node", groups)
    if search.repeating is None:
        return index.postings(codes, salts)
    repeated = index.postings(
        with_component(search.repeating_codes, "node", groups), salts
    )
    first_details = (min_by(name, "place").alias(name) for name in index.details)
    deduplicated = repeated.groupBy("node", "component", "key").agg(*first_details)
    return index.postings(
        codes.join(search.repeating, "node", "left_anti"), salts
    ).unionByName(deduplicated)


def _gram_pairs_with_leaders(work: Workspace, search: _SearchIndex) -> DataFrame:
    """Pair each node with the leaders of its large buckets in the first set, which links most of a large cluster."""
    index, codes = search.index, search.codes
    sampled = index.postings(
        codes.filter(f"pmod(xxhash64(node), {_LEADER_SHARE}) = 0"), index.salts[:1]
    )
    leader_details = (min_by(name, "node").alias(name) for name in index.details)
    leaders = sampled.groupBy("key").agg(
        F.min("node").alias("node"), *leader_details, F.max("node").alias("last")
    )
    leaders = work.lookup(leaders.filter("node < last").drop("last"))
    pairs = (
        index.postings(codes, index.salts[:1])
        .alias("x")
        .join(leaders.alias("y"), "key")
    )
    return pairs.filter(
        expr("x.node != y.node") & index.may_match("x", "y")
    ).selectExpr("x.node AS a", "y.node AS b")


def _gram_pairs_across_groups(
    work: Workspace,
    search: _SearchIndex,
    groups: DataFrame,
    large_group_nodes: DataFrame,
    filter_similar: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return pairs of nodes that share a key, are in different groups and pass ``filter_similar``.

    The filter scans all sketches, so pairs are buffered across passes until there are a few per line.
    """
    index, lines = search.index, search.lines
    largest_groups = _largest_groups(work, search, large_group_nodes)
    passes = _plan_passes(index, lines)
    results = []
    while passes:
        with work.brief() as temp_work:
            buffered, pair_count = [], 0
            while passes and pair_count <= _PAIRS_PER_LINE * lines:
                salts = passes.pop()
                tasks = _num_tasks(
                    work, len(salts) * index.set_postings * lines, POSTINGS_PER_TASK
                )
                candidates = _find_candidate_pairs(
                    index, _build_postings(search, groups, salts), largest_groups, tasks
                )
                pairs, metrics = temp_work.narrowed(tasks).measure(candidates)
                buffered.append(pairs)
                pair_count += metrics["rows"]
            results.append(work.store(filter_similar(_union_all(buffered))))
    return _union_all(results)


def _num_tasks(work: Workspace, rows: int, rows_per_task: int) -> int:
    """Return a task count large enough for ``rows`` rows, as a multiple of the core count."""
    cores = work.spark.sparkContext.defaultParallelism
    return cores * (rows // (cores * rows_per_task) + 1)


def _plan_passes(index: GramSeeds | GramBands, lines: int) -> list[Sequence[int]]:
    """Split the index's salts into one batch per pass, sized for the given line count."""
    salts_per_pass = max(PASS_POSTINGS // (index.set_postings * max(lines, 1)), 1)
    return [
        index.salts[start : start + salts_per_pass]
        for start in range(0, len(index.salts), salts_per_pass)
    ]


def _largest_groups(
    work: Workspace, search: _SearchIndex, large_group_nodes: DataFrame
) -> DataFrame:
    """Return each ``key`` skewed by a large group, with the ``largest`` such group and its number of salted ``parts``."""
    with work.brief() as temp_work:
        codes, metrics = temp_work.measure(search.codes.join(large_group_nodes, "node"))
        if not metrics["rows"]:
            return (
                work.spark.range(0)
                .selectExpr("id AS key", "id AS largest", "id AS parts")
                .limit(0)
            )
        agg_exprs = max_by("component", "count").alias("largest"), ceil(
            F.max("count") / BUCKET_PART
        ).alias("parts")
        results = []
        for salts in _plan_passes(search.index, metrics["rows"]):
            sizes = (
                search.index.postings(codes, salts).groupBy("key", "component").count()
            )
            results.append(
                temp_work.store(
                    sizes.filter(col("count") ** 2 > BUCKET_PART)
                    .groupBy("key")
                    .agg(*agg_exprs)
                )
            )
        return work.lookup(_union_all(results))


def _find_candidate_pairs(
    index: GramSeeds | GramBands,
    postings: DataFrame,
    largest_groups: DataFrame,
    tasks: int,
) -> DataFrame:
    """Find cross-group node pairs in each bucket, shuffling the postings once into ``tasks`` partitions.

    In a skewed bucket, the largest group is salted across the parts. Only the other nodes probe, replicated to every part.
    """
    members = postings.join(largest_groups, "key", "left").selectExpr(
        "*",
        "component <=> largest AS stays",
        "coalesce(pmod(xxhash64(node), parts), 0) AS home",
    )
    members = members.withColumn(
        "part", expr("explode_outer(IF(stays, NULL, sequence(0, parts - 1)))")
    )
    # Most nodes are their own component and have neither flag set, so their role is 0, which is very cheap to shuffle.
    role = f"CASE WHEN stays THEN {_STAYS} WHEN part != home THEN {_VISITS} ELSE 0 END"
    members = members.selectExpr(
        "coalesce(key ^ (coalesce(part, home) << 32), 0) AS bucket",
        *(f"coalesce({name}, 0) AS {name}" for name in ("node", *index.details)),
        f"(coalesce(component ^ node, 0) << 2) | {role} AS role",
    ).repartition(tasks, "bucket")
    # No null check or part of this condition can be pushed down to one side, so both sides reuse the same shuffle.
    order_condition = (
        f"y.role & {_STAYS} > 0 OR x.node ^ (x.role >> 2) < y.node ^ (y.role >> 2)"
    )
    pair_condition = (
        f"(x.role & {_STAYS}) | (y.role & {_VISITS}) = 0 AND ({order_condition})"
    )
    pairs = members.alias("x").join(members.alias("y").hint("shuffle_hash"), "bucket")
    pairs = pairs.filter(when(expr(pair_condition), index.may_match("x", "y")))
    return pairs.selectExpr(
        "greatest(x.node, y.node) AS a", "least(x.node, y.node) AS b"
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _filter_by_sketch_similarity(
    seeds: GramSeeds, sketches: DataFrame, buckets: int, pairs: DataFrame
) -> DataFrame:
    """Return pairs ``(a, b)`` with similar sketches and their ``likeness``. ``buckets`` is the sketches' bucket count."""
    left, right = (
        sketches.withColumnRenamed("node", node_col).alias(alias)
        for node_col, alias in ("ax", "by")
    )
    # A bucket of sketches fits in a hash table, so a hash join avoids sorting pairs that already carry a sketch.
    pairs = (
        pairs.repartition(buckets, "a")
        .distinct()
        .join(left, "a")
        .join(right.hint("shuffle_hash"), "b")
    )
    return pairs.filter(seeds.are_alike("x", "y")).select(
        "a", "b", seeds.likeness("x", "y").alias("likeness")
    )


def _merge_linked_groups(
    work: Workspace, rows: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate node pairs and return the ``connected_components`` of the groups they link.

    With many pairs per node, those with the highest ``likeness`` are verified first. Groups they connect need no more checks.
    """
    group_cols = greatest("group_a", "group_b").alias("high"), least(
        "group_a", "group_b"
    ).alias("low")
    candidates, metrics = work.measure(
        pairs.groupBy("a", "b", *group_cols).agg(F.max("likeness").alias("likeness"))
    )
    if not metrics["rows"]:
        return connected_components(work, candidates)
    with work.brief() as temp_work:
        node_ids, node_metrics = temp_work.measure_lookup(
            candidates.select(explode(array("a", "b")).alias("node")).distinct()
        )
        texts = temp_work.store(
            _get_node_texts(
                rows,
                temp_work.lookup(nodes.join(node_ids, "node").select("node", "first")),
            )
        )
        verify = partial(_verify_pairs, temp_work, texts, percent)
        if metrics["rows"] <= _PAIRS_PER_NODE * node_metrics["rows"]:
            return connected_components(
                work, _to_edges(verify(candidates, metrics["rows"]))
            )
        top_pairs = verify(_most_similar_pairs(candidates), node_metrics["rows"])
        merged = connected_components(temp_work, _to_edges(top_pairs))
        remaining = with_component(
            with_component(candidates, "high", merged, "ours"), "low", merged, "theirs"
        )
        remaining, metrics = temp_work.measure(
            remaining.filter("ours != theirs")
            .join(top_pairs, ["a", "b"], "left_anti")
            .select(_PAIR_COLUMNS)
        )
        return connected_components(
            work, _to_edges(top_pairs.union(verify(remaining, metrics["rows"])))
        )


def _most_similar_pairs(pairs: DataFrame) -> DataFrame:
    """Return each group's most similar pair with a lower group id and with a higher group id."""
    best = F.max(struct("likeness", *_PAIR_COLUMNS)).alias("best")
    top_pairs = _union_all(
        [
            pairs.groupBy(group_col).agg(best).select("best.*")
            for group_col in ("high", "low")
        ]
    )
    return top_pairs.select(_PAIR_COLUMNS).distinct()


def _verify_pairs(
    work: Workspace, texts: DataFrame, percent: int, pairs: DataFrame, size: int
) -> DataFrame:
    """Flag pairs as ``linked`` if their texts meet the edit similarity threshold. ``size`` is the estimated pair count."""
    tasks = _num_tasks(work, size, PAIRS_PER_TASK)
    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    max_edits = expr(
        f"int(bigint(greatest(length(text_a), length(text_b))) * {100 - percent} DIV 100)"
    )
    text_pairs = text_pairs.withColumn("edits", max_edits).repartition(tasks, "a", "b")
    # As a filter, this check would be pushed down into the join, where all of a leader's pairs share one task.
    linked = simhash.within_edits(col("text_a"), col("text_b"), col("edits"))
    return work.narrowed(tasks).store(
        text_pairs.select(*_PAIR_COLUMNS, linked.alias("linked"))
    )


def _to_edges(checked_pairs: DataFrame) -> DataFrame:
    return checked_pairs.filter("linked").selectExpr("high AS a", "low AS b")
