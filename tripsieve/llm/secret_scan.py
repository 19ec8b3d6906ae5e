"""Find and redact credentials using only built-in DataFrame functions.

Strong patterns are reported wherever they match. Weak patterns, such as a username, an address or a
random string, are only sensitive in combination. A weak match is reported only if a range join
finds a complementary match nearby: a secret near an identifier or endpoint, or vice versa.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tripsieve.llm.documents import DOC_KEY_COLUMNS, wrap_documents, unwrap_documents
from tripsieve.llm.spans import replace_spans, merge_spans
from tripsieve.llm.workspace import Workspace, workspace
from tripsieve.sources import scratch


class SecretPattern(NamedTuple):
    """Detection rule for one component of a credential.

    Leftmost non-overlapping matches are accepted if the value (the regex group that ends the match)
    has between ``min_length`` and ``max_length`` characters, inclusive. Matches must not span lines.
    ``cue`` is a cheaper regex used to prefilter lines, so every match must also contain a match for it.
    """

    name: str
    pattern: str
    is_secret: bool
    is_weak: bool = False
    group: int = 0
    min_length: int = 1
    max_length: int = 2**31 - 1
    cue: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_BASE64 = "[A-Za-z0-9+/]"
_SEPARATOR, _LONG_RUN = "[:=]", f"{_BASE64}{{20}}"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        _SECRET_ASSIGNMENT,
        is_secret=True,
        group=2,
        min_length=6,
        cue=_SEPARATOR,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", is_secret=False, cue=_LONG_RUN),
    SecretPattern("hex", "[0-9a-f]{24,}", is_secret=True, cue=_LONG_RUN),
)
WEAK_PATTERNS = (
    SecretPattern(
        "short_assign",
        _SECRET_ASSIGNMENT,
        is_secret=True,
        is_weak=True,
        group=2,
        max_length=5,
        cue=_SEPARATOR,
    ),
    SecretPattern(
        "loose_assign",
        rf"""(?i)(?<![a-z])(pwd|pass|pin|auth|(?<!api_)key){_ASSIGNMENT_OPERATOR}([^\s"',;\[]{{4,}})""",
        is_secret=True,
        is_weak=True,
        group=2,
        cue=_SEPARATOR,
    ),
    SecretPattern(
        "random",
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])(?={_BASE64}*[0-9]){_BASE64}+=*",
        is_secret=True,
        is_weak=True,
        cue=_LONG_RUN,
    ),
    SecretPattern(
        "url_password",
        r"://[^\s:/@]*+:([^\s/@\[]++)(?=@)",
        is_secret=True,
        is_weak=True,
        group=1,
        cue=_SEPARATOR,
    ),
    SecretPattern(
        "identifier",
        rf"(?i)(?<![a-z])(user_?name|user|login|(?:client|account|app|key)_?id){_ASSIGNMENT_OPERATOR}([A-Za-z0-9@_.+-]+)",
        is_secret=False,
        is_weak=True,
        group=2,
        cue=_SEPARATOR,
    ),
    SecretPattern(
        "endpoint",
        rf"(?i)(?<![a-z])([a-z]{{2,12}}+://(?:[^\s/@]++@)?|(?:host|hostname|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z]+://))"
        r"([a-z0-9][a-z0-9.-]*(?::[0-9]+)?)",
        is_secret=False,
        is_weak=True,
        group=2,
        cue=_SEPARATOR,
    ),
)
SECRET_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# Scopes are paragraphs, delimited by blank lines.
SCOPE_BREAK = r"\n[ \t\r]*\n"

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and detected ``spans``, sorted by start offset, then by the order of ``rules``.

    A span has a ``kind``, the ``start`` and exclusive ``end`` of the full match in code points, and
    the ``value_start`` of its sensitive value. Spans of different kinds may overlap. Complementary
    matches are paired if they are in the same paragraph and at most ``reach`` code points apart.

    Null and empty texts have no spans, and long texts are not truncated. Rows with null or duplicate
    ids get the spans of their own text. Other columns are ignored, and empty input returns an empty result.
    """
    keyed_df = wrap_documents(docs, id_col, text_col)
    kind_names = lit([rule.name for rule in rules])
    sorted_spans = sort_array(
        collect_list(struct("start", "kind", "end", "value_start"))
    )
    named_spans = transform(
        sorted_spans,
        lambda span: struct(
            kind_names[span.kind], span.start, span.end, span.value_start
        ),
    )
    with workspace(docs.sparkSession) as ws:
        spans_df = (
            _filter_findings(ws, keyed_df, rules, reach)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(named_spans.cast(_SPANS_TYPE).alias("spans"))
        )
        spans_df = scratch.broadcast_if_small(ws.gathered(spans_df))
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE))
    return keyed_df.join(spans_df, DOC_KEY_COLUMNS, "left").select(
        col("id").alias(id_col), spans_or_empty.alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Return all rows, substituting ``replacement`` for each value that ``find_secrets`` reports.

    Overlapping or adjacent values get a single replacement. For redacted texts, ``length_col`` is set to
    the new length in code points. Other columns and texts without findings (including nulls) are unchanged.
    """
    keyed_df = wrap_documents(docs, id_col, text_col)
    with workspace(docs.sparkSession) as ws:
        spans_df = _filter_findings(ws, keyed_df, rules, reach).select(
            *DOC_KEY_COLUMNS, col("value_start").alias("start"), "end"
        )
        redacted_df = replace_spans(
            keyed_df, ws.gathered(merge_spans(spans_df)), replacement
        )
    updates = {text_col: col("edited")} | (
        {length_col: length("edited")} if length_col else {}
    )
    return unwrap_documents(
        redacted_df,
        {name: coalesce(value, col("row")[name]) for name, value in updates.items()},
    )


def _filter_findings(
    ws: Workspace, keyed_df: DataFrame, rules: Sequence[SecretPattern], reach: int
) -> DataFrame:
    """Return all strong matches, plus weak matches with a complementary match within ``reach`` code points."""
    if reach < 1:
        raise ValueError("reach must be positive")
    candidates_df = ws.store(_extract_candidates(keyed_df, rules))
    weak_df = candidates_df.filter("is_weak")

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = sequence(
            floor((col("start") - margin) / reach), floor((col("end") + margin) / reach)
        )
        return df.withColumn("bin", explode(bins))

    # Binning turns the range join into an equi-join in which each join key covers a few hundred characters.
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}")
        for name in (*DOC_KEY_COLUMNS, "scope", "bin")
    ]
    is_nearby = expr(
        f"other.start <= weak.end + {reach} AND weak.start <= other.end + {reach}"
    )
    is_complementary = col("weak.is_secret") != col("other.is_secret")
    paired_df = explode_bins(weak_df, reach).alias("weak")
    paired_df = paired_df.join(
        explode_bins(candidates_df, 0).alias("other"),
        [*key_conditions, is_nearby, is_complementary],
        "left_semi",
    )
    return candidates_df.filter("NOT is_weak").unionByName(
        paired_df.drop("bin").distinct()
    )


def _extract_candidates(
    keyed_df: DataFrame, rules: Sequence[SecretPattern]
) -> DataFrame:
    """Extract candidate matches, computing their offsets as running sums of match and gap lengths.

    Each text is scanned once per prefilter. A rule's own regex scans the full text only when it has a
    match, in order to measure the gaps.
    """

    def rule_field(field: str) -> Column:
        return lit([getattr(rule, field) for rule in rules])[col("kind")]

    def filter_lines(prefilter: str) -> Column:
        return array_join(
            F.filter(split("text", "\n"), lambda line: line.rlike(prefilter)), "\n"
        )

    prefilters = sorted({rule.cue for rule in rules})
    lines_by_prefilter = map_from_arrays(
        lit(prefilters), array(*map(filter_lines, prefilters))
    )
    values = [
        regexp_extract_all(col("by_cue")[rule.cue], lit(rule.pattern), rule.group)
        for rule in rules
    ]
    extracted_df = keyed_df.select(
        *DOC_KEY_COLUMNS, "text", lines_by_prefilter.alias("by_cue")
    )
    extracted_df = extracted_df.select(
        "*", posexplode(array(*values)).alias("kind", "values")
    )
    segments = arrays_zip(
        F.slice(split("text", rule_field("pattern")), 1, size("values")).alias("gap"),
        regexp_extract_all(
            col("by_cue")[rule_field("cue")], rule_field("pattern"), 0
        ).alias("match"),
        col("values").alias("value"),
    )
    matches_df = extracted_df.filter(size("values") > 0).select(
        *DOC_KEY_COLUMNS, "kind", posexplode(segments).alias("number", "piece")
    )
    lengths_df = matches_df.select(
        *DOC_KEY_COLUMNS,
        "kind",
        "number",
        *(length(f"piece.{name}").alias(name) for name in ("gap", "match", "value")),
        regexp_count("piece.gap", lit(SCOPE_BREAK)).alias("breaks"),
    ).distinct()
    window = Window.partitionBy(*DOC_KEY_COLUMNS, "kind").orderBy("number")
    offsets_df = lengths_df.withColumns(
        {
            "end": F.sum(col("gap") + col("match")).over(window),
            "scope": F.sum("breaks").over(window),
        }
    )
    return offsets_df.filter(
        col("value").between(rule_field("min_length"), rule_field("max_length"))
    ).select(
        *DOC_KEY_COLUMNS,
        "scope",
        "kind",
        rule_field("is_secret").alias("is_secret"),
        rule_field("is_weak").alias("is_weak"),
        (col("end") - col("match")).alias("start"),
        (col("end") - col("value")).alias("value_start"),
        "end",
    )
