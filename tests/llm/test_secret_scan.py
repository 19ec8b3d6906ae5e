import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import make_documents_df, has_other_columns, edge_case_rows
from tests.support import collect_by_key, collect_rows
from tripsieve.llm import queries, secret_scan

# All credentials and addresses in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "TESTONLY" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_RANDOM_SECRET = "MadeUp0Value" * 3


def strong_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, texts, patterns=secret_scan.SECRET_PATTERNS):
    findings = collect_by_key(
        secret_scan.find_secrets(make_documents_df(spark, enumerate(texts)), patterns),
        "doc_id",
    )
    return [findings[doc_id]["spans"] for doc_id in range(len(texts))]


@pytest.mark.usefixtures("large_input_plans")
def test_strong_spans_match_reference_regexes_on_random_fragments(spark):
    fragments = [
        "Token",
        "api_key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀é",
        "abc",
        "AKIA",
    ]
    fragments += [FAKE_ACCESS_KEY, FAKE_HEX_SECRET, FAKE_HEX_SECRET[:23]]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(300)
    ] + [f"{FAKE_HEX_SECRET} " * 20_000]
    strong_kinds = {pattern.name for pattern in secret_scan.STRONG_PATTERNS}
    for text, spans in zip(texts, scan_spans(spark, texts)):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in strong_kinds
        ]
        assert actual == strong_spans(text)


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        FAKE_RANDOM_SECRET: [],
        "user=ann host=db.example.test": [],
        f"pwd=hunter2 {FAKE_RANDOM_SECRET}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_RANDOM_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_RANDOM_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_RANDOM_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_RANDOM_SECRET}{'é' * 256}{FAKE_ACCESS_KEY}": [
            ("random", FAKE_RANDOM_SECRET),
            ("access", FAKE_ACCESS_KEY),
        ],
        f"{FAKE_RANDOM_SECRET}{'é' * 257}{FAKE_ACCESS_KEY}": [
            ("access", FAKE_ACCESS_KEY)
        ],
        "login: ann\npassword: abc": [("identifier", "ann"), ("short_assign", "abc")],
        "db://ann:pw@db.example.test:54/x": [
            ("endpoint", "db.example.test:54"),
            ("url_password", "pw"),
        ],
        "see https://example.test/a token=abcdef": [
            ("endpoint", "example.test"),
            ("assign", "abcdef"),
        ],
    }
    for (text, expected), spans in zip(cases.items(), scan_spans(spark, list(cases))):
        assert [
            (span["kind"], text[span["value_start"] : span["end"]]) for span in spans
        ] == expected, text


def test_line_prefilter_does_not_drop_spans(spark):
    fragments = [
        "token",
        "pin",
        "user",
        "host",
        "db://",
        "a:b@",
        "=",
        " : ",
        "'",
        " ",
        "\n",
        "\r\n",
        "\n\n",
    ]
    fragments += ["😀", "abc", FAKE_ACCESS_KEY, FAKE_HEX_SECRET, FAKE_RANDOM_SECRET]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(500)
    ]
    actual = scan_spans(spark, texts)
    assert actual == scan_spans(
        spark,
        texts,
        [pattern._replace(cue="") for pattern in secret_scan.SECRET_PATTERNS],
    )
    assert {span["kind"] for spans in actual for span in spans} == {
        pattern.name for pattern in secret_scan.SECRET_PATTERNS
    }


def test_redaction_masks_each_value_once_and_preserves_other_data(spark):
    secret_rows = [
        (1, f'😀 token = "{FAKE_HEX_SECRET}" é\n'),
        (2, f"{FAKE_ACCESS_KEY} and {FAKE_HEX_SECRET}"),
        (2, f"{FAKE_ACCESS_KEY} and {FAKE_HEX_SECRET}"),
        (None, FAKE_HEX_SECRET),
    ]
    masked_rows = [
        (1, '😀 token = "***" é\n'),
        (2, "*** and ***"),
        (2, "*** and ***"),
        (None, "***"),
    ]
    docs = make_documents_df(spark, secret_rows + edge_case_rows()).selectExpr(
        "*", "-1L AS n_chars"
    )
    result = secret_scan.redact_secrets(docs, "***", length_col="n_chars")
    expected = [(doc_id, text, len(text)) for doc_id, text in masked_rows] + [
        (doc_id, text, -1) for doc_id, text in edge_case_rows()
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["n_chars"]) for row in collect_rows(result)
    ) == Counter(expected)
    assert result.dtypes == docs.dtypes and all(
        map(has_other_columns, collect_rows(result))
    )


def test_edge_case_rows_have_no_spans_and_empty_input_returns_no_rows(spark):
    findings = collect_rows(
        secret_scan.find_secrets(make_documents_df(spark, edge_case_rows()))
    )
    assert [row["spans"] for row in findings] == [[]] * len(edge_case_rows())
    assert secret_scan.find_secrets(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_regexes(spark, data_dir):
    findings = collect_by_key(queries.secret_findings(spark, data_dir), "doc_id")
    assert any(row["spans"] for row in findings.values())
    for doc in collect_rows(queries.table(spark, data_dir, "documents")):
        row, spans = findings[doc["doc_id"]], strong_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
