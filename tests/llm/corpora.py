"""Synthetic test corpora and simple reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from pathlib import Path

import duckdb

from tripsieve.sources.literals import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "version",
    "row",
    "key",
    "item",
    "start",
    "count",
    "kept",
    "cuts",
    "lines",
    "profile",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopéñ", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = random_text(rng.getrandbits(40), 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n"),
        (1004, "\n".join(random_text(9000 + line, 400) for line in range(50))),
        (1005, random_text(91, 70)),
        (1005, random_text(91, 70)),
        (1006, random_text(92, 70)),
        (1006, random_text(93, 70)),
        (None, random_text(94, 70)),
        (None, None),
        (-7, "😀 日本語 x\x00y İ"),
    ]


def make_documents_df(spark, rows: Iterable[tuple], partitions: int = 3):
    """Build a DataFrame of ids and texts, plus extra columns whose names collide with the operators' internal ones."""
    schema = {"doc_id": "bigint", "text": "string"}
    docs = create_small_dataframe(spark, rows, schema).repartition(partitions)
    return docs.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "CAST(NULL AS string) AS lang",
    )


def has_other_columns(row: dict) -> bool:
    return (
        all(row[name] == name for name in CONFLICTING_COLUMNS) and row["lang"] is None
    )


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def are_similar(ours: frozenset, theirs: frozenset, percent: int = 75) -> bool:
    return bool(ours) and 100 * len(ours & theirs) >= percent * len(ours | theirs)


def brute_force_components(
    values: list, is_linked: Callable
) -> tuple[list[set[int]], list[int]]:
    """Compare all pairs and return each value's connected component (as a set of indices) and its degree."""
    components = [{i} for i in range(len(values))]
    degrees = [0] * len(values)
    for a, b in combinations(range(len(values)), 2):
        if is_linked(values[a], values[b]):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    return components, degrees


def min_id(ids: Iterable[Hashable]) -> Hashable:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def run_reference_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()
