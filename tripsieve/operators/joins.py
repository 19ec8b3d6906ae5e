"""Null-safe joins between rows and per-group data. Null keys match each other, as in ``groupBy``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tripsieve.sources.scratch import materialize_with_size_check, stored

# Number of most frequent keys that bypass the shuffle join. Any other key has at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality is cheaper, and equivalent when the left key is not nullable.
    operators = {key: "<=>" if left.schema[key].nullable else "=" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` {operators[key]} `{alias}`" for key, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class Lookup:
    """A materialized lookup ``table`` with a few rows per key, for joining to data whose keys may be skewed."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        self.table, self._is_small = materialize_with_size_check(df)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table with an inner or left join.

        A small table is broadcast in full. For a large table, only the entries for the most frequent
        keys are broadcast, and the remaining rows, which have no hot keys, use a shuffle join.
        """
        keys = self._keys
        if self._is_small:
            return null_safe_join(rows, broadcast(self.table), keys, how)
        top_key_counts = (
            rows.groupBy(*keys).count().orderBy(desc("count")).limit(HOT_KEYS)
        )
        hot_keys = broadcast(stored(top_key_counts.select(*keys)))
        hot_entries = broadcast(null_safe_join(self.table, hot_keys, keys, "left_semi"))
        hot_rows = null_safe_join(
            null_safe_join(rows, hot_keys, keys, "left_semi"), hot_entries, keys, how
        )
        return hot_rows.union(
            null_safe_join(
                null_safe_join(rows, hot_keys, keys, "left_anti"), self.table, keys, how
            )
        )
