"""Constant hash tables for small dictionaries (word lists, lexicons).

A dictionary is shipped inside the plan as an array of B small maps, the
map at index pmod(xxhash64(key), B) holding the keys that hash there, so a
lookup is one hash and a probe of about one key. Spark's own map lookup
scans every key, which costs hundreds of comparisons per token for a real
word list. The table is a literal: no column carries it from row to row.

Tables are built from a DataFrame whose size is checked against a bound
first; callers take a distributed join path above it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TooLarge(Exception):
    """The dictionary exceeds the bound for shipping it inside the plan."""


def bucket_count(entries: int) -> int:
    b = 1
    while b < max(entries, 1):
        b <<= 1
    return b


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class HashedTable:
    """Groups of hashed dictionaries, one per group key (e.g. per language)."""

    def __init__(self, tables: dict, buckets: int, value_type: str):
        self.buckets = buckets
        self.value_type = value_type
        self.tables = tables
        self._json = None

    @classmethod
    def from_frame(cls, df: DataFrame, group: str | None, key: str, values: list[str], value_type: str,
                   max_entries: int, combine) -> "HashedTable":
        """Build from rows (group, key, values...); raises TooLarge above ``max_entries`` rows.

        The rows are read with a narrow scan (no shuffle) and hashed by
        Spark, so bucket numbers match lookups; ``combine(rows)`` turns the
        rows of one (group, key) into its value.
        """
        g = F.col(group) if group else F.lit("")
        picked = df.where(F.col(key).isNotNull()).select(
            g.alias("_g"), F.col(key).alias("_k"), F.xxhash64(key).alias("_h"), *values)
        rows = picked.limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            raise TooLarge(f"more than {max_entries} dictionary rows")
        grouped: dict = {}
        for r in rows:
            grouped.setdefault((r["_g"], r["_k"]), (r["_h"], []))[1].append(r)
        sizes: dict = {}
        for grp, _ in grouped:
            sizes[grp] = sizes.get(grp, 0) + 1
        buckets = bucket_count(max(sizes.values(), default=1))
        tables: dict = {}
        for (grp, k), (h, group_rows) in sorted(grouped.items()):
            table = tables.setdefault(grp, [dict() for _ in range(buckets)])
            table[h % buckets][k] = combine(group_rows)
        return cls(tables, buckets, value_type)

    def literal(self) -> Column:
        if self._json is None:
            self._json = json.dumps(self.tables, sort_keys=True, ensure_ascii=False)
        return F.from_json(F.lit(self._json), f"map<string,array<map<string,{self.value_type}>>>")

    def groups(self) -> list:
        return sorted(self.tables)

    def lookup(self, group: Column | None, key: Column) -> Column:
        """The value for ``key`` in ``group``'s table, or null."""
        table = self.literal()[group if group is not None else F.lit("")]
        return F.get(table, bucket_of(key, self.buckets))[key]
