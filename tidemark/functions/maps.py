"""Map columns as canonical text.

Spark refuses maps in equality, grouping, `distinct` and set operations, and
plain `to_json` keeps a map's insertion order. Sorting the entries by key
first gives one text per set of pairs: keys ascending by code point (Spark
compares strings by their UTF-8 bytes, which is code point order), no blanks,
`{}` for an empty map and null for a null map.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_map_json(col) -> Column:
    """Canonical JSON text of a `map<string,string>` column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))))


def map_text(name: str = "extras") -> Column:
    """`canonical_map_json` kept under the column's own name."""
    return canonical_map_json(name).alias(name)


def canonical_map_sql(col: str) -> str:
    """The same canonical text as a DuckDB SQL expression, for reference queries."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE '{{' || coalesce(array_to_string("
        f"list_transform(list_sort(map_keys({col})), lambda k: to_json(k) || ':' || "
        f"coalesce(to_json({col}[k]), 'null')), ','), '') || '}}' END"
    )
