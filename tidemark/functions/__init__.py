"""Column expressions: canonical map text, strict dates, name keys, row images."""

from tidemark.functions.maps import canonical_map_json, map_text

__all__ = [
    "canonical_map_json",
    "map_text",
]
