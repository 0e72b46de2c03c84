"""Column expressions shared by the sources and operators."""

from linkrank.functions.links import exact_links, substring_links
from linkrank.functions.numbers import parse_decimal, parse_int32
from linkrank.functions.timestamps import format_iso_utc, parse_iso_ms, ms_to_timestamp_ntz
from linkrank.functions.tokens import space_tokens, whitespace_tokens

__all__ = [
    "exact_links", "substring_links", "parse_decimal", "parse_int32",
    "format_iso_utc", "parse_iso_ms", "ms_to_timestamp_ntz",
    "space_tokens", "whitespace_tokens",
]
