"""Column expressions shared by every job. All are built-in Spark expressions."""

from feedmart.functions.keys import link_id, object_key, url_key, url_key_id
from feedmart.functions.measures import (
    DECIMAL_TEXT, is_decimal_text, known_mass_text, known_text, parse_measure,
    parse_mass, parse_height, to_money,
)
from feedmart.functions.rounding import exact_mean_2dp, exact_share_2dp, round_2dp

__all__ = [
    "DECIMAL_TEXT", "exact_mean_2dp", "exact_share_2dp", "is_decimal_text", "known_mass_text",
    "known_text", "link_id", "object_key", "parse_height", "parse_mass", "parse_measure",
    "round_2dp", "to_money", "url_key", "url_key_id",
]
