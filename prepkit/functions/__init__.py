"""Column expressions shared by the operators; all are built-in Spark expressions."""

from prepkit.functions.geo import haversine_metres, haversine_miles
from prepkit.functions.text import punct_words, space_tokens, WORD_SEPARATORS
from prepkit.functions.times import parse_ride_time

__all__ = [
    "haversine_metres",
    "haversine_miles",
    "punct_words",
    "space_tokens",
    "WORD_SEPARATORS",
    "parse_ride_time",
]
