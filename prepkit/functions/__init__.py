"""Column expressions built from Spark's built-in functions (no Python UDFs)."""
from prepkit.functions.missing import is_missing, is_float_type, missing_to_null
from prepkit.functions.random import uniform_draw
from prepkit.functions.text import ASCII_PUNCTUATION, digit_ratio, punctuation_ratio
from prepkit.functions.vectors import probability_of, sparse_to_dense, vector_to_dense

__all__ = [
    "ASCII_PUNCTUATION",
    "digit_ratio",
    "is_float_type",
    "is_missing",
    "missing_to_null",
    "probability_of",
    "punctuation_ratio",
    "sparse_to_dense",
    "uniform_draw",
    "vector_to_dense",
]
