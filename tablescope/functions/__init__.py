"""Column expressions and SQL-callable functions."""
from tablescope.functions.strings import append_suffix, to_upper
from tablescope.functions.text import explode_pairs, literal_pattern, split_tokens

__all__ = [
    "append_suffix",
    "explode_pairs",
    "literal_pattern",
    "split_tokens",
    "to_upper",
]
