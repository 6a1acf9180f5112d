"""Splitting text the way ``java.lang.String.split`` does.

``F.split`` keeps empty tokens at the end of a string, while the JVM's
``String.split`` drops them and returns the whole input when nothing matches.
Jobs that count words or parse ``k:v;k:v`` attributes rely on the JVM rules:

* ``'a,,b,,'`` gives ``a``, ``''``, ``b``;
* ``',a'`` gives ``''``, ``a``;
* ``',,'`` gives no token;
* ``''`` gives one empty token;
* NULL gives NULL (no rows once exploded).

Everything here is a native column expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally.

    One character stays one character (escaped if need be): Java splits on that
    without its regular-expression engine.
    """
    if len(text) == 1:
        return "\\" + text if text in ".$|()[{^?*+\\" else text
    if "\\E" in text:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
    return "\\Q" + text + "\\E"


def _drop_trailing_empty(tokens: Column) -> Column:
    # 1-based position, in the reversed array, of the first non-empty token;
    # 0 when every token is empty.
    from_end = F.array_position(F.transform(F.reverse(tokens), lambda t: t != F.lit("")), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(tokens) - from_end + 1)
    return F.slice(tokens, F.lit(1), keep.cast("int"))


def split_tokens(col: Column | str, pattern: str = ",", *, regex: bool = False) -> Column:
    """Split ``col`` into ``array<string>`` with ``String.split`` semantics.

    ``pattern`` is a literal separator unless ``regex`` is true, in which case it
    is a Java regular expression. Trailing empty tokens are dropped; a string
    with no match at all (including ``''``) is returned whole.
    """
    col = F.col(col) if isinstance(col, str) else col
    if len(pattern) == 1 and not regex:
        text = F.rtrim(col, F.lit(pattern))
        only_separators = (text == "") & (col != "")
        return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(text, literal_pattern(pattern), -1))
    tokens = F.split(col, pattern if regex else literal_pattern(pattern), -1)
    return F.when(F.size(tokens) == 1, tokens).otherwise(_drop_trailing_empty(tokens))


def explode_pairs(col: Column | str, pair_sep: str = ";", kv_sep: str = ":") -> Column:
    """Parse ``k:v;k:v`` text into ``array<struct<col1, col2>>``.

    The text is split at ``pair_sep`` and each piece at ``kv_sep``, both with
    ``String.split`` rules; ``col1`` is the first part and ``col2`` the second,
    NULL where missing, later parts ignored. So ``k`` and ``k:`` give
    ``(k, NULL)``, ``:v`` gives ``('', v)``, ``:`` gives ``(NULL, NULL)`` and
    ``k:v:z`` gives ``(k, v)``. Repeated keys are kept, which is why this is not
    a ``MapType``. Use with ``F.inline`` to get one row per pair.
    """
    pieces = split_tokens(col, pair_sep)

    def to_pair(piece: Column) -> Column:
        parts = split_tokens(piece, kv_sep)
        return F.struct(F.get(parts, 0).alias("col1"), F.get(parts, 1).alias("col2"))

    return F.transform(pieces, to_pair)


# A field is an optionally signed run of ASCII digits; range is checked by the cast.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_name_age(col: Column | str, sep: str = " ") -> Column:
    """Parse a ``name age [extra...]`` line into ``struct<name, age, error>``.

    The line is split at every single ``sep`` with trailing empty fields
    dropped. ``error`` is ``missing_age`` when fewer than two fields remain,
    ``bad_age`` when the second is not an optionally signed ASCII decimal
    integer within the 32-bit range, and NULL for a valid line. ``name`` and
    ``age`` are NULL unless the line is valid; later fields are ignored.
    """
    fields = split_tokens(col, sep)
    second = F.get(fields, 1)
    age = F.when(second.rlike(_INTEGER_TEXT), second.try_cast("int"))
    error = (
        F.when(F.coalesce(F.size(fields), F.lit(0)) < 2, F.lit("missing_age"))
        .when(age.isNull(), F.lit("bad_age"))
    )
    valid = error.isNull()
    return F.struct(
        F.when(valid, F.get(fields, 0)).alias("name"),
        F.when(valid, age).alias("age"),
        error.alias("error"),
    )


def split_tokens_sql(text: str, pattern: str) -> str:
    """SQL text of :func:`split_tokens` for SQL expressions ``text`` and regex ``pattern``."""
    tokens = f"split({text}, {pattern}, -1)"
    from_end = f"array_position(transform(reverse({tokens}), t -> t != ''), true)"
    keep = f"CAST(CASE WHEN {from_end} = 0 THEN 0 ELSE size({tokens}) - {from_end} + 1 END AS INT)"
    return f"CASE WHEN size({tokens}) = 1 THEN {tokens} ELSE slice({tokens}, 1, {keep}) END"


def explode_pairs_sql(text: str, pair_sep: str = ";", kv_sep: str = ":") -> str:
    """SQL text of :func:`explode_pairs` (an ``array<struct<col1, col2>>``)."""
    pieces = _split_at_sql(text, pair_sep)
    parts = _split_at_sql("piece", kv_sep)
    return f"transform({pieces}, piece -> named_struct('col1', get({parts}, 0), 'col2', get({parts}, 1)))"


def _split_at_sql(text: str, separator: str) -> str:
    """SQL text that splits ``text`` at a literal ``separator``."""
    pattern = _sql_string(literal_pattern(separator))
    if len(separator) > 1:
        return split_tokens_sql(text, pattern)
    trimmed = f"trim(TRAILING {_sql_string(separator)} FROM {text})"
    return f"CASE WHEN {trimmed} = '' AND {text} != '' THEN CAST(array() AS ARRAY<STRING>) ELSE split({trimmed}, {pattern}, -1) END"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
