"""Conversations as one training text each, with the parts that the loss counts.

A message's content is a list of typed parts. Text is escaped so that it can't
hold a mark of the template; an image, a sound or a document becomes a numbered
placeholder, and its reference is kept beside the text with the number of tokens
that the placeholder stands for. Escaping is reversible: ``read_back`` gives the
messages again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
#: Tokens that a placeholder stands for, unless its part says.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
CONTENT = "array<struct<type:string,text:string,uri:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    """The text without the template's opening mark; backslashes are doubled."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(OPEN), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit(OPEN)), F.lit("\\\\"), F.lit("\\"))


def escape_name(name: Column) -> Column:
    """A role or part type, which may hold neither the opening nor the closing mark."""
    return F.replace(escape(name), F.lit(CLOSE), F.lit("|\\>"))


def unescape_name(name: Column) -> Column:
    return F.replace(F.replace(F.replace(name, F.lit("<\\|"), F.lit(OPEN)), F.lit("|\\>"), F.lit(CLOSE)), F.lit("\\\\"), F.lit("\\"))


def text_content(text: Column | str) -> Column:
    """A plain text as the content of a message."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array(F.struct(F.lit("text").alias("type"), column.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(0).cast("long").alias("tokens")))


def _visit(part: Column) -> Column:
    """The text of one part: itself, escaped, or a placeholder."""
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit(f"{OPEN}part:"), escape_name(F.coalesce(part["type"], F.lit("unknown"))), F.lit(CLOSE)))


def _joined(pieces: Column) -> Column:
    """The visited parts as one text; an opening mark that two text parts would form together is escaped, too."""

    def add(said: Column, piece: Column) -> Column:
        forms_mark = said.endswith(OPEN[0]) & piece.startswith(OPEN[1])
        return F.concat(said, F.when(forms_mark, "\\").otherwise(""), piece)

    return F.aggregate(pieces, F.lit(""), add)


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``content``.

    ``formatted`` is the text. ``pieces`` are its parts in order, each with ``loss``:
    true for what an assistant said, false for marks and other roles.
    ``attachments`` has the type, reference and tokens of each placeholder in order,
    ``attachment_tokens`` their sum. Messages are ordered by turn, nulls first, then
    role and content. A null content is empty, a null role is written as an
    empty one. Repeated messages stay. Other columns are ignored.
    """
    parts = F.coalesce("content", F.array().cast(CONTENT))
    known = F.create_map(*(F.lit(x) for kind in PART_TOKENS.items() for x in kind))
    attached = F.transform(
        F.filter(parts, lambda p: ~F.coalesce(p["type"] == "text", F.lit(False))),
        lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), F.coalesce(p["tokens"], known[F.coalesce(p["type"], F.lit("unknown"))].cast("long"), F.lit(0)).alias("tokens")),
    )
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        _joined(F.transform(parts, _visit)).alias("said"), attached.alias("attached"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "said", "attached"))).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        _piece(F.concat(F.lit(OPEN), escape_name(t["role"]), F.lit(f"{CLOSE}\n")), F.lit(False)),
        _piece(t["said"], t["role"] == "assistant"),
        _piece(F.lit(f"{END}\n"), F.lit(False)),
    )))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return ordered.select("conv_id", pieces.alias("pieces"), attachments.alias("attachments")).select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces", "attachments",
        F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("attachment_tokens"),
    )


def read_back(formatted: Column | str) -> Column:
    """The (role, text) of each message of a formatted conversation; placeholders stay as they are."""
    messages = F.split(formatted, r"<\|end\|>\n")

    def message(held: Column) -> Column:
        role, text = (F.split(held, r"\|>\n", 2)[k] for k in (0, 1))
        return F.struct(unescape_name(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(messages, 1, F.size(messages) - 1), message)
