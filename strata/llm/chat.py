"""Chat formatting: conversations in any known layout become canonical turns and one formatted text each.

Each record is a JSON object. Its nested field paths are hashed to a fingerprint, and the fingerprint selects a
declared mapping from that layout to turns, so that a new layout needs a new declaration and no new code. The
turns are then written with a template whose control strings cannot be imitated by the texts inside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let


class TurnList(NamedTuple):
    """A layout with a list of messages: where it is, and its fields for the role and the text."""

    items: str
    role: str
    text: str


class NamedFields(NamedTuple):
    """A layout with one field per turn: pairs of field and role, in order. Fields that are null are no turns."""

    turns: tuple[tuple[str, str], ...]


#: The layouts that can be read, each with its field paths; ``[]`` stands for the elements of a list.
LAYOUTS: dict[tuple[str, ...], TurnList | NamedFields] = {
    ("messages[].content", "messages[].role"): TurnList("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): TurnList("conversations", "from", "value"),
    ("prompt", "response"): NamedFields((("prompt", "user"), ("response", "assistant"))),
    ("input", "instruction", "output"): NamedFields(
        (("instruction", "system"), ("input", "user"), ("output", "assistant"))
    ),
}

#: Other names of roles in the known layouts.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: An opening bracket, with any backslashes after it, that starts a control string of this or another common template.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|</?SYS>>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|</?SYS>>|/?INST\])"

TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """Put a backslash into every control string in a text; strings that already hold some get one more."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def field_paths(record: Column) -> Column:
    """The nested field paths of a JSON object, sorted; null for anything else.

    Lists of objects are followed one level down, which is as deep as the declared layouts go.
    """
    fields = lambda text: F.coalesce(F.json_object_keys(text), F.array().cast("array<string>"))

    def below(name: Column) -> Column:
        path = F.concat(F.lit('$["'), name, F.lit('"]'))
        items = F.try_variant_get(F.try_parse_json(record), path, "array<string>")
        inner = F.array_distinct(F.flatten(F.transform(items, fields)))
        nested = lambda inner: F.transform(inner, lambda field: F.concat(name, F.lit("[]."), field))
        return let(inner, lambda inner: F.when(F.size(inner) > 0, nested(inner)).otherwise(F.array(name)))

    return F.array_sort(F.flatten(F.transform(F.json_object_keys(record), below)))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(record: Column, layout: TurnList | NamedFields) -> Column:
    """The turns of a record that has this layout. Null roles and texts count as empty."""
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if isinstance(layout, TurnList):
        parsed = F.from_json(record, f"{layout.items} array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        names = F.create_map(*(F.lit(word) for pair in ROLE_NAMES.items() for word in pair))
        role = lambda item: F.coalesce(F.try_element_at(names, item[layout.role]), item[layout.role])
        return F.transform(parsed[layout.items], lambda item: turn(role(item), item[layout.text]))
    parsed = F.from_json(record, ", ".join(f"`{field}` string" for field, _ in layout.turns))
    turns = lambda record: F.array(
        *(F.when(record[field].isNotNull(), turn(F.lit(role), record[field])) for field, role in layout.turns)
    )
    return F.filter(let(parsed, turns), lambda one: one.isNotNull())


def format_chats(records: DataFrame, *, record_column: str = "record") -> DataFrame:
    """Add ``layout``, ``turns`` and ``formatted`` to every record.

    ``layout`` is the fingerprint of the record's field paths. A record whose layout is not declared, that is not
    a JSON object or is null has null ``turns`` and ``formatted``. Columns of these names are replaced; all rows
    and other columns stay.
    """
    record, layout = F.col(record_column), F.col("layout")
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        known = fingerprint(F.array(*map(F.lit, paths)))
        turns = F.when(layout == known, canonical_turns(record, mapping)).otherwise(turns)
    written = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END + "\n"))
    return (
        records.withColumn("layout", fingerprint(field_paths(record)))
        .withColumn("turns", turns)
        .withColumn("formatted", F.array_join(F.transform("turns", written), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    pattern = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n"
    part = lambda group: F.regexp_extract_all(formatted, F.lit(pattern), F.lit(group))
    turn = lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.zip_with(part(1), part(2), turn)


def trained_text(turns: Column) -> Column:
    """The text under the loss mask: what the assistant says, and nothing between."""
    spoken = F.filter(turns, lambda turn: turn["role"] == "assistant")
    return F.array_join(F.transform(spoken, lambda turn: turn["text"]), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, the text under the loss mask, and their digests."""
    read = format_chats(records).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = trained_text(F.col("turns"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
