"""Chat formatting for conversations delivered in different layouts.

A layout is recognised by its schema: the nested field paths are hashed, and
the hash selects a declarative mapping to canonical turns (conversation, turn
number, role, text). Turns are then joined into one text per conversation with
control strings around each turn, and a mask marks what the assistant said.

Texts may contain the control strings themselves. A backslash is put into every
``<|`` of a text, one more where backslashes already stand between the two
characters, so no text can open or close a turn and the original is restored
exactly. NULL roles and texts count as empty, turns with equal numbers are
ordered by role and text, turns without a number come last, and repeated rows
stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.common import let

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
ROLE_NAMES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``rows`` names the columns (turn, role, text) of a table with one row per
    turn. ``items`` names an array of turns and its role and text fields.
    ``parts`` lists the turns of a row as (role, fields joined by a blank line).
    """

    rows: tuple[str, str, str] | None = None
    items: tuple[str, str, str] | None = None
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> frozenset[str]:
        if self.rows:
            return frozenset(self.rows)
        if self.items:
            array, role, text = self.items
            return frozenset({array, f"{array}.{role}", f"{array}.{text}"})
        return frozenset(f for _, fields in self.parts for f in fields)


LAYOUTS = (
    Layout(rows=("turn", "role", "text")),
    Layout(items=("messages", "role", "content")),
    Layout(items=("conversations", "from", "value")),
    Layout(parts=(("system", ("system",)), ("user", ("prompt",)), (ASSISTANT, ("response",)))),
    Layout(parts=(("user", ("prompt",)), (ASSISTANT, ("response",)))),
    Layout(parts=(("user", ("prompt",)), (ASSISTANT, ("completion",)))),
    Layout(parts=(("user", ("instruction", "input")), (ASSISTANT, ("output",)))),
    Layout(parts=(("user", ("instruction",)), (ASSISTANT, ("output",)))),
    Layout(parts=(("user", ("question",)), (ASSISTANT, ("answer",)))),
)


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all fields, also those of structs inside arrays."""
    while isinstance(schema, T.ArrayType):
        schema = schema.elementType
    if not isinstance(schema, T.StructType):
        return set()
    found = set()
    for field in schema.fields:
        path = prefix + field.name
        found |= {path} | field_paths(field.dataType, path + ".")
    return found


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def select_layout(schema: T.StructType, layouts: Iterable[Layout] = LAYOUTS) -> Layout:
    """The layout with the schema's fingerprint.

    Further columns do not matter: without an exact match, the fingerprint of
    the fields that a layout knows is compared, the layout with most fields
    first.
    """
    paths = field_paths(schema)
    known = {fingerprint(layout.paths()): layout for layout in layouts}
    exact = known.get(fingerprint(paths))
    if exact:
        return exact
    for mark, layout in sorted(known.items(), key=lambda x: -len(x[1].paths())):
        if fingerprint(paths & layout.paths()) == mark:
            return layout
    raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")


def canonical_turns(df: DataFrame, conv_id: str = "conv_id",
                    layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """Rows (conv_id, turn, role, text) of a table in any known layout.

    ``conv_id`` names the column that tells conversations apart. Parts that are
    NULL or empty give no turn.
    """
    layout = select_layout(df.schema, layouts)
    key = F.col(conv_id).alias("conv_id")
    if layout.rows:
        turn, role, text = layout.rows
        return df.select(key, F.col(turn).cast("long").alias("turn"),
                         F.col(role).cast("string").alias("role"),
                         F.col(text).cast("string").alias("text"))
    if layout.items:
        array, role_field, text_field = layout.items
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        return df.select(key, F.posexplode(array).alias("turn", "item")).select(
            "conv_id", F.col("turn").cast("long"),
            F.coalesce(names[F.col("item")[role_field]], F.col("item")[role_field]).alias("role"),
            F.col("item")[text_field].alias("text"))
    turns = F.array(*[F.struct(
        F.lit(role).alias("role"),
        F.concat_ws("\n\n", *[F.nullif(F.col(f).cast("string"), F.lit("")) for f in fields]
                    ).alias("text")) for role, fields in layout.parts])
    return df.select(key, F.posexplode(F.filter(turns, lambda t: t["text"] != "")).alias(
        "turn", "item")).select("conv_id", F.col("turn").cast("long"), "item.role", "item.text")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans``.

    A span gives the turn (from 0) and the start (from 1) and length, in
    characters of ``formatted``, of one assistant text.
    """
    role = F.coalesce("role", F.lit(""))
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), role, "text")
    rendered = turns.select(
        "conv_id", (F.row_number().over(order) - 1).alias("at"), (role == ASSISTANT).alias("loss"),
        F.length(head).alias("head"), F.length(body).alias("length"),
        F.concat(head, body, F.lit(END + "\n")).alias("piece"))
    before = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("head") + 1
    placed = rendered.select("conv_id", F.struct(
        "at", "piece", "loss", start.alias("start"), F.col("length").cast("long").alias("length")
    ).alias("t"))
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join("t.piece", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["loss"]), lambda t: F.struct(
            t["at"].alias("turn"), t["start"].alias("start"), t["length"].alias("length"))
        ).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    pieces = F.split(formatted, START.replace("|", r"\|"))

    def turn(piece: Column) -> Column:
        return let(F.substring_index(piece, "\n", 1), lambda role: F.struct(
            _unescape_role(role).alias("role"),
            unescape(F.substring(piece, F.length(role) + 2,
                                 F.length(piece) - F.length(role) - len(END) - 2)).alias("text")))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text of a formatted conversation that the loss mask covers, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
