"""Chat records of many layouts as one training format with a loss mask.

A record's layout is told by its nested field paths: their hash selects a declarative mapping to turns
of role and text.  Turns are written with control strings; where a text contains one it is escaped,
so that the output can be read back exactly.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURNS = "array<struct<role:string,text:string>>"
#: Names that datasets use for the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _field(path: str, kind: str = "string") -> Column:
    return F.try_variant_get("record", f"$.{path}", kind)


def _pair(prompt: Column, answer: str) -> Column:
    return F.array(
        F.struct(F.lit("user").alias("role"), prompt.alias("text")),
        F.struct(F.lit("assistant").alias("role"), _field(answer).alias("text")),
    )


def _list(path: str, role: str, text: str) -> Column:
    turns = _field(path, f"array<struct<{role}:string,{text}:string>>".replace("from:", "`from`:"))
    return F.transform(turns, lambda t: F.struct(t[role].alias("role"), t[text].alias("text")))


#: Field paths of each layout, and the turns of a record with them.
LAYOUTS: dict[str, Callable[[], Column]] = {
    "role text": lambda: F.array(F.struct(_field("role").alias("role"), _field("text").alias("text"))),
    "content role": lambda: F.array(F.struct(_field("role").alias("role"), _field("content").alias("text"))),
    "messages[].content messages[].role": lambda: _list("messages", "role", "content"),
    "conversations[].from conversations[].value": lambda: _list("conversations", "from", "value"),
    "completion prompt": lambda: _pair(_field("prompt"), "completion"),
    "prompt response": lambda: _pair(_field("prompt"), "response"),
    "answer question": lambda: _pair(_field("question"), "answer"),
    "instruction output": lambda: _pair(_field("instruction"), "output"),
    "input instruction output": lambda: _pair(
        F.concat_ws("\n\n", _field("instruction"), F.nullif(_field("input"), F.lit(""))), "output"
    ),
}


def _schema_of(paths: str) -> str:
    """The schema text of a record with these field paths, without types."""
    fields, name = [], ""
    for path in paths.split():
        name, _, inner = path.partition("[].")
        fields.append(inner or name)
    body = f"OBJECT<{', '.join(fields)}>"
    return f"OBJECT<{name}: ARRAY<{body}>>" if "[]." in paths else body


def layout_fingerprint(record: str | Column) -> Column:
    """Hash of a record's nested field paths; value types do not matter."""
    nested = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]+\))?", "")
    return F.xxhash64(nested)


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id, turn, part, role and text of ``records`` (conv_id, turn, record as a VARIANT).

    A record may hold one turn or many; ``part`` counts them.  Other names of a role become the usual ones.
    NULL texts and roles are empty.  A record of an unknown layout fails, so that no text is lost silently.
    """
    unknown = F.raise_error(F.concat(F.lit("unknown record layout: "), F.schema_of_variant("record"))).cast(_TURNS)
    turns = unknown
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(_schema_of(paths))), mapping()).otherwise(turns)
    usual = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return (
        records.withColumn("fingerprint", layout_fingerprint("record"))
        .select("conv_id", "turn", F.posexplode(turns).alias("part", "value"))
        .select(
            *("conv_id", "turn", "part"),
            F.coalesce(usual[F.col("value.role")], "value.role", F.lit("")).alias("role"),
            F.coalesce("value.text", F.lit("")).alias("text"),
        )
    )


def escape(text: str | Column) -> Column:
    """``text`` without control strings: backslashes doubled, then one put into each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str | Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``segments`` (text, loss), which joined in order are the training text.

    ``loss`` marks what a model learns to write: the texts of assistant turns.  Turns are ordered by turn and
    part, ties by role and text, and repeated rows are turns of their own.  Rows without conv_id form
    one conversation.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "part", "role", "text")))
    segments = F.flatten(
        F.transform(
            ordered,
            lambda t: F.array(
                F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return turns.groupBy("conv_id").agg(segments.alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """conv_id, the turns and the loss text, taken from the output of ``format_conversations`` alone."""
    whole = F.array_join("segments.text", "")
    blocks = F.filter(F.split(whole, TURN.replace("|", "\\|")), lambda _, at: at > 0)
    turns = F.transform(
        blocks,
        lambda b: F.struct(
            unescape(F.substring_index(b, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(b, TEXT, -1), END, 1)).alias("text"),
        ),
    )
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select(
        "conv_id",
        F.length(whole).cast("long").alias("formatted_chars"),
        turns.alias("turns"),
        F.array_join(learned, "").alias("loss_text"),
    )
