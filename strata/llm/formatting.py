"""Format conversations that arrive in different layouts as one chat template.

A record's nested field paths are hashed; the fingerprint selects a
declarative mapping from that layout to canonical (role, text) turns. The
template writes each turn as `<turn ROLE>TEXT</turn>`. The characters & < >
inside roles and texts are written as character references, so no text can
hold a mark of the template, and every text comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Names that speakers have in layouts with names of their own.
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Layouts by their field paths. `turns` names a list with its role and text fields, and `roles` what its role
#: names stand for, if they aren't kept; `fields` gives single fields and the role that each speaks in.
LAYOUTS = (
    {"paths": ("messages", "messages[].role", "messages[].content"), "turns": ("messages", "role", "content")},
    {"paths": ("conversations", "conversations[].from", "conversations[].value"), "turns": ("conversations", "from", "value"), "roles": SPEAKERS},
    {"paths": ("prompt", "response"), "fields": (("prompt", "user"), ("response", "assistant"))},
    {"paths": ("prompt", "completion"), "fields": (("prompt", "user"), ("completion", "assistant"))},
    {"paths": ("question", "answer"), "fields": (("question", "user"), ("answer", "assistant"))},
    {"paths": ("system", "prompt", "response"), "fields": (("system", "system"), ("prompt", "user"), ("response", "assistant"))},
    {"paths": ("instruction", "output"), "fields": (("instruction", "user"), ("output", "assistant"))},
    {"paths": ("instruction", "input", "output"), "fields": (("instruction", "user"), ("input", "user"), ("output", "assistant"))},
)
TURN = "struct<role:string,text:string>"


def _known() -> list[str]:
    return sorted({p for layout in LAYOUTS for p in layout["paths"]})


def fingerprint(record: Column) -> Column:
    """Hash of the field paths of a JSON record that any layout uses; other fields don't count."""
    paths = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))
    for name in sorted({layout["turns"][0] for layout in LAYOUTS if "turns" in layout}):
        inner = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
        paths = F.concat(paths, F.coalesce(_prefixed(inner, f"{name}[]."), F.array().cast("array<string>")))
    return F.xxhash64(F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, _known())))))


def _prefixed(names, prefix: str) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(prefix), name))


def canonical_turns(record: Column) -> Column:
    """A JSON record's turns as array<struct<role, text>>; null if no layout has its fingerprint."""
    found, turns = fingerprint(record), F.lit(None).cast(f"array<{TURN}>")
    for layout in LAYOUTS:
        mark = F.xxhash64(F.array(*[F.lit(p) for p in sorted(layout["paths"])]))
        if "turns" in layout:
            mapped = _listed(record, *layout["turns"], layout.get("roles", {}))
        else:
            names = [name for name, _ in layout["fields"]]
            row = F.from_json(record, ", ".join(f"`{n}` string" for n in names))
            mapped = F.array(*[_turn(F.lit(role), row[name]) for name, role in layout["fields"]])
        turns = F.when(found == mark, mapped).otherwise(turns)
    return turns


def _listed(record, many: str, role: str, text: str, roles: dict[str, str]) -> Column:
    rows = F.from_json(record, f"`{many}` array<struct<`{role}`:string,`{text}`:string>>")[many]
    return F.transform(rows, lambda x: _turn(_canonical_role(x[role], roles), x[text]))


def _turn(role, text) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _canonical_role(role, roles: dict[str, str]) -> Column:
    out = role
    for name, canonical in roles.items():
        out = F.when(role == name, F.lit(canonical)).otherwise(out)
    return out


def _escape(text) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def _unescape(text) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def format_chats(records: DataFrame) -> DataFrame:
    """Chats in the template: the columns of `records` but `record`, and formatted, loss.

    `record` holds a JSON object. `loss` lists the parts of `formatted` that a
    model learns from, the assistant's texts, as (start, length) in code
    points from 1. A record of no known layout gives null for both; null
    roles and texts are empty.
    """
    head = lambda t: F.concat(F.lit("<turn "), _escape(t["role"]), F.lit(">"))
    parts = F.transform("_turns", lambda t: F.struct(
        F.concat(head(t), _escape(t["text"]), F.lit("</turn>")).alias("all"), F.length(head(t)).alias("head"),
        F.when(t["role"] == "assistant", F.length(_escape(t["text"]))).alias("loss")))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    spans = F.aggregate("_parts", start, lambda a, p: F.struct(
        (a["at"] + F.length(p["all"])).alias("at"),
        F.when(p["loss"].isNull(), a["loss"]).otherwise(F.concat(a["loss"], F.array(F.struct(
            (a["at"] + p["head"]).alias("start"), p["loss"].alias("length"))))).alias("loss")), lambda a: a["loss"])
    keep = [c for c in records.columns if c != "record"]
    out = records.withColumn("_turns", canonical_turns(F.col("record"))).withColumn("_parts", parts)
    return out.select(*keep, F.array_join(F.transform("_parts", lambda p: p["all"]), "").alias("formatted"), spans.alias("loss"))


def read_turns(formatted) -> Column:
    """The turns of a formatted chat as array<struct<role, text>>, as they were before formatting."""
    pieces = F.filter(F.split(formatted, "</turn>", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        _unescape(F.substring_index(F.substring(p, 7, 1 << 30), ">", 1)).alias("role"),
        _unescape(F.substring_index(p, ">", -1)).alias("text")))


def read_loss(formatted, loss) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: _unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_records(turns: DataFrame) -> DataFrame:
    """One record of the messages layout for each conversation of a table (conv_id, turn, role, text).

    Rows stand by turn, null turns last, ties by role and text; repeated rows
    are turns of their own.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    rows = turns.groupBy("conv_id").agg(F.collect_list(F.struct(F.col("turn").isNull().alias("_last"), row.alias("row"))).alias("rows"))
    messages = F.transform(F.array_sort("rows"), lambda x: F.struct(x["row"]["role"].alias("role"), x["row"]["content"].alias("content")))
    return rows.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: digests of their turns and of the text under the loss mask."""
    chats = format_chats(conversation_records(turns))
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    under = chats.withColumn("_lines", lines).withColumn("_loss", read_loss(F.col("formatted"), F.col("loss")))
    return under.select(
        "conv_id", F.size("_lines").cast("long").alias("n_turns"), F.sha2(F.array_join("_lines", ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversations(spark: SparkSession, root: str) -> DataFrame:
    """The landed conversations (conv_id, turn, role, text)."""
    return read_table(spark, root, "conversations").select("conv_id", "turn", "role", "text")
