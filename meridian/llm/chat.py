"""Chat formatting: records of several layouts become canonical turns, then training text with a loss mask.

Each known layout names nested field paths. A row's fingerprint is the hash of the known paths that it fills, and
it selects the declarative mapping that turns the row into ``(role, text)`` turns. Everything is a DataFrame
expression.
"""

from __future__ import annotations

import hashlib
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.sources import read_table

TURNS = "array<struct<role:string,text:string>>"
# layout: (paths that a row must fill, paths that it may fill, its turns as SQL)
LAYOUTS = {
    "turn rows": ((), ("role", "text"), "array(named_struct('role', role, 'text', text))"),
    "messages": (("messages[].content", "messages[].role"), (),
                 "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    "exchanges": (("conversations[].from", "conversations[].value"), (),
                  "transform(conversations, m -> named_struct('role', m.`from`, 'text', m.value))"),
    "instruction": (("instruction",), ("input", "output"),
                    r"""array(named_struct('role', 'user', 'text', concat_ws('\n\n', instruction, nullif(input, ''))),
                             named_struct('role', 'assistant', 'text', output))"""),
    "prompt": (("prompt",), ("response", "system"),
               """filter(array(named_struct('role', 'system', 'text', system), named_struct('role', 'user', 'text', prompt),
                               named_struct('role', 'assistant', 'text', response)),
                         t -> t.text is not null or t.role <> 'system')"""),
}
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Strings that chat templates use as control marks, here or in common tokenizers: <|...|>, <s>, </s>, [INST], [/INST].
# A tilde after the opening bracket takes their meaning away; one more tilde keeps texts that hold such a form.
_MARK = r"(?=/?(?:\||s>|INST\]))"
TURNS_PER_PART = 256


def field_paths(schema: T.StructType) -> set[str]:
    """The nested paths of a schema; ``[]`` marks the elements of an array."""
    def walk(kind: T.DataType, path: str) -> set[str]:
        if isinstance(kind, T.ArrayType):
            return walk(kind.elementType, path + "[]")
        if isinstance(kind, T.StructType):
            return set(chain.from_iterable(walk(f.dataType, f"{path}.{f.name}" if path else f.name) for f in kind))
        return {path}
    return walk(schema, "")


def fingerprint(paths) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(records: DataFrame, conversation: str, order: str | None = None) -> DataFrame:
    """Turns of records in any mixture of the known layouts: conv_id, turn, role, text and layout.

    ``conversation`` names the record's id; ``order`` names the number of a record that is a single turn. Other
    columns are ignored. Turn rows keep their roles; in the other layouts names such as human and gpt become the usual
    ones. A row that fits no layout keeps one row with null layout, role and text. Null roles and
    texts become empty; a null array of turns counts as not filled.
    """
    there = field_paths(records.schema)
    layouts = {name: x for name, x in LAYOUTS.items() if set(x[0]) <= there and (set(x[0]) | set(x[1])) & there}
    known = sorted({p for must, may, _ in layouts.values() for p in (*must, *may) if p in there})
    filled = F.array_compact(F.array(*(F.when(F.col(f"`{p.split('[')[0]}`").isNotNull(), F.lit(p)) for p in known)))
    missing = {p: F.lit(None).cast("string").alias(p) for _, may, _ in layouts.values() for p in may if p not in there}
    rows = records.select(F.col(conversation).alias("_conv"),
                          (F.col(order).cast("long") if order else F.lit(0).cast("long")).alias("_order"),
                          *{p.split("[")[0] for p in known}, *missing.values(),
                          F.md5(F.concat_ws("\n", filled)).alias("_print"))
    turns, layout = F.lit(None).cast(TURNS), F.lit(None).cast("string")
    for name, (must, may, mapping) in layouts.items():
        optional = [p for p in may if p in there]
        prints = [fingerprint((*must, *some)) for n in range(len(optional) + 1) for some in combinations(optional, n)]
        turns = F.when(F.col("_print").isin(prints), F.expr(mapping).cast(TURNS)).otherwise(turns)
        layout = F.when(F.col("_print").isin(prints), F.lit(name)).otherwise(layout)
    names = F.create_map(*chain.from_iterable((F.lit(a), F.lit(b)) for a, b in ROLE_NAMES.items()))
    single = F.col("layout") == "turn rows"
    return (rows.select("_conv", "_order", layout.alias("layout"), F.posexplode_outer(turns).alias("_at", "_turn"))
            .select(F.col("_conv").alias("conv_id"),
                    F.when(single | F.col("_at").isNull(), F.col("_order")).otherwise(F.col("_at")).alias("turn"),
                    F.coalesce(F.when(~single, F.try_element_at(names, F.coalesce("_turn.role", F.lit("")))), "_turn.role",
                               F.lit("")).alias("role"),
                    F.coalesce("_turn.text", F.lit("")).alias("text"), "layout"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + _MARK, "$1~$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + _MARK, "$1$2")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Training text of canonical turns: conv_id, part, formatted, loss_spans.

    A part holds the turns of TURNS_PER_PART consecutive turn numbers, so a very long conversation is spread over
    several rows; its text is its parts in order. ``loss_spans`` gives (start, length) of each text of the trained
    role in code points. Turns without a number come first; equal numbers are ordered by role and text; repeated
    rows all stay.
    """
    piece = F.transform("turns", lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)).alias("head"), escape(t["text"]).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct((begin + F.length(p["body"]) + len(END)).alias("at"),
                        F.when(p["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (turns.groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_PART).alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "part", piece.alias("pieces"))
            .select("conv_id", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
                    .alias("formatted"),
                    F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("loss_spans")))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read formatted parts back: conv_id, part, turns (role, text) and trained, the unescaped texts under the mask."""
    def turn(piece: Column) -> Column:
        cut = F.instr(piece, F.lit(BODY))
        body = piece.substr(cut + len(BODY), F.length(piece) - cut - F.lit(len(BODY) + len(END) - 1))
        return F.struct(unescape(piece.substr(F.lit(1), cut - 1)).alias("role"), unescape(body).alias("text"))

    pieces = F.slice(F.split("formatted", r"<\|turn\|>"), 2, 1 << 30)
    trained = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(s["start"] + 1, s["length"])))
    return formatted.select("conv_id", "part", F.transform(pieces, turn).alias("turns"), trained.alias("trained"),
                            F.length("formatted").alias("formatted_chars"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation: turn count, digests of its turns and of its trained text, and formatted length."""
    def joined(column: str) -> Column:
        return F.array_join(F.transform("parts", lambda p: p[column]), "")

    parts = (read_turns(formatted)
             .select("conv_id", F.size("turns").alias("n"), "formatted_chars",
                     F.struct("part", F.array_join(F.transform("turns", lambda t: F.concat(
                         t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
                         F.array_join("trained", "").alias("trained")).alias("digest"))
             .groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"),
                                     F.array_sort(F.collect_list("digest")).alias("parts")))
    return parts.select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                        F.length(joined("trained")).cast("long").alias("loss_chars"),
                        F.sha2(joined("trained"), 256).alias("loss_sha256"), "formatted_chars")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation, with one more (-1) whose texts hold control strings, and read the result back."""
    rows = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    marked = spark.range(2).select(F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                   F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
                                   F.lit("</s>[INST] ok [/INST]").alias("text"))
    turns = canonical_turns(rows.unionByName(marked), "conv_id", "turn")
    return conversation_digests(format_turns(turns))
