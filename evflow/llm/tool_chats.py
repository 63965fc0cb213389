"""Render chats whose assistant calls tools.

An assistant message may hold ``{"text", "tool_calls": [{"id", "name",
"arguments", "after"}]}`` and a tool message ``{"tool_call_id", "result"}``,
as JSON; any other text is an ordinary message. Calls and results are joined
by conversation and call id, put in an order in which every call follows those
that it names in ``after``, checked against the tools' argument schemas, and
written as canonical JSON (sorted keys, no spaces, control characters as Spark
escapes them). The result has one row per
message and call, so no conversation has to fit into one task.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evflow.llm.storage import stored

CALLS = "text string, tool_calls array<struct<id string, name string, arguments string, after array<string>>>"
RESULT = "tool_call_id string, result string"
KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def canonical(value) -> str:
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub(r"\\(?:u[0-9a-f]{4}|.)", lambda escape: escape[0][:2] + escape[0][2:].upper(), text)


def schema_error(value, schema: dict, path: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema, or None.

    Knows type, enum, minimum, maximum, properties, required,
    additionalProperties (false) and items.
    """
    kind = schema.get("type")
    if kind and (not isinstance(value, KINDS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{path}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if error := schema_error(value[name], known[name], f"{path}.{name}"):
                    return error
            elif schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if error := schema_error(item, schema["items"], f"{path}[{i}]"):
                return error
    return None


def checked_arguments(calls: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Append ``error`` and the canonical ``json`` of each call."""
    columns = calls.columns
    places = [columns.index(c) for c in ("call_id", "name", "arguments")]
    schema = StructType([*calls.schema]).add("error", "string").add("json", "string")

    def check(call_id, name, arguments):
        try:
            value = json.loads(arguments or "{}")
        except ValueError:
            value, error = arguments, "arguments: not JSON"
        else:
            error = schema_error(value, tools[name]) if name in tools else "unknown tool"
        return error, canonical({"id": call_id, "name": name, "arguments": value})

    def run(batches):
        for batch in batches:
            made = [check(*row) for row in zip(*(batch.column(p).to_pylist() for p in places))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([e for e, _ in made], pa.string()), pa.array([j for _, j in made], pa.string())],
                names=schema.names)

    return calls.mapInArrow(run, schema)


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that wait for none, else one
    more than the latest call waited for.

    Each pass settles the calls whose predecessors are all settled. Calls in
    a cycle, or after a call that doesn't exist, have no row.
    """
    waits = stored(calls.select("conv_id", "call_id", F.explode(F.array_distinct("after")).alias("needs")), "chat-waits")
    needed = waits.groupBy("conv_id", "call_id").agg(F.count("*").alias("n"))
    done = stored(calls.where(F.coalesce(F.size("after"), F.lit(0)) <= 0)
                  .select("conv_id", "call_id", F.lit(0).alias("level")), "chat-levels")
    level = 0
    while True:
        level += 1
        ready = (waits.join(done.select("conv_id", F.col("call_id").alias("needs"), "level"), ["conv_id", "needs"])
                 .groupBy("conv_id", "call_id").agg(F.count("*").alias("met"), F.max("level").alias("latest"))
                 .join(needed, ["conv_id", "call_id"])
                 .where((F.col("met") == F.col("n")) & (F.col("latest") == level - 1))
                 .select("conv_id", "call_id", F.lit(level).alias("level")))
        ready = stored(ready, "chat-levels")
        if ready.isEmpty():
            return done
        done = done.unionByName(ready)


def linked_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per message and tool call, to be read by (conv_id, turn, step, call_id).

    ``json`` is the message, or the call with its result; ``status`` is
    ``message``, ``ok``, ``no result``, ``no order`` (a cycle, or a missing
    call to wait for), the first schema error, or ``no call`` for a result
    that no call asked for. Of calls with the same id only the first gets the
    result; the others have the status ``repeated id``, and calls without an id
    ``no id``. Of repeated results the first turn counts. Null texts are empty
    messages. Rows that are equal count once.
    """
    parsed = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct() \
        .withColumn("made", F.when(F.col("role") == "assistant", F.from_json("text", CALLS))) \
        .withColumn("given", F.when(F.col("role") == "tool", F.from_json("text", RESULT)))
    first = lambda df, *columns: (df.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", *columns)).alias("x"))
                                  .select("conv_id", "call_id", "x.*"))
    asked = parsed.select("conv_id", "turn", F.posexplode("made.tool_calls").alias("place", "c")).select(
        "conv_id", "turn", F.col("c.id").alias("call_id"), "c.name", "c.arguments", "c.after",
        F.row_number().over(Window.partitionBy("conv_id", "c.id").orderBy("turn", "place", "c.name", "c.arguments")).alias("use"))
    asked = stored(asked, "chat-calls")
    linkable = F.col("call_id").isNotNull() & (F.col("use") == 1)
    calls = asked.where(linkable).drop("use")
    unlinked = checked_arguments(asked.where(~linkable), tools)
    results = first(parsed.where("given.tool_call_id is not null").select(
        "conv_id", "turn", F.col("given.tool_call_id").alias("call_id"), F.coalesce("given.result", F.lit("")).alias("result")), "result")
    results = results.withColumnRenamed("turn", "result_turn")
    linked = (checked_arguments(calls, tools).join(call_levels(calls), ["conv_id", "call_id"], "left")
              .join(results, ["conv_id", "call_id"], "full"))
    status = (F.when(F.col("turn").isNull(), "no call").when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("level").isNull(), "no order").when(F.col("result").isNull(), "no result").otherwise("ok"))
    quoted = lambda c: F.regexp_extract(F.to_json(F.struct(F.col(c).alias("v"))), r"(?s)^\{\"v\":(.*)\}$", 1)
    with_result = F.concat(F.lit('{"call":'), F.coalesce("json", F.lit("null")), F.lit(',"result":'),
                           F.when(F.col("result").isNull(), "null").otherwise(quoted("result")), F.lit("}"))
    call_rows = linked.select("conv_id", F.coalesce("turn", "result_turn").alias("turn"),
                              (F.coalesce("level", F.lit(0)) + 1).alias("step"), "call_id", status.alias("status"), with_result.alias("json"))
    unlinked_rows = unlinked.select(
        "conv_id", "turn", F.lit(1).alias("step"), "call_id", F.when(F.col("call_id").isNull(), "no id").otherwise("repeated id").alias("status"),
        F.concat(F.lit('{"call":'), "json", F.lit(',"result":null}')).alias("json"))
    body = F.when(F.col("made.tool_calls").isNotNull(), F.coalesce("made.text", F.lit(""))).otherwise(F.col("text"))
    plain = parsed.where("given.tool_call_id is null").withColumn("body", body).select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit("").alias("call_id"), F.lit("message").alias("status"),
        F.concat(F.lit('{"content":'), quoted("body"), F.lit(',"role":'),
                 F.when(F.col("role").isNull(), "null").otherwise(quoted("role")), F.lit("}")).alias("json"))
    return plain.unionByName(call_rows).unionByName(unlinked_rows)
