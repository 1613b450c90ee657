"""Tool calls of chats, linked to their results, put in order, validated and written as canonical JSON."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import replace_column
from weft.session import checkpoint_root

TYPES = {"string": str, "integer": (int, float), "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parse(text: str):
    """The value of a JSON text; NaN, infinities and numbers too large for a double are errors."""
    def finite(name):
        value = float(name)
        if not math.isfinite(value):
            raise ValueError(name)
        return value

    return json.loads(text, parse_constant=finite, parse_float=finite)


def of_type(value, kind: str) -> bool:
    """Whether a value is of a JSON Schema type; 1.0 is an integer, and no value is of an unknown type."""
    return (isinstance(value, TYPES.get(kind, ())) and isinstance(value, bool) == (kind == "boolean")
            and (kind != "integer" or value == int(value)))


def problems(value, schema: dict | bool, at: str = "$") -> list[str]:
    """Where a value departs from a schema of type, enum, minimum, maximum, items, properties, required and additionalProperties.

    ``true`` allows every value and ``false`` none; a list of types allows each of them.
    """
    if not isinstance(schema, dict):
        return [] if schema else [f"{at}: not allowed"]
    kinds = schema.get("type") or []
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if kinds and not any(of_type(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{at}: out of range")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, x in enumerate(value) for p in problems(x, schema["items"], f"{at}[{i}]")]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += problems(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{name}: not expected")
    return found


def _judge(row: dict) -> tuple[list[str], str]:
    found, arguments = [row["flaw"]] if row["flaw"] else [], row["arguments"]
    if row["name"] is None and not row["called"]:
        found.append("no call")
    elif row["parameters"] is None:
        found.append("unknown tool")
    if row["called"]:
        try:
            arguments = parse(row["arguments"] or "")
            found += problems(arguments, parse(row["parameters"])) if row["parameters"] is not None else []
        except (ValueError, RecursionError):
            found.append("arguments are not JSON")
        if not row["answered"]:
            found.append("no result")
    if row["lost"]:
        found.append("waits for an unknown call")
    if row["circular"]:
        found.append("waits for itself")
    return found, canonical({"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["content"]})


def _depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth, lost, circular``: how many calls each call waits for, one after the other.

    Every round doubles the distance looked back, so a chain of n calls takes log n joins. A call
    still unsettled when a round settles nothing waits for itself.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    steps = (calls.join(known, ["conv_id", "after"], "left")
             .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("up"),
                     F.col("known").isNotNull().cast("long").alias("depth"),
                     (F.col("after").isNotNull() & F.col("known").isNull()).alias("lost")).checkpoint())
    waiting = steps.where("up is not null").count()
    while waiting:
        above = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = (steps.join(above, ["conv_id", "up"], "left")
                 .select("conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "lost").checkpoint())
        before, waiting = waiting, steps.where("up is not null").count()
        if waiting == before:
            break
    return steps.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"), "lost",
                        F.col("up").isNotNull().alias("circular"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, position, call_id, valid, problems, message``: every call with its result, in a runnable order.

    ``calls(conv_id, call_id, turn, name, arguments, after)`` may wait for one other call of their
    conversation, ``results(conv_id, call_id, turn, content)`` name the call they answer and
    ``schemas(name, parameters)`` hold a JSON schema for each tool. A call comes after the one it
    waits for, otherwise by turn and identifier; calls in a circle, and results without a call, come
    last. ``message`` is canonical JSON; arguments that are not JSON stay text. Of several calls,
    results or schemas with one identifier the first by turn, then by content, counts; different
    further calls and results stay unlinked, each in a row of its own, and so do those without a
    conversation or call identifier. Rows that are equal count once.
    """
    checkpoint_root(calls.sparkSession)
    key = ["conv_id", "call_id"]

    def first(df, keys, columns):
        named = df.where(" and ".join(f"{k} is not null" for k in keys))
        return named.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("_first")).select(*keys, "_first.*")

    def further(df, columns, flag):
        """Rows that no identifier leads to: repeated and missing ones."""
        chosen = df.groupBy(*key).agg(F.min(F.struct(*columns)).alias("_first"))
        rest = df.select(*key, *columns).distinct().join(chosen, key, "left")
        nameless = F.col("conv_id").isNull() | F.col("call_id").isNull()
        return (rest.where(nameless | ~F.struct(*columns).eqNullSafe(F.col("_first")))
                .withColumn("flaw", F.when(nameless, "no identifier").otherwise("repeated identifier")).withColumn(flag, F.lit(True)).drop("_first"))

    asked = first(calls, key, ["turn", "name", "arguments", "after"])
    given = first(results, key, ["turn", "content"]).withColumnRenamed("turn", "answer_turn").withColumn("answered", F.lit(True))
    tools = first(schemas, ["name"], ["parameters"])
    linked = (asked.join(_depths(asked), key).withColumn("called", F.lit(True)).join(given, key, "full")
              .unionByName(further(calls, ["turn", "name", "arguments", "after"], "called"), allowMissingColumns=True)
              .unionByName(further(results, ["turn", "content"], "answered"), allowMissingColumns=True).join(tools, "name", "left")
              .withColumn("turn", F.coalesce("turn", "answer_turn")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("depth"), "turn", "call_id", "flaw", "name", "arguments", "content")
    placed = linked.select("conv_id", F.row_number().over(order).alias("position"), "call_id", F.struct(
        F.col("call_id").cast("string").alias("call_id"), "name", "arguments", "parameters", "content", "flaw",
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("called", "answered", "lost", "circular"))).alias("_call"))

    def prepare():
        return lambda rows: [list(column) for column in zip(*map(_judge, rows))]

    judged = replace_column(placed, "_call", [T.StructField("problems", T.ArrayType(T.StringType())), T.StructField("message", T.StringType())], prepare)
    return judged.select("conv_id", "position", "call_id", (F.size("problems") == 0).alias("valid"), "problems", "message")
