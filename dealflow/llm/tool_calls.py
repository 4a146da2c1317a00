"""Chats with tool calls as canonical JSON, each call linked with its result.

Calls and results find each other by identifier in a hash join.  Arguments are
checked against each tool's schema.  A call may use another call's result, as
``{"$result": "<call id>"}`` anywhere in its arguments; calls are put after
those that they use, and otherwise keep the order of the chat.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import stored

#: How Spark names the types of JSON values, for each type of a schema.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}
_USES = r'"\$result"\s*:\s*"([^"\\]+)"'


def argument_problems(tool: str, arguments: str, schemas: Mapping[str, Mapping[str, Any]]) -> Column:
    """What is wrong with JSON ``arguments`` for the schema of ``tool``, as text; empty if nothing is.

    Schemas use ``properties`` with ``type`` and ``enum``, ``required`` and
    ``additionalProperties``.  A reference to a result fits any type.
    """
    parsed = F.try_parse_json(arguments)
    checks = F.when(parsed.isNull(), F.lit("arguments aren't JSON")).when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("arguments aren't an object"))
    for name, schema in schemas.items():
        found = []
        for key, rule in schema.get("properties", {}).items():
            value = F.try_variant_get(parsed, f"$['{key}']", "variant")
            kind = F.schema_of_variant(value)
            fits = kind.rlike(f"^({_TYPES[rule['type']]})$") if "type" in rule else F.lit(True)
            if "enum" in rule:
                fits = fits & F.try_variant_get(parsed, f"$['{key}']", "string").isin(*map(str, rule["enum"]))
            fits = F.coalesce(fits, F.lit(False)) | kind.startswith("OBJECT<`$result`") | kind.startswith("OBJECT<$result")
            missing = F.lit(f"{key} is missing") if key in schema.get("required", ()) else F.lit(None)
            found.append(F.when(value.isNull(), missing).when(~fits, F.lit(f"{key} doesn't fit")))
        if schema.get("additionalProperties") is False:
            more = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, schema.get("properties", {}))).cast("array<string>"))
            found.append(F.when(F.size(more) > 0, F.concat(F.lit("unknown: "), F.array_join(F.array_sort(more), ", "))))
        checks = checks.when(F.col(tool) == name, F.concat_ws("; ", *found))
    return checks.otherwise(F.lit("unknown tool"))


def call_positions(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, position, circular) for calls (conv_id, call_id, own, uses).

    A position is the call's own place, or the position of the latest call
    that it uses followed by its own place; lists sort item by item, so it
    comes right after that call.  Only calls that stand before what they use
    move, and each pass moves all of them.  A use that closes a circle is left
    out of the order and marked.
    """
    places = stored(calls.select("conv_id", "call_id", "own", F.col("own").alias("position"), F.array("call_id").alias("path"), F.lit(False).alias("circular")), "positions")
    uses = stored(calls.select("conv_id", "call_id", F.explode(F.array_distinct("uses")).alias("used")), "uses")
    while True:
        used = places.select("conv_id", F.col("call_id").alias("used"), F.col("position").alias("at"), F.col("path").alias("via"))
        late = uses.join(used, ["conv_id", "used"]).join(places.where("not circular").select("conv_id", "call_id", "position"), ["conv_id", "call_id"]).where("at >= position")
        late = late.groupBy("conv_id", "call_id").agg(F.max(F.struct("at", "via")).alias("last"))
        late = stored(late, "late-calls")
        if late.isEmpty():
            return places.select("conv_id", "call_id", "position", "circular")
        circle = F.array_contains("last.via", F.col("call_id"))
        places = places.join(late, ["conv_id", "call_id"], "left").select(
            "conv_id",
            "call_id",
            "own",
            F.when(F.col("last").isNull() | circle, F.col("position")).otherwise(F.concat("last.at", "own")).alias("position"),
            F.when(F.col("last").isNull() | circle, F.col("path")).otherwise(F.concat("last.via", F.array("call_id"))).alias("path"),
            (F.col("circular") | F.coalesce(circle, F.lit(False))).alias("circular"),
        )
        places = stored(places, "positions")


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """(conv_id, position, kind, call_id, problem, json): one row per message, call and stray result.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of id,
    name and JSON arguments) and tool_call_id, which marks a result.  Sorted by
    position, a conversation's rows are its lines.  Keys in ``json`` are
    sorted and white space is dropped.  Of calls with the same id the first
    counts, of its results too; later ones are kept as strays.  A call without
    a result has the problem "no result".  Calls without an id are strays.
    """
    messages = messages.withColumn("turn", F.coalesce(F.col("turn").cast("long"), F.lit(-1)))
    is_result = F.col("tool_call_id").isNotNull() | F.coalesce(F.col("role") == "tool", F.lit(False))
    line = F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role"))
    nothing = F.lit(None).cast("string")
    said = messages.where(~is_result).select("conv_id", F.array("turn", F.lit(0).cast("long")).alias("position"), F.lit("message").alias("kind"), nothing.alias("call_id"), F.lit("").alias("problem"), line.alias("json"))

    made = messages.where(~is_result).select("conv_id", "turn", F.posexplode("tool_calls").alias("n", "call"))
    made = made.select("conv_id", F.col("call.id").alias("call_id"), F.struct(F.array("turn", (F.col("n") + 1).cast("long")).alias("own"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments")).alias("call"))
    # Row numbers tell calls and results apart that are equal in all else.
    made = stored(made.withColumn("row", F.monotonically_increasing_id()), "calls")
    calls = made.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("call", "row")).alias("one"))
    calls = stored(calls.select("conv_id", "call_id", "one.call.*", "one.row").withColumn("uses", F.coalesce(F.regexp_extract_all("arguments", F.lit(_USES), F.lit(1)), F.array().cast("array<string>"))), "first-calls")

    results = messages.where(is_result).select("conv_id", F.col("tool_call_id").alias("call_id"), F.struct("turn", F.coalesce("text", F.lit("")).alias("text")).alias("result"))
    results = stored(results.withColumn("row", F.monotonically_increasing_id()), "results")
    first = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("result", "row")).alias("one"))
    first = first.select("conv_id", "call_id", "one.result", F.col("one.row").alias("kept"))
    linked = calls.join(first, ["conv_id", "call_id"], "left").join(call_positions(calls), ["conv_id", "call_id"])
    as_value = lambda text: F.coalesce(F.try_parse_json(text), F.col(text).cast("variant"))
    body = F.to_json(F.struct(as_value("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", as_value("result.text").alias("result")))
    wrong = argument_problems("name", "arguments", schemas)
    problem = F.concat_ws("; ", F.when(wrong != "", wrong), F.when(F.col("result").isNull(), "no result"), F.when(F.col("circular"), "circular use"))
    linked = linked.select("conv_id", "position", F.lit("call").alias("kind"), "call_id", problem.alias("problem"), body.alias("json"))

    known = calls.select("conv_id", "call_id", F.lit(True).alias("known"))
    late = results.join(first.drop("result"), ["conv_id", "call_id"], "left").join(known, ["conv_id", "call_id"], "left")
    late = late.where(F.col("known").isNull() | (F.col("row") != F.col("kept")))
    stray = late.select("conv_id", F.array("result.turn", F.lit(0).cast("long")).alias("position"), F.lit("stray result").alias("kind"), "call_id", F.when(F.col("known").isNull(), "no call").otherwise("another result").alias("problem"), F.to_json(F.struct(F.col("call_id").alias("id"), F.col("result.text").alias("result"))).alias("json"))
    twice = made.join(calls.selectExpr("conv_id", "call_id", "row first"), ["conv_id", "call_id"], "left").where("first is null or first <> row")
    twice = twice.select("conv_id", F.col("call.own").alias("position"), F.lit("stray call").alias("kind"), "call_id", F.when(F.col("call_id").isNull(), "no id").otherwise("repeated id").alias("problem"), F.to_json(F.struct("call.arguments", F.col("call_id").alias("id"), "call.name")).alias("json"))
    return said.unionByName(linked).unionByName(stray).unionByName(twice)
