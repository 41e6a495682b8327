"""Tool calls linked with their results, in an order that can be replayed.

Calls and results meet by identifier.  A call may use the result of another by
naming it in its arguments as ``{"$result": "<call id>"}``; it then comes after
that call.  Arguments are checked against the tool's parameters, and each call
is written as canonical JSON: no spaces, keys in order at every level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from strata.session import materialize

#: Variant types that a parameter type accepts.
ACCEPTED = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
}


def levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``call_key`` and ``level``: calls come after all they need, which have lower levels.

    ``needs`` has ``call_key`` and ``needed_key``.  One turn places one level.
    Calls that need each other in a circle, or need such calls, get no level.
    """
    waiting = materialize(needs)
    placed = [calls.join(waiting, "call_key", "left_anti").select("call_key", F.lit(0).alias("level"))]
    left = waiting.count()
    while left:
        unplaced = waiting.select(F.col("call_key").alias("needed_key")).distinct()
        still = materialize(waiting.join(unplaced, "needed_key", "left_semi").select("call_key", "needed_key"))
        ready = waiting.select("call_key").distinct().join(still, "call_key", "left_anti")
        placed.append(ready.select("call_key", F.lit(len(placed)).alias("level")))
        count = still.count()
        if count == left:
            break
        waiting, left = still, count
    return reduce(DataFrame.unionByName, placed)


def faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with arguments (a map of variants): one text for each fault, in order."""
    known = F.transform(parameters, lambda p: p["name"])

    def fault(p: Column) -> Column:
        value = F.element_at(arguments, p["name"])
        kind = F.schema_of_variant(value)
        fits = reduce(lambda a, b: a | b, [(p["type"] == name) & kind.rlike(accepted) for name, accepted in ACCEPTED.items()])
        # The result of another call can be of any type.
        return F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["name"])).when(
            value.isNotNull() & ~fits & ~kind.startswith("OBJECT<`$result`") & ~kind.startswith("OBJECT<$result"),
            F.concat(p["name"], F.lit(" is no "), p["type"]),
        )

    unknown = F.transform(
        F.array_except(F.map_keys(arguments), known), lambda name: F.concat(F.lit("unknown "), name)
    )
    wrong = F.filter(F.transform(parameters, fault), lambda text: text.isNotNull())
    return F.array_sort(F.concat(wrong, unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link, order, check and serialise tool calls.

    * ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text)
    * ``results``: ``conv_id``, ``call_id``, ``turn``, ``content``
    * ``tools``: ``name``, ``parameters`` (array of ``name``, ``type``, ``required``)

    Gives one row for each conversation and call id: ``level`` and ``turn`` are
    its place in a replay, ``faults`` what is wrong with it, ``message`` its
    canonical JSON with the result.  Of repeated calls or results with one id the
    first counts (smallest turn, then text).  Calls without an id are left out, as
    nothing can answer them.  A call without a result has a null one and the
    fault "no result"; results without a call don't appear.
    """
    first = calls.where(F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "name", "arguments")).alias("call")
    ).select("conv_id", "call_id", "call.*", F.xxhash64("conv_id", "call_id").alias("call_key"))
    answers = results.where(F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("result")
    ).select(F.xxhash64("conv_id", "call_id").alias("call_key"), F.col("result.content").alias("content"), F.lit(True).alias("answered"))
    first = materialize(first)
    named = F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]+)"'), F.lit(1))
    needs = first.select("conv_id", "call_key", F.explode(named).alias("needed")).select(
        "call_key", F.xxhash64("conv_id", "needed").alias("needed_key")
    ).distinct()
    # A call that isn't there can't be waited for.
    needs = needs.join(first.select(F.col("call_key").alias("needed_key")), "needed_key", "left_semi")
    parsed = F.try_parse_json(F.col("arguments"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, parsed.cast("map<string,variant>"))
    checked = (
        first.join(tools.select("name", "parameters"), "name", "left")
        .join(answers, "call_key", "left")
        .join(levels(first.select("call_key"), needs), "call_key", "left")
    )
    found = F.concat(
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).when(
            given.isNull(), F.array(F.lit("arguments are no JSON object"))
        ).otherwise(faults(given, F.col("parameters"))),
        F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array()),
        F.when(F.col("level").isNull(), F.array(F.lit("circular"))).otherwise(F.array()),
    )
    message = F.to_json(
        F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")),
        {"ignoreNullFields": "false"},
    )
    return checked.select("conv_id", "level", "turn", "call_id", "name", found.alias("faults"), message.alias("message"))
