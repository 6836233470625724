"""Links the tool calls of chats to their results and writes both as JSON.

A call and its result share an identifier and may lie far apart, or miss each
other. A call can build on the result of an earlier one, its parent. Training
needs every result right after its call and every call after its parent.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.common import stored

KINDS = {
    "object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None),
}


def canonical_json(value: object) -> str:
    """JSON with sorted keys and no spaces; 2.0 is written as 2."""

    def plain(v: object) -> object:
        if isinstance(v, float) and v.is_integer() and abs(v) < 1 << 53:
            return int(v)
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return [plain(x) for x in v] if isinstance(v, list) else v

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_errors(value: object, schema: Mapping, path: str = "arguments") -> list[str]:
    """What is wrong with ``value`` under a JSON schema. Knows ``type``,
    ``enum``, ``properties``, ``required``, ``additionalProperties: false`` and
    ``items``."""
    kind = schema.get("type")
    if kind:
        whole = kind == "integer" and isinstance(value, float) and value.is_integer()
        if not whole and (not isinstance(value, KINDS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
            return [f"{path} is not of type {kind}"]
    found = [f"{path} is not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k} is missing" for k in schema.get("required", ()) if k not in value]
        for k, v in value.items():
            if k in known:
                found += schema_errors(v, known[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{k} is unknown")
    if isinstance(value, list) and "items" in schema:
        found += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{path}[{i}]")]
    return found


def _parsed(text: str | None) -> object:
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    value = json.loads(text or "", parse_constant=refuse)
    canonical_json(value)  # a number too large for a float becomes infinite
    return value


def _paired(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row for each call with its result, and for each result left over.

    A result belongs to the calls of the latest turn before it that have its
    identifier, or to the first ones where none is before it; several calls and
    results are paired in their order. ``use`` numbers an identifier's calls.
    """
    keys, order = ["conv_id", "call_id"], ["turn", "side", "call", "result"]
    events = calls.select(*keys, "turn", F.lit(0).alias("side"), F.struct("turn", "name", "arguments", "parent_id").alias("call"))
    events = events.unionByName(
        results.select(*keys, "turn", F.lit(1).alias("side"), F.struct("turn", "content").alias("result")), allowMissingColumns=True
    )
    same, called = Window.partitionBy(*keys), F.when(F.col("side") == 0, F.struct("turn"))
    latest = F.max(called).over(same.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    events = events.select("*", latest.alias("latest"), F.min(called).over(same).alias("first")).select(
        *keys, *order, F.col("latest").isNull().alias("early"), F.coalesce("latest", "first").alias("asked")
    )
    events = events.select(
        "*",
        F.row_number().over(Window.partitionBy(*keys, "asked", "side").orderBy("early", *order)).alias("number"),
        F.when(F.col("side") == 0, F.row_number().over(Window.partitionBy(*keys, "side").orderBy(*order))).alias("use"),
    )
    return events.groupBy(*keys, "asked", "number").agg(*[F.max(c).alias(c) for c in ("call", "result", "use")])


def _parents(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``node`` (a call's identifier and use) and ``up``, the node
    of its parent: the latest use of ``parent_id`` up to the call's turn, or the
    first where all are later; null where there is none."""
    node = F.struct("call_id", "use").alias("node")
    uses = calls.select("conv_id", F.col("call_id").alias("id"), "call.turn", F.lit(1).alias("place"), node, F.col("use").alias("found"))
    own = F.col("call.parent_id") == F.col("call_id")  # builds on an earlier use of its own identifier
    wanted = calls.where("call.parent_id IS NOT NULL").select(
        "conv_id", F.col("call.parent_id").alias("id"), "call.turn", F.when(own, 0).otherwise(2).alias("place"), node, F.lit(None).cast("int").alias("found")
    )
    same = Window.partitionBy("conv_id", "id")
    latest = F.last("found", ignorenulls=True).over(same.orderBy("turn", "place", "found").rowsBetween(Window.unboundedPreceding, 0))
    found = uses.unionByName(wanted).select("*", F.coalesce(latest, F.min("found").over(same)).alias("up_use")).where("place != 1")
    up = F.when(F.col("up_use").isNotNull(), F.struct(F.col("id").alias("call_id"), F.col("up_use").alias("use")))
    roots = calls.where("call.parent_id IS NULL").select("conv_id", node)
    return found.select("conv_id", "node", up.alias("up")).unionByName(roots, allowMissingColumns=True)


def _depths(parents: DataFrame) -> DataFrame:
    """``depth`` of each node, the number of calls that it builds on, one after
    the other; null where they form a circle. Each pass doubles the distance
    looked back, so a chain of a million calls takes twenty."""
    steps = stored(parents.select("*", F.when(F.col("up").isNotNull(), 1).otherwise(0).cast("long").alias("depth")), "call-depths")
    found = steps.select("conv_id", "node", F.col("up").isNotNull().alias("parent_found"))
    for _ in range(math.ceil(math.log2(max(2, steps.count()))) + 1):
        if steps.where("up IS NOT NULL").isEmpty():
            break
        above = steps.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = stored(
            steps.join(above, ["conv_id", "up"], "left").select(
                "conv_id", "node", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "call-depths",
        )
    depths = steps.select("conv_id", "node", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
    return depths.join(found, ["conv_id", "node"]).select("conv_id", "node.*", "depth", "parent_found")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each distinct call, with its result, and for each result
    without a call of its own.

    ``calls`` has ``conv_id, call_id, turn, name, arguments, parent_id`` and
    ``results`` has ``conv_id, call_id, turn, content``. Returns ``conv_id,
    call_id, depth, turn, call_json, result_json, errors``. Within a
    conversation, ascending ``(depth, turn, call_id)`` puts every call after its
    parent. An identifier may be used again in later turns: a result belongs to
    the latest use before it.

    ``errors`` lists what is wrong: a call without result or the reverse, an
    identifier used or answered again, a parent that doesn't exist or is the
    call's own descendant, an unknown tool, and arguments that are no JSON or
    don't fit the tool's schema. Such arguments are kept as a string. Rows that
    are equal count once; rows without conversation or identifier stay unlinked.
    """
    keys, named = ["conv_id", "call_id"], F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    parent = F.col("parent_id").cast(calls.schema["call_id"].dataType).alias("parent_id")
    calls = calls.select(*keys, "turn", "name", "arguments", parent).distinct()
    results = results.select(*keys, "turn", "content").distinct()
    pairs = stored(_paired(calls.where(named), results.where(named)), "paired-calls")
    depths = _depths(_parents(pairs.where("use IS NOT NULL")))
    call, result, extra = F.col("call").isNotNull(), F.col("result").isNotNull(), F.col("call").isNull()
    linked = pairs.join(depths, [*keys, "use"], "left").select(
        *keys, "depth", "call", "result", F.array_compact(F.array(
            F.when(extra & F.col("asked").isNull(), "result without call"),
            F.when(~result, "call without result"),
            F.when(F.col("use") > 1, "call identifier used again"),
            F.when(extra & (F.col("asked").isNotNull() | (F.col("number") > 1)), "answered again"),
            F.when(F.col("call.parent_id").isNotNull() & ~F.col("parent_found"), "unknown parent"),
            F.when(call & F.col("depth").isNull(), "circle of parents"),
        )).alias("errors"),
    )
    error = F.array(F.lit("no conversation or identifier")).alias("errors")
    for rows, name, fields in ((calls, "call", ("turn", "name", "arguments", "parent_id")), (results, "result", ("turn", "content"))):
        linked = linked.unionByName(rows.where(~named).select(*keys, F.struct(*fields).alias(name), error), allowMissingColumns=True)
    linked = linked.select(
        "conv_id", F.col("call_id").cast("string"), "depth", F.when(call, F.col("call.turn")).otherwise(F.col("result.turn")).cast("long").alias("turn"),
        "call.name", "call.arguments", "result.content", "errors", call.alias("is_call"), result.alias("is_result"),
    )
    conversation = linked.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "call_id", "depth", "turn", "call_json", "result_json", "errors"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.select(["call_id", "name", "arguments", "content", "errors", "is_call", "is_result"]).to_pylist():
                call = result = None
                errors = r["errors"]
                if r["is_call"]:
                    value = r["arguments"]
                    try:
                        value = _parsed(value)
                        errors = errors + schema_errors(value, schemas.get(r["name"], {}))
                    except (ValueError, RecursionError):
                        errors = [*errors, "arguments are not JSON"]
                    if r["name"] not in schemas:
                        errors = [*errors, "unknown tool"]
                    call = canonical_json({"id": r["call_id"], "name": r["name"], "arguments": value})
                if r["is_result"]:
                    result = canonical_json({"id": r["call_id"], "content": r["content"]})
                rows.append((call, result, errors))
            calls, results, errors = zip(*rows, strict=True) if rows else ((), (), ())
            made = [pa.array(calls, pa.string()), pa.array(results, pa.string()), pa.array(errors, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:4]), *made], names)

    return linked.mapInArrow(
        write, f"conv_id {conversation}, call_id string, depth long, turn long, call_json string, result_json string, errors array<string>"
    )
