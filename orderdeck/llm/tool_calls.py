"""Tool calls in chats: linked to their results, ordered, checked and written as canonical JSON.

All of it is joins and built-in functions; a conversation is never gathered in
one place, so it may have any number of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.common import keep

#: A value ``@id`` in a call's arguments stands for the result of call ``id`` of the same conversation.
REFERENCE = "^@(.+)$"
#: A JSON string, or a whole number written with a fraction of zero, such as 1.0.
STRING_OR_WHOLE = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9]+)\.0(?=[,\]}])'


def _kind(value: Column) -> Column:
    """JSON type of a value; 5.0 is an integer like 5."""
    kind = F.schema_of_variant(value)
    fraction = F.try_variant_get(value, "$", "double") % 1
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when((kind == "DOUBLE") | kind.startswith("DECIMAL") | (kind == "FLOAT"), F.when(fraction == 0, "integer").otherwise("number"))
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def _steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``key`` and ``step``: one more than the latest step among the calls whose results a call needs.

    Calls in a circle, or behind one, get no row.
    """
    done = keep(calls.join(needs, "key", "left_anti").select("key", F.lit(0).alias("step")), "tool-steps")
    parts, left, step = [done], keep(needs, "tool-needs"), 0
    while left.limit(1).count():
        met = done.select(F.col("key").alias("need"))
        left = keep(left.join(met, "need", "left_anti").withColumn("open", F.lit(True)).unionByName(left.join(met, "need", "left_semi").withColumn("open", F.lit(False))), "tool-needs")
        step += 1
        ready = left.groupBy("key").agg(F.max("open").alias("open")).filter("not open")
        done = keep(ready.select("key", F.lit(step).alias("step")), "tool-steps")
        if not done.limit(1).count():
            break
        parts.append(done)
        left = left.filter("open").select("key", "need")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Link calls to results and give each call its place, its errors and its canonical form.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (a JSON
    object); ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``;
    ``parameters``: ``name``, ``parameter``, ``type`` (a JSON type), ``required``.

    Returns one row per distinct call: ``conv_id``, ``call_id``, ``step`` (calls of
    a step need results of earlier steps only; NULL in a circle), ``turn``,
    ``answered``, ``errors`` (sorted) and ``message``.  ``step``, ``turn``,
    ``call_id`` is an order that respects all references.

    If an id is used again in a conversation, the earliest call and the earliest
    result count (ties: the smallest text).  Calls without a conversation or id
    cannot be linked and get the error "no id".  Arguments that are NULL or no
    JSON object give "bad arguments".
    """
    key = F.to_json(F.array(F.col("conv_id").cast("string"), F.col("call_id").cast("string")))
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = F.min(F.struct("turn", "name", "arguments")).alias("c")
    own = calls.filter(named).groupBy("conv_id", "call_id").agg(first).select(key.alias("key"), "conv_id", "call_id", "c.*")
    own = keep(own.withColumn("given", F.try_parse_json("arguments")), "tool-calls")
    own = own.withColumn("given", F.when(F.schema_of_variant("given").startswith("OBJECT"), F.col("given")))
    answers = results.filter(named).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("r")).select(key.alias("key"), F.lit(True).alias("answered"), F.col("r.content").alias("content"))

    entries = own.filter("given is not null").select("key", "conv_id", "name", F.explode(F.from_json("arguments", "map<string,variant>")).alias("parameter", "value"))
    entries = keep(entries.select("key", "conv_id", "name", "parameter", _kind(F.col("value")).alias("type"), F.try_variant_get("value", "$", "string").alias("text")), "tool-arguments")

    target = F.regexp_extract("text", REFERENCE, 1)
    referring = (F.col("type") == "string") & F.col("text").rlike(REFERENCE)
    needs = entries.filter(referring).select("key", F.to_json(F.array(F.col("conv_id").cast("string"), target)).alias("need"), "parameter").distinct()
    lost = needs.join(own.select(F.col("key").alias("need")), "need", "left_anti").select("key", F.concat(F.lit("unknown call in "), "parameter").alias("error"))
    steps = _steps(own, needs.select("key", "need").distinct().join(own.select(F.col("key").alias("need")), "need", "left_semi").select("key", "need"))

    rules = parameters.groupBy("name", "parameter").agg(F.min("type").alias("wanted"), F.max("required").alias("required"))
    judged = entries.filter(~referring).join(rules, ["name", "parameter"], "left")
    fits = (F.col("type") == F.col("wanted")) | ((F.col("type") == "integer") & (F.col("wanted") == "number"))
    wrong = judged.filter(F.col("wanted").isNull() | ~fits).select("key", F.concat(F.when(F.col("wanted").isNull(), "unknown ").otherwise("wrong type of "), "parameter").alias("error"))
    missing = own.filter("given is not null").join(rules.filter("required"), "name").select("key", "parameter").join(entries, ["key", "parameter"], "left_anti").select("key", F.concat(F.lit("missing "), "parameter").alias("error"))
    broken = own.filter("given is null").select("key", F.lit("bad arguments").alias("error"))
    tools = own.join(rules.select("name").distinct(), "name", "left_anti").select("key", F.lit("unknown tool").alias("error"))
    # a call has no more errors than arguments and parameters
    errors = lost.unionByName(wrong).unionByName(missing).unionByName(broken).unionByName(tools).groupBy("key").agg(F.array_sort(F.collect_set("error")).alias("errors"))

    # a parsed object keeps its keys sorted at every depth and is written without white space
    message = F.to_json(F.struct(F.col("given").alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("content").alias("result")))
    message = F.regexp_replace(message, STRING_OR_WHOLE, "$1$2")
    linked = own.join(answers.hint("shuffle_hash"), "key", "left").join(steps, "key", "left").join(errors, "key", "left")
    linked = linked.select("conv_id", "call_id", "step", "turn", F.coalesce("answered", F.lit(False)).alias("answered"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), message.alias("message"))
    nameless = calls.filter(~named).select("conv_id", "call_id", F.lit(None).cast("int").alias("step"), "turn", F.lit(False).alias("answered"), F.array(F.lit("no id")).alias("errors"), F.lit(None).cast("string").alias("message"))
    return linked.unionByName(nameless)
