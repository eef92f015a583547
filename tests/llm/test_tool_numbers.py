"""Numbers in the arguments of tool calls."""

from __future__ import annotations

from orderdeck.llm.tool_calls import link_tool_calls


def test_equal_whole_numbers_are_written_and_judged_alike(spark):
    # made-up calls for this test; the text looks like a number that must not change
    spelled = ["1", "1.0", "1e0"]
    rows = [(k, 1, "a", "find", f'{{"n": {n}, "list": [{n}, {n}], "text": "say \\"1.0,\\" 2.0]"}}') for k, n in enumerate(spelled)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([("find", "n", "integer", True), ("find", "list", "array", True), ("find", "text", "string", True)], "name string, parameter string, type string, required boolean")
    got = link_tool_calls(calls, results, parameters).collect()
    want = r'{"arguments":{"list":[1,1],"n":1,"text":"say \"1.0,\" 2.0]"},"id":"a","name":"find"}'
    assert [(r.errors, r.message) for r in got] == [([], want)] * 3
