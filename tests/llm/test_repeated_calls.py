"""Tool calls and results that share their identifier and place."""

from __future__ import annotations

from collections import Counter

from dealflow.llm.tool_calls import link_tool_calls


def test_calls_and_results_that_share_id_and_place_are_all_kept(spark):
    # This chat with tools is made up for the test.
    call = "array<struct<id:string,name:string,arguments:string>>"
    rows = [
        (1, 1, "assistant", "one", [("a", "add", '{"x":1}')], None),
        (1, 1, "assistant", "two", [("a", "add", '{"x":2}')], None),
        (1, 1, "assistant", "two", [("a", "add", '{"x":2}')], None),
        (1, None, "assistant", "x", [("b", "add", "{}")], None),
        (1, None, "assistant", "y", [("b", "add", "{}")], None),
        (1, 2, "tool", "same", None, "a"),
        (1, 2, "tool", "same", None, "a"),
    ]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {call}, tool_call_id string")
    found = link_tool_calls(table, {"add": {}}).collect()
    assert Counter((x.kind, x.call_id) for x in found if x.kind != "message") == {("call", "a"): 1, ("stray call", "a"): 2, ("call", "b"): 1, ("stray call", "b"): 1, ("stray result", "a"): 1}
