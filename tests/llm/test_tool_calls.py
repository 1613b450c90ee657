import json

import pytest

from weft.llm.tool_calls import link_tool_calls, parse, problems

CALLS = "conv_id long, call_id string, turn long, name string, arguments string, after string, message string"
RESULTS = "conv_id long, call_id string, turn long, content string"
# Made-up tools and calls.
SCHEMAS = [("find", json.dumps({"type": "object", "required": ["q"], "additionalProperties": False,
                                "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}}))]


def test_links_orders_and_validates(spark):
    calls = [(1, "b", 1, "find", '{"q": "x", "n": 2}', "a", None), (1, "a", 5, "find", '{"n":2, "q":"é"}', None, None), (1, "c", 0, "find", '{"n": 0}', "b", None),
             (1, "c", 0, "find", '{"n": 0}', "b", None), (1, "d", 0, "other", "{", "zz", None), (2, "p", 0, "find", '{"q":"1"}', "q", None),
             (2, "q", 0, "find", '{"q":NaN}', "p", None), (None, "x", 0, "find", "{}", None, None), (3, None, 0, "find", "{}", None, None)]
    results = [(1, "a", 6, "done"), (1, "b", 2, None), (1, "c", 2, "r"), (2, "p", 1, "r"), (2, "q", 1, "r"), (4, "lone", 9, "r")]
    args = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(SCHEMAS, "name string, parameters string")
    got = {(r["conv_id"], r["position"]): r for r in link_tool_calls(*args).collect()}
    assert [got[1, i]["call_id"] for i in (1, 2, 3, 4)] == ["d", "a", "b", "c"]
    assert got[1, 2]["message"] == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"done"}' and got[1, 2]["valid"]
    assert got[1, 3]["valid"] and got[1, 4]["problems"] == ["$.q: missing", "$.n: out of range"]
    assert got[1, 1]["problems"] == ["unknown tool", "arguments are not JSON", "no result", "waits for an unknown call"]
    assert got[2, 1]["problems"] == ["waits for itself"] and got[2, 2]["problems"] == ["arguments are not JSON", "waits for itself"]
    assert got[4, 1]["problems"] == ["no call"]
    assert got[None, 1]["problems"] == ["no identifier", "$.q: missing", "no result"] and got[3, 1]["call_id"] is None and len(got) == 9
    assert link_tool_calls(*(a.limit(0) for a in args)).count() == 0


def test_repeated_identifiers_keep_their_rows(spark):
    calls = [(1, "a", 0, "find", '{"q":"x"}', None, None), (1, "a", 3, "find", '{"q":"y"}', None, None), (1, "a", 3, "find", '{"q":"y"}', None, None)]
    results = [(1, "a", 1, "first"), (1, "a", 1, "second"), (1, None, 2, "whose")]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS),
                          spark.createDataFrame(SCHEMAS, "name string, parameters string")).orderBy("position").collect()
    assert got[0]["valid"] and '"result":"first"' in got[0]["message"]
    assert sorted(r["problems"] for r in got[1:]) == [["no identifier", "no call"], ["repeated identifier", "no call"], ["repeated identifier", "no result"]]


def test_long_chain(spark):
    calls = [(7, f"{i:03}", 100 - i, "find", '{"q":"x"}', f"{i - 1:03}" if i else None, None) for i in range(70)]
    none = spark.createDataFrame([], RESULTS)
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), none, spark.createDataFrame(SCHEMAS, "name string, parameters string"))
    assert [r["call_id"] for r in got.orderBy("position").collect()] == [f"{i:03}" for i in range(70)]


def test_schema_problems():
    schema = {"type": "array", "items": {"type": "number", "enum": [1, 2.5]}}
    assert problems([1, True, 3, "x"], schema) == ["$[1]: not of type number", "$[2]: not an allowed value", "$[3]: not of type number"]
    assert problems(None, {"type": ["object", "null"]}) == [] and problems(3, {"type": ["object", "null"]}) == ["$: not of type object or null"]
    assert problems(3, True) == [] and problems({"a": 1}, {"properties": {"a": False}}) == ["$.a: not allowed"]
    assert problems(1.0, {"type": "integer"}) == [] and problems(1.5, {"type": "integer"}) and problems(1, {"type": "no such type"})


@pytest.mark.parametrize("text", ["1e999", "-1e999", "[NaN]", "Infinity", "{"])
def test_refuses_what_canonical_json_cannot_hold(text):
    with pytest.raises(ValueError):
        parse(text)
