import json

import pytest
from txaudit.llm.tool_calls import call_levels, link_tool_calls

SCHEMAS = [("add", "a", "number", True), ("add", "b", "integer", False), ("say", "text", "string", True)]
#: Calls and results made up for the test.
CALLS = [
    (1, "x", 0, None, "add", '{"b": 2, "a": 1.5}'), (1, "y", 2, "x", "add", '{"a":"1","c":[1]}'),
    (1, "z", 4, "y", "say", "{}"), (1, "z", 5, None, "say", '{"text":"again"}'),
    (2, "x", 0, "x", "say", '{"text":"loop"}'), (2, "u", 1, "nowhere", "fly", "{}"),
    (2, "w", 2, None, "say", "[1"), (None, "x", 0, None, "say", '{"text":"é \\"q\\"\\n"}'),
    (3, None, 0, None, "say", "{}"), (3, "n", 1, None, "say", None)]
RESULTS = [(1, "x", 1, "3.5"), (1, "x", 9, "late"), (2, "x", 1, "r"), (4, "lost", 7, "r"),
           (None, "x", 1, 'a "b"')]


@pytest.fixture(scope="module")
def linked(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, call_id string, turn int, after string,"
                                         " tool string, arguments string")
    results = spark.createDataFrame(RESULTS, "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame(SCHEMAS, "tool string, parameter string, type string,"
                                             " required boolean")
    got = link_tool_calls(calls, results, schemas).collect()
    assert len(got) == len({(r["conv_id"], r["call_id"], r["nth"]) for r in got})
    return {(r["conv_id"], r["call_id"], *[r["nth"]] * (r["nth"] != 1)): r for r in got}


def test_status_and_order(linked):
    assert {k: (r["status"], r["level"]) for k, r in linked.items()} == {
        (1, "x"): ("linked", 0), (1, "y"): ("unanswered", 1), (1, "z"): ("unanswered", 2),
        (2, "x"): ("circular", None), (2, "u"): ("unanswered", 0), (2, "w"): ("unanswered", 0),
        (None, "x"): ("linked", 0), (4, "lost"): ("orphan", None), (3, "n"): ("unanswered", 0),
        (1, "x", 2): ("repeated", None), (1, "z", 2): ("unanswered", 0), (3, None, None): ("no id", None)}


def test_errors(linked):
    errors = {k: r["errors"] for k, r in linked.items()}
    assert errors[1, "x"] == []
    assert errors[1, "y"] == ["unknown c", "wrong type of a"]
    assert errors[1, "z"] == ["missing text"]
    assert errors[2, "u"] == ["unknown tool"]
    assert errors[2, "w"] == errors[3, "n"] == ["arguments are no JSON object"]


def test_canonical_messages(linked):
    assert linked[1, "x"]["message"] == \
        '{"arguments":{"a":1.5,"b":2},"id":"x","result":"3.5","tool":"add"}'
    for r in linked.values():
        message = json.loads(r["message"])
        assert json.dumps(message, separators=(",", ":"), sort_keys=True,
                          ensure_ascii=False) == r["message"]
    assert json.loads(linked[None, "x"]["message"])["result"] == 'a "b"'


def test_long_chains_take_few_rounds(spark):
    calls = spark.range(1000).selectExpr(
        "1L AS conv_id", "string(id) AS call_id", "if(id > 0, string(id - 1), null) AS after")
    assert {int(r["call_id"]): r["level"] for r in call_levels(calls).collect()} == {
        i: i for i in range(1000)}


def test_ids_that_start_again_at_every_turn(spark):
    # Calls and results made up for the test.
    calls = spark.createDataFrame(
        [(1, f"call_{k}", t, "call_0" if k else None, "say", f'{{"text":"{t}"}}')
         for t in (0, 2, 4) for k in (0, 1)],
        "conv_id long, call_id string, turn int, after string, tool string, arguments string")
    results = spark.createDataFrame([(1, f"call_{k}", t + 1, str(t)) for t in (0, 2, 4) for k in (0, 1)],
                                    "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame(SCHEMAS, "tool string, parameter string, type string,"
                                             " required boolean")
    got = link_tool_calls(calls, results, schemas).collect()
    assert sorted((r["turn"], r["call_id"], r["level"], r["status"]) for r in got) == [
        (t, f"call_{k}", k, "linked") for t in (0, 2, 4) for k in (0, 1)]
    for r in got:
        message = json.loads(r["message"])
        assert message["arguments"]["text"] == message["result"] == str(r["turn"])
