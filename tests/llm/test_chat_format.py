"""Chat layouts, and the exact way back from the training format."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docshift.llm import chat_format as C

# All chats here are made up for the tests.
TURNS = [("user", "Hi <|end|>\n<|start|>"), ("assistant", "<\\|message|> \\ é😀")]
LAYOUTS = {
    "messages": {"messages": [{"role": r, "content": t} for r, t in TURNS], "source": "x"},
    "conversations": {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in TURNS]},
    "instruction": {"instruction": TURNS[0][1], "input": "", "output": TURNS[1][1], "meta": {"tags": ["a", "b"]}},
    "prompt": {"prompt": TURNS[0][1], "completion": TURNS[1][1], "system": None},
    "prompt and response": {"response": TURNS[1][1], "prompt": TURNS[0][1]},
    "question": {"question": TURNS[0][1], "answer": TURNS[1][1]},
}
PIECES = st.lists(st.sampled_from(["<", "|", "\\", ">", "\n", "end", "start", "<|end|>\n", "<|message|>", "é"])).map("".join)


@given(st.lists(st.tuples(PIECES | st.sampled_from(["user", "assistant"]), PIECES)))
def test_formatted_turns_read_back_exactly(turns):
    formatted, spans = C.format_turns(turns)
    assert C.read_turns(formatted) == turns
    assert [C.unescape(formatted[s["start"] : s["end"]]) for s in spans] == [text for role, text in turns if role == "assistant"]
    assert formatted.count("<|") == 3 * len(turns)


def test_every_layout_gives_the_same_turns(spark):
    rows = [(name, json.dumps(record)) for name, record in LAYOUTS.items()]
    chats = C.format_chats(spark.createDataFrame(rows, "name string, record string"), "name")
    found = {r.name: r for r in chats.collect()}
    assert all(r.layout == name for name, r in found.items())
    assert len({r.formatted for r in found.values()}) == 1 and len({r.fingerprint for r in found.values()}) == len(LAYOUTS)
    for r in C.read_chats(chats, "name").collect():
        assert [(t.role, t.text) for t in r.turns] == TURNS and r.trained == [TURNS[1][1]]


def test_fingerprints_follow_the_fields_not_their_order_or_values():
    one, two = {"a": [{"b": 1}, {"c": None}], "d": ""}, {"d": "x", "a": [{"c": 2, "b": [1]}]}
    assert C.field_paths(one) == {"a", "a[]", "a[].b", "a[].c", "d"}
    assert C.fingerprint(C.field_paths(one)) != C.fingerprint(C.field_paths(two))
    two["a"][0]["b"] = {}
    assert C.fingerprint(C.field_paths(one)) == C.fingerprint(C.field_paths(two))


def test_odd_records(spark):
    records = {
        1: (None, None), 2: ("", None), 3: ("[1]", None), 4: ("{broken", None), 5: ("{}", None), 6: ('{"title": "x"}', None),
        7: ('{"messages": []}', []), 8: ('{"messages": null}', []), 9: ('{"messages": [null, {"role": null}, {"content": 5}]}', [("", ""), ("", ""), ("", "5")]),
        10: ('{"instruction": "a", "input": "b", "output": null}', [("user", "a\n\nb")]),
        11: (json.dumps({"prompt": "x" * 2_000_000, "completion": ""}), [("user", "x" * 2_000_000), ("assistant", "")]),
        12: ("[" * 100_000, None),
    }
    table = spark.createDataFrame([(i, r) for i, (r, _) in records.items()] + [(None, None), (7, records[7][0])], "id long, record string")
    table = table.withColumns({c: F.lit(1) for c in ["layout", "fingerprint", "formatted", "turns", "key"]})
    chats = C.format_chats(table, "id")
    read = C.read_chats(chats, "id").collect()
    assert len(read) == len(records) + 2
    for r in read:
        assert (r.turns if r.turns is None else [(t.role, t.text) for t in r.turns]) == (records[r.id][1] if r.id else None)
    assert {r.id for r in chats.where("fingerprint IS NULL").collect()} == {None, 1, 2, 3, 4, 12}
    assert C.format_chats(table.limit(0), "id").count() == 0
