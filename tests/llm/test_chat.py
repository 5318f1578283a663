"""Chat layouts and the template's round trip. All chats are made up for the test."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finpanel.llm import chat

RECORDS = [
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 5}, "messages", [("user", "a"), ("assistant", "b")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]}, "conversations", [("user", "a"), ("assistant", "")]),
    ({"dialogue": {"turns": [{"speaker": "user", "utterance": "x"}]}}, "dialogue turns", [("user", "x")]),
    ({"instruction": "do", "input": "this", "output": "done"}, "instruction", [("user", "do\n\nthis"), ("assistant", "done")]),
    ({"instruction": "do", "input": "", "output": "done"}, "instruction", [("user", "do"), ("assistant", "done")]),
    ({"system": "be kind", "prompt": "p", "completion": "c"}, "prompt", [("system", "be kind"), ("user", "p"), ("assistant", "c")]),
    ({"question": "q", "answer": {"n": 1}}, "question", [("user", "q"), ("assistant", '{"n": 1}')]),
    ({"messages": []}, None, None),
    ({"something": "else"}, None, None),
    ([1, 2], None, None),
]


def test_layouts(spark):
    rows = [(k, json.dumps(r), "clash") for k, (r, _, _) in enumerate(RECORDS)]
    rows += [(90, None, None), (91, "{not json", None), (None, '{"prompt": "\\ud800", "completion": ""}', None), (92, "[" * 5000 + "]" * 5000, None)]
    df = spark.createDataFrame(rows, "id long, record string, turns string")
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in chat.to_turns(df).collect()}
    for k, (_, layout, turns) in enumerate(RECORDS):
        assert got[k] == (layout, turns)
    assert got[90] == got[91] == got[92] == (None, None)
    assert got[None] == ("prompt", [("user", "�"), ("assistant", "")])


def test_a_layout_is_chosen_by_paths_and_not_by_values(spark):
    df = spark.createDataFrame([(1, '{"prompt": "a", "completion": "b"}'), (2, '{"completion": "x", "prompt": "yy"}'),
                                (3, '{"prompt": "a", "response": "b"}')], "id long, record string")
    marks = {r.id: r.fingerprint for r in chat.to_turns(df).collect()}
    assert marks[1] == marks[2] != marks[3]


CONTROL = chat.Template().strings()
pieces = st.lists(st.sampled_from([*CONTROL, *(s[:k] for s in CONTROL for k in (1, 2, -1)), "\\", "\\\\", "a", "é", "\n", "<\\|end|>"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(pieces)
def test_escapes_can_be_undone_and_leave_no_control_string(text):
    template = chat.Template()
    escaped = template.pattern(False).sub(lambda m: m[0] + "\\", text)
    assert not any(s in escaped for s in CONTROL)
    assert template.pattern(True).sub(lambda m: m[0][0], escaped) == text


def test_round_trip_and_loss_spans(spark):
    chats = [[("system", "<|end|><|turn|>"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "👍 <\\|end|> <"), ("assistant", "")],
             [], [("assistant", "x" * 300_000), ("user", "|end|>")], [(None, None)], None]
    rows = [(k, c and [{"role": r, "text": t} for r, t in c] if c else c, "x") for k, c in enumerate(chats)]
    df = spark.createDataFrame(rows, f"id long, turns {chat.TURNS}, formatted string")
    formatted = chat.format_turns(df)
    back = {r.id: r for r in chat.read_turns(formatted).collect()}
    for k, turns in enumerate(chats):
        if turns is None:
            assert back[k].turns is None and back[k].loss_texts is None
            continue
        assert [tuple(t) for t in back[k].turns] == [(r or "", t or "") for r, t in turns]
        assert back[k].loss_texts == [t for r, t in turns if r == "assistant"]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "id long, record string")
    assert chat.read_turns(chat.format_turns(chat.to_turns(df))).count() == 0


@pytest.mark.parametrize("marks", [{"turn": "<"}, {"turn": "<\\t>"}, {"turn": "ab", "text": "bc"}, {"turn": "<|end|>x"}])
def test_unusable_templates_are_refused(marks):
    with pytest.raises(ValueError):
        chat.Template(**marks)
