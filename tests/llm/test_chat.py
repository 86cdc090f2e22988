import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from tidewater.llm.chat import as_records, canonical_turns, escape, format_chats, parse, read_chats, render, unescape

# Made up: pieces that look like control strings and escapes.
PIECES = st.lists(st.sampled_from(["<|", "<\\|", "|>", "<|end|>", "[INST]", "[\\/INST]", "</s>", "<<SYS>>", "\\", "<", "é", "\n"]))


@given(PIECES.map("".join))
@settings(max_examples=300, deadline=None)
def test_escapes_are_reversible_and_hide_control_strings(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text) and "</s>" not in escape(text) and "[INST]" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a|>b"]), PIECES.map("".join))))
@settings(max_examples=200, deadline=None)
def test_turns_come_back(turns):
    formatted, mask = render(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


def test_rows_by_turn(spark):
    # Made up: turns out of order, null text, null role, a repeated row and a further column.
    rows = [(1, 2, "assistant", "fine </s>"), (1, 1, "user", None), (2, None, None, "x"), (2, 0, "assistant", "É\n"),
            (2, 0, "assistant", "É\n"), (3, 0, "human", "")]
    table = spark.createDataFrame([(*r, "en") for r in rows], "conv_id int, turn int, role string, text string, lang string")
    found = {r.conv_id: r for r in read_chats(format_chats(as_records(table))).collect()}
    turns = {1: "user\n\nassistant\nfine </s>\n", 2: "\nx\nassistant\nÉ\n\nassistant\nÉ\n\n", 3: "human\n\n"}
    assert {k: v.turns_sha256 for k, v in found.items()} == {
        k: hashlib.sha256(v.encode()).hexdigest() for k, v in turns.items()}
    assert (found[1].loss_chars, found[2].loss_chars, found[3].loss_chars) == (9, 4, 0)
    assert found[2].loss_sha256 == hashlib.sha256("É\nÉ\n".encode()).hexdigest()
    assert read_chats(format_chats(as_records(table.limit(0)))).count() == 0


def test_fields_of_other_layouts_do_not_matter():
    # Made up: a record of each layout, and one further field named like one of another layout.
    records = [{"turn": 1, "role": "user", "text": "hi"}, {"messages": [{"role": "user", "content": "hi"}]},
               {"conversations": [{"from": "human", "value": "hi"}]}, {"prompt": "hi", "completion": "yes"},
               {"prompt": "hi", "response": "yes"}, {"question": "hi", "answer": "yes"},
               {"instruction": "hi", "output": "yes"}, {"instruction": "hi", "input": "you", "output": "yes"},
               {"system": "be kind", "prompt": "hi", "response": "yes"}]
    layouts = [set(r) for r in records]
    for record in records:
        turns = canonical_turns(record)
        assert turns
        for name in set().union(*layouts) - {"messages", "conversations"} - set(record):
            both = {*record, name}
            if both not in layouts and not {"prompt", "completion", "response"} <= both:  # else it is a turn itself
                assert canonical_turns({**record, name: "more"}) == turns
    rows = {"turn": 2, "role": "user", "text": "hi", "system": None, "prompt": "x", "response": "y"}
    assert canonical_turns(rows) == [(2, "user", "hi")]


def test_layouts_give_the_same_turns(spark):
    # Made up: one exchange in several layouts, and records that fit none.
    records = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}], "id": 4},
               {"prompt": "hi", "completion": "yes"}, {"instruction": "hi", "output": "yes"}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, "[1"), (10, None), (11, '{"a": 1}')]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id int, record string")).collect()}
    assert {found[i].formatted for i in range(4)} == {"<|user|>hi<|end|><|assistant|>yes<|end|>"}
    assert [(found[i].formatted, found[i].n_unread) for i in (9, 10, 11)] == [("", 1)] * 3


def test_odd_records(spark):
    # Made up: messages of another kind, turn numbers that are text, half a character, and an instruction with and without input.
    records = [{"messages": [{"role": "user", "content": "hi"}, "and"]}, {"messages": "hi", "x": [{"role": "a", "content": "b"}]},
               {"turn": "first", "role": "user", "text": "hi"}, {"turn": "2", "role": "user", "text": "\ud83d!"},
               {"instruction": "Sum up.", "input": "", "output": "ok"}, {"instruction": "Sum up.", "input": "It rains.", "output": "ok"}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id int, record string")).collect()}
    assert [found[i].n_unread for i in range(6)] == [1, 1, 1, 0, 0, 0]
    assert [parse(found[i].formatted) for i in range(3, 6)] == [
        [("user", "\ufffd!")], [("user", "Sum up."), ("assistant", "ok")], [("user", "Sum up.\n\nIt rains."), ("assistant", "ok")]]
