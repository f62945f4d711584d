"""Templates and formatted conversations.  All turns are made up for the tests."""

import pytest

from clusterframe.llm import chat
from clusterframe.llm.chat_template import TemplateError, compile_template, fold, parse


def render(source, filters=None, **names):
    return compile_template(source, filters)(names)


def test_language():
    turns = [{"role": "user", "text": "hi"}, {"role": "assistant", "text": "yo"}, {"role": "tool", "text": None}]
    source = (
        "{% for t in turns %}{% if t.role == 'user' %}U:{{ t.text | up }}{% elif t.role == 'tool' and not t.text %}-"
        "{% else %}{% generation %}{{ '<' + t.text + '>' }}{% end %}{% end %};{% end %}"
    )
    assert render(source, {"up": str.upper}, turns=turns) == ("U:HI;<yo>;-;", [(5, 9)])


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' + 'c' | up }}{% if 'x' == 'y' %}no{% else %}d{% end %}e"), {"up": str.upper})
    assert [(p.kind, p.value) for p in tree.parts] == [("constant", "abCde")]


@pytest.mark.parametrize(
    "source", ["{% if x %}", "{% end %}", "{{ }}", "{{ 'a' | gone }}", "{{ x.__class__ }}", "{{ f() }}", "{% while x %}", "{{ y }}"]
)
def test_sandbox_and_mistakes(source):
    with pytest.raises(TemplateError):
        render(source, x="text", f=print)


def test_conversations_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "<s>\\l\\\\<</s>[", "", None, "line\nbreak\\n", "[INST][/INST]"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)]
    rows += [(2, None, None, "x"), (2, 5, "odd\nrole</s>", "y"), (2, 5, "odd\nrole</s>", "y"), (None, 1, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    found = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert set(found) == {1, 2, None}
    for conv_id, row in found.items():
        expected = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        assert chat.read_turns(row["formatted"]) == expected
        learned = [chat.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]]
        assert learned == [text for role, text in expected if role == "assistant"]
    assert chat.format_conversations(turns.where("false")).count() == 0
