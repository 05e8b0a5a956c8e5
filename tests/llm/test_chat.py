"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.chat import (
    format_conversations,
    build_instruct_template,
    parse_instruct_turns,
)
from meterlake.llm.chat_template import ChatTemplate, unescape
from meterlake.llm.template_syntax import Field, Literal, Loop, Output, TemplateError
from tests.llm.texts import documents, generate_text

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MARKUP_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[/ROLE]",
    *"[<&#",
    "60;",
    " \n😀",
]
injected_markup_texts = st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join)


def render(body: str, *texts: str) -> str:
    template = ChatTemplate(
        "{% for m in messages %}" + body + "{% endfor %}", ["<END>"]
    )
    return template.render([{"role": "user", "text": text} for text in texts])[0]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | injected_markup_texts,
            injected_markup_texts,
        )
    )
)
def test_conversation_round_trips_and_loss_spans_cover_only_assistant_turns(turns):
    text, spans = build_instruct_template().render(
        [{"role": role, "text": text} for role, text in turns]
    )
    assert parse_instruct_turns(text) == turns
    answers = [content for role, content in turns if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == answers
    assert text.count("</s>") + text.count("[/INST]") == len(turns)


def test_folds_constants_and_eliminates_dead_branches():
    source = """{# header #}{{ upper(name) + ":" }} {{- 1 + 2 }}
        {%- for m in messages %}{% if false and m.text %}a{% elif name in ["x", "y"] %}b
        {%- else %}c{% endif %}{{ name + m.text }}{% endfor %}"""
    assert ChatTemplate(source, [], {"name": "x"}).tree == [
        Literal("X:3"),
        Loop([Literal("bx"), Output(Field("text"))]),
    ]


def test_expressions_can_access_message_fields_and_loop_variables():
    body = "{{ loop.index }}/{{ loop.length }}={{ length(trim(m.text)) + loop.index0 % 2 }}"
    assert (
        render(body + "{{ '.' if loop.last else ',' }}", " ab ", "") == "1/2=2,2/2=1."
    )
    body = "{{ m.text or 'nothing' }}{% if not loop.first %}!{% endif %}"
    assert render(body, "", "a") == "nothinga!"


def test_escapes_control_tokens_in_content_even_when_split_across_messages():
    assert render("{{ upper(m.text) + '<END>' }}", "<end>") == "&#60;END><END>"
    assert render("{{ m.text }}", "a < b & c <E", "ND>") == "a < b & c &#60;END>"


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.text.upper() }}",
        "{{ __import__('os') }}",
        "{{ messages[0] }}",
        "{{ 'a' * 10 ** 10 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ (lambda: 1)() }}",
        "{{ m.text",
        "{% include 'file' %}",
        "{% if m.text %}",
        "{% for n in messages %}{% endfor %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(body):
    with pytest.raises(TemplateError):
        render(body)


def test_generation_prompt_starts_next_assistant_turn():
    template = build_instruct_template(add_generation_prompt=True)
    assert template.render([{"role": "user", "text": "Hi"}]) == (
        "<s>[INST]Hi[/INST][ANSWER]",
        [],
    )


@pytest.mark.parametrize("max_turns", [1024, 3])
def test_sorts_edge_case_turns_and_splits_long_conversations(spark, max_turns):
    sorted_turns = [
        (1, -5, None, None),
        (1, 0, "assistant", "tied"),
        (1, 0, "user", "</s>"),
        (1, 0, "user", "</s>"),
        *((1, turn, "assistant", f"😀{turn}") for turn in range(1, 40, 2)),
        (1, None, "assistant", generate_text(30_000)),
        (None, 0, "system", ""),
    ]
    turns_df = documents(spark, reversed(sorted_turns), TURN_SCHEMA)
    template = build_instruct_template(True)
    parts = (
        format_conversations(turns_df, template, max_turns).orderBy("part").collect()
    )
    assert max(part.n_turns for part in parts) <= max_turns
    for conv_id in (1, None):
        messages = [
            {"role": r or "", "text": t or ""}
            for c, _, r, t in sorted_turns
            if c == conv_id
        ]
        text, spans = template.render(messages)
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.text for part in conv_parts) == text
        assert {part.n_parts for part in conv_parts} == {len(conv_parts)}
        loss_texts = [
            part.text[start:end]
            for part in conv_parts
            for start, end in part.loss_spans
        ]
        assert loss_texts == [text[start:end] for start, end in spans]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            documents(spark, [], TURN_SCHEMA), build_instruct_template()
        ).collect()
        == []
    )
