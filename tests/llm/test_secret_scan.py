"""Tests for the secret scanner against Python's re module. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import REFERENCE_SECRET_RULES, find_secrets_by_regex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_block,
    make_documents,
    make_documents_from_texts,
    generate_text,
)
from tillwatch.llm.dfa import compile_matcher, compile_start_finder
from tillwatch.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    compile_rules,
    find_secrets,
    redact_secrets,
)

FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "ABCD2345",
    ),
    *(
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "x",
        "abc",
        "0123456789ab",
        "deadbeef012",
    ),
)

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[^a]", ".", r"\d", "(?i:A)", "[a-b1]"]),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})*{}", "({})+{}", "{}({})?", "({}){{1,3}}{}"]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=5,
)


@settings(deadline=None, database=None)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abA1\n", max_size=9))
def test_dfas_agree_with_python_regex(patterns, text):
    data = make_text_block([text]).data
    matcher = compile_matcher(patterns)
    offsets_from_end, pattern_ids = compile_start_finder(patterns).scan(data[::-1])
    for pattern_id, pattern in enumerate(patterns):
        starts = {
            start for start in range(len(text)) if re.match(pattern, text[start:])
        }
        assert set(len(text) - offsets_from_end[pattern_ids == pattern_id]) == starts
        ends = [
            end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
        ]
        assert matcher.longest_match(pattern_id, data.data) == max(ends, default=0)


def test_dfa_is_minimal():
    assert len(compile_matcher(["(a|b)*abb"]).transitions) == 5
    assert len(compile_matcher(["ax+|bxx*|c(x|xx)+"]).transitions) == 4


def test_base_rule_spans_match_reference_regexes_with_other_rules_enabled(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        f"{generate_text(1, 200_000)} token={'f' * 5000}",
    ]
    texts.append(f"token{' ' * 2_000_000}=abcdefg")
    rows = sorted(
        make_documents_from_texts(spark, texts)
        .select("doc_id", find_secrets("text"))
        .collect()
    )
    actual = [
        [(s.kind, s.start, s.end) for s in row[1] if s.kind in REFERENCE_SECRET_RULES]
        for row in rows
    ]
    assert actual == [find_secrets_by_regex(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in BASE_RULES
    }


def test_redaction_replaces_only_secret_values(spark):
    header = "-----BEGIN TEST PRIVATE KEY-----"
    cases = {
        f'é token = "{"ab12" * 10}" ü': 'é token = "[SECRET]" ü',
        f"AKIA{'X' * 16} ghp_{'z' * 36}.": "[SECRET] [SECRET].",
        "see db://admin:hunter2@example.org": "see db://[SECRET]example.org",
        f"Authorization: Bearer eyJ{'x' * 20}.eyJ{'y' * 20}.z": "Authorization: Bearer [SECRET]",
        f"{header}\n{'Q' * 64}\nQQ==\n-----END": f"{header}[SECRET]\n-----END",
        "a token of thanks, password: none": "a token of thanks, password: none",
        None: None,
        "": "",
    }
    docs_df = make_documents(spark, [(None, text) for text in cases] * 2)
    expected_df = make_documents(spark, [(None, text) for text in cases.values()] * 2)
    assert redact_secrets(docs_df).collect() == expected_df.collect()


@pytest.mark.parametrize("value", [r"\bkey", "(a)\\1", "a+?", "a*"])
def test_rejects_unsupported_rule_patterns(value):
    with pytest.raises(ValueError):
        compile_rules([SecretRule("odd", "", value)])
