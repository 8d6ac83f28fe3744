"""Detect and redact credentials, with all rules compiled into one automaton.

A single right-to-left pass over the bytes finds every position where a match of any rule starts.
Only those few candidates are then matched forwards to find their ends. Adding rules grows the
transition table but does not add passes.

Each row's full text is scanned independently, so duplicate rows get the same result. Null and empty
texts contain no secrets.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from tillwatch.functions.basic import ColumnOrName
from tillwatch.llm.arrays import make_list_array, make_struct_array
from tillwatch.llm.corpus import unique_column_name
from tillwatch.llm.dfa import Automaton, compile_matcher, compile_start_finder
from tillwatch.llm.spans import merge_spans, replace_spans, span
from tillwatch.llm.texts import TextBlock, map_texts


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``lead`` followed by a ``value`` at least ``min_length`` long.

    Matches of a rule are leftmost-longest and non-overlapping. A match whose value is too short is
    discarded, and its text is not rescanned.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "", r"[0-9a-f]{24,}"),
)

# Published formats of private keys and widely used tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"(\r?\n[\w+/=]+)+", 32
    ),
    SecretRule("web_token", "", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule("bearer", r"(?i:authorization): *(Bearer|Basic) +", r"[\w+/.~=-]+", 12),
    SecretRule("url_login", r"://", r"[\w.%-]+:[\w.%!$&*+=~-]+@", 8),
    SecretRule(
        "vendor_token", "", r"(gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]+", 30
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(text: ColumnOrName, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return a text's secrets, ordered by start, then rule. Matches of different rules may overlap.

    Each secret has a ``kind`` and the code point offsets ``start``, ``end`` (exclusive) and
    ``value_start``.
    """
    return_type = (
        "array<struct<start: long, end: long, value_start: long, kind: string>>"
    )
    return map_texts(text, compile_rules(rules), return_type)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Redact each secret's value in ``text``, preserving all rows and other columns."""
    secrets_col = unique_column_name(docs, "secrets")
    value_spans = transform(
        secrets_col, lambda secret: span(secret["value_start"], secret["end"])
    )
    return (
        docs.withColumn(secrets_col, find_secrets("text", rules))
        .withColumn(secrets_col, merge_spans(value_spans))
        .withColumn("text", replace_spans(col("text"), col(secrets_col), placeholder))
        .drop(secrets_col)
    )


@dataclass(frozen=True)
class SecretScanner:
    """Compiled rules. Call with a block to get a list of secrets for each text."""

    rules: tuple[SecretRule, ...]
    start_finder: Automaton
    matcher: Automaton

    def __call__(self, block: TextBlock) -> pa.Array:
        reverse_offsets, rule_ids = self.start_finder.scan(block.data[::-1])
        candidate_starts, rule_ids = (
            len(block.data) - 1 - reverse_offsets[::-1],
            rule_ids[::-1],
        )
        matches = sorted(
            secret
            for rule_id in np.unique(rule_ids).tolist()
            for secret in self._secrets(
                rule_id, candidate_starts[rule_ids == rule_id], block.data.data
            )
        )
        starts, rule_ids, value_starts, ends = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        text_starts = block.offsets[np.searchsorted(block.offsets, starts, "right") - 1]
        text_start, start, value_start, end = block.in_code_points(
            np.array([text_starts, starts, value_starts, ends])
        )
        secrets = make_struct_array(
            start=start - text_start,
            end=end - text_start,
            value_start=value_start - text_start,
            kind=pa.array([rule.kind for rule in self.rules], pa.string()).take(
                rule_ids
            ),
        )
        return make_list_array(secrets, np.searchsorted(starts, block.offsets))

    def _secrets(
        self, rule_id: int, candidate_starts: np.ndarray, data: memoryview
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_id, value_start, end)`` for each secret matched by one rule."""
        end = 0
        while (next_idx := candidate_starts.searchsorted(end)) < len(candidate_starts):
            start = int(candidate_starts[next_idx])
            end = start + self.matcher.longest_match(rule_id, data[start:])
            prefix_length = self.matcher.longest_match(
                len(self.rules) + rule_id, data[start:end]
            )
            if end - start - prefix_length >= self.rules[rule_id].min_length:
                yield start, rule_id, start + prefix_length, end


def compile_rules(rules: Sequence[SecretRule]) -> SecretScanner:
    """Compile rules into a scanner. Its matcher holds the full patterns, then their prefixes."""
    patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
    if any(re.fullmatch(pattern, "") for pattern in patterns):
        raise ValueError("a rule must not match the empty text")
    matcher = compile_matcher(patterns + [rule.lead for rule in rules])
    return SecretScanner(tuple(rules), compile_start_finder(patterns), matcher)
