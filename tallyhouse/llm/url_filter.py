"""URL filtering with allow and block patterns, using an inverted index to test only a few rules per URL.

Each rule is indexed by its literal token that occurs in the fewest addresses. Each address looks up
candidate rules by its own tokens and is matched against only those rules' regular expressions.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal
from tallyhouse.llm.frames import join_lookup, wrap_rows, column, unwrap_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.datasets import create_local_dataframe
from tallyhouse.sources.scratch import Scratch, materialize

RULE_TYPES = {"verdict": "string", "host": "string", "path": "string"}
VERDICTS = ("allow", "block")

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN = "[A-Za-z0-9]+"
# A token adjacent to a wildcard may match only part of an address token.
_WHOLE_TOKEN = f"(?<![A-Za-z0-9*]){_TOKEN}(?![A-Za-z0-9*])"


def parse_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Rules from lines such as ``block example.com/en/``; blank lines and those starting with ``#`` are skipped."""
    rules = []
    for line in map(str.strip, lines):
        if line and not line.startswith("#"):
            if not (
                rule_match := re.fullmatch(
                    rf"({'|'.join(VERDICTS)})\s+([^/\s]*)(\S*)", line
                )
            ):
                raise ValueError(f"not a rule: {line!r}")
            rules.append(rule_match.groups())
    return create_local_dataframe(spark, RULE_TYPES, rules)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` (``default`` if no rule matches).

    The host extends from the first ``://`` to a ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
    The path continues to a ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's, and ``*`` matches any characters within the host or the path. An empty or null host
    matches all hosts, a null path is treated as empty, and rules with an unknown verdict are ignored. The longest
    rule takes precedence, then ``block``, then the first in code point order.

    Returns one row per input row, including duplicates, and overwrites input columns that share a name with the
    added ones. Long URLs are not truncated, and empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    parsed_urls = wrap_rows(pages, url=column(url_column)).selectExpr(
        "row",
        f"coalesce({_ascii_lower(f'regexp_extract(url, {_HOST_AND_PATH}, 1)')}, '') AS host",
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, 2), '') AS path",
    )
    with Scratch(pages.sparkSession) as scratch:
        addresses = scratch.materialize(
            parsed_urls.selectExpr("host || path AS key").distinct()
        )
        # Every address includes the empty token, the join key for rules that have no other token.
        tokens = addresses.selectExpr(
            "key", f"explode({_extract_tokens('key', _TOKEN)}) AS token"
        )
        candidates = lookup(
            tokens, scratch.materialize(build_rule_index(rules, tokens)), ["token"]
        )
        best_rule_expr = "min(struct(-length(rule) AS shortness, verdict = 'allow' AS lenient, rule, verdict))"
        best_matches = aggregate(
            candidates.filter("regexp_like(key, regex)"), ["key"], best=best_rule_expr
        )
        best_matches = materialize(
            best_matches.select("key", "best.rule", "best.verdict")
        )
    classified = join_lookup(parsed_urls, F.concat("host", "path"), best_matches)
    new_columns = {name: F.col(name) for name in ("host", "path", "rule")}
    return unwrap_rows(
        classified, {**new_columns, "verdict": F.coalesce("verdict", F.lit(default))}
    )


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and index ``token``. ``tokens`` has one row per address and token."""
    patterns = rules.filter(F.col("verdict").isin(*VERDICTS)).selectExpr(
        "verdict",
        f"{_ascii_lower("coalesce(host, '')")} AS host",
        "coalesce(path, '') AS path",
    )
    host_regex_expr = f"IF(host = '', '[^/]*', {literal(r'(?:[^/]*\.)?')} || {_wildcard_to_regex('host', '[^/]*')})"
    rule_tokens = patterns.distinct().selectExpr(
        "verdict",
        "host || path AS rule",
        f"{literal(r'(?s)\A')} || {host_regex_expr} || '(?![^/])' || {_wildcard_to_regex('path', '.*')} AS regex",
        f"explode({_extract_tokens("host || '/' || path || '*'", _WHOLE_TOKEN)}) AS token",
    )
    with_frequencies = rule_tokens.join(
        aggregate(tokens, ["token"], holders="count(*)"), "token", "left"
    )
    rarest_token_expr = (
        "min_by(token, struct(token = '', coalesce(holders, 0), -length(token), token))"
    )
    return aggregate(
        with_frequencies, ["verdict", "rule", "regex"], token=rarest_token_expr
    )


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{_LETTERS}', '{_LETTERS.lower()}')"


def _extract_tokens(text: str, pattern: str) -> str:
    return f"array_union(array(''), regexp_extract_all({text}, {literal(pattern)}, 0))"


def _wildcard_to_regex(pattern: str, wildcard: str) -> str:
    escaped = f"regexp_replace({pattern}, {literal(r'[\\.\[\]{}()+?^$|]')}, {literal(r'\\$0')})"
    return f"regexp_replace({escaped}, {literal(r'\*+')}, {literal(wildcard)})"
