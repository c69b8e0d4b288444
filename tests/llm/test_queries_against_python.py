"""Compare the archive, URL, source mix and quality rule queries with plain Python on generated and edge-case data."""

import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import queries

pytestmark = pytest.mark.parametrize("data", ["generated", "awkward"])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_archived_pages(spark, corpus_folders, data):
    pages = queries.read_table(spark, corpus_folders[data], "pages").collect()
    payloads = sorted((page.page_id, (page.html or "").encode()) for page in pages)
    max_page_ids = {
        payload: page_id for page_id, payload in payloads if len(payload) >= 1000
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if max_page_ids.get(payload, page_id) == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads
    ]
    assert (
        sorted(
            map(tuple, queries.archived_pages(spark, corpus_folders[data]).collect())
        )
        == expected
    )


def test_url_verdicts(spark, corpus_folders, data):
    rules = [(rule, verdict) for verdict, rule in map(str.split, queries.URL_RULES)]

    def evaluate_url(url: str | None) -> tuple:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (rule, verdict)
            for rule, verdict in rules
            if f".{host}".endswith(f".{rule.partition('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        return (
            host,
            path,
            *max(
                matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
            ),
        )

    pages = queries.read_table(spark, corpus_folders[data], "pages").collect()
    actual = queries.url_verdicts(spark, corpus_folders[data]).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (page.page_id, *evaluate_url(page.url)) for page in pages
    )


def test_source_mix_meets_targets_within_sampling_error(spark, corpus_folders, data):
    sizes = defaultdict(dict)
    for doc in queries.read_table(spark, corpus_folders[data], "documents").collect():
        sizes[doc.source][doc.doc_id] = len(split_words(doc.text))
    totals = {
        source: sum(sizes[source].values())
        for source in sorted(sizes, key=lambda name: (name is None, name))
    }
    weights = {source: 1 + i % 3 for i, source in enumerate(totals)}
    targets = {}
    while weights:
        unit = (sum(totals.values()) - sum(targets.values())) / sum(weights.values())
        resolved = [
            source
            for source, weight in weights.items()
            if weight * unit > 3 * totals[source]
        ] or list(weights)
        targets |= {
            source: min(weights.pop(source) * unit, 3 * totals[source])
            for source in resolved
        }
    actual = queries.source_mix(spark, corpus_folders[data]).collect()
    for source, target in targets.items():
        rows, rate = [row for row in actual if row.source == source], target / max(
            totals[source], 1
        )
        assert {row.doc_id: row.size for row in rows} == sizes[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == totals[source]
            for row in rows
        )
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in rows
        )
        stddev = math.sqrt(rate % 1 * (1 - rate % 1) * sum(row.size**2 for row in rows))
        assert abs(sum(row.taken for row in rows) - target) <= 4 * stddev + 1e-6


def test_quality_rule_verdicts(spark, corpus_folders, data):
    def evaluate_text(text: str) -> tuple:
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        char_counts = Counter(text)
        repeats = len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        )
        chars, symbols = sum(map(len, words)), sum(
            char_counts[symbol] for symbol in "#*$%&|<>"
        )
        uppercase = sum(
            count
            for char, count in char_counts.items()
            if unicodedata.category(char) == "Lu"
        )
        digits = sum(char_counts[digit] for digit in "0123456789")
        dup_lines = len(lines) - len(set(lines))
        base_failed = len(words) < 50 or 2 * repeats > len(words)
        is_prose = 2 * len(words) <= chars <= 15 * len(words) and 4 * symbols <= len(
            words
        )
        is_varied = (dup_lines < 5 or 2 * dup_lines <= len(lines)) and 2 * max(
            uppercase, digits
        ) <= chars
        return (
            len(words),
            chars,
            symbols,
            dup_lines,
            repeats,
            base_failed,
            not base_failed and is_prose and is_varied,
        )

    docs = queries.read_table(spark, corpus_folders[data], "documents").collect()
    actual = queries.quality_rule_verdicts(spark, corpus_folders[data]).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc.doc_id, *evaluate_text(doc.text or "")) for doc in docs
    )
