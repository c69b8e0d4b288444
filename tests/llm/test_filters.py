"""Tests for URL rules, license scanning and both quality filters. All URLs, names and labels are synthetic."""

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import licenses, quality_rules, queries, url_filter
from tallyhouse.llm.license_texts import LICENSE_TEXTS
from tallyhouse.llm.quality_classifier import fit_quality_model, fit_ranker
from tallyhouse.llm.quality_rules import RuleEstimate
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    make_df,
    generate_low_quality_text,
    generate_prose,
    with_colliding_columns,
)

URL_RULES = [
    "# comment",
    "block ads*.example/",
    "block /*.exe",
    "allow a.example/x+y(1)",
    "block a.example/x",
    "allow tie.test/",
    "block tie.test/",
    "block *z*",
]
URL_CASES = [
    ("http://ads7.example/", "ads*.example/", "block"),
    ("http://m.ads.example/a", "ads*.example/", "block"),
    ("http://bads.example/", None, "allow"),
    ("http://ads.test/.example/", None, "allow"),
    ("http://any.test/get/setup.exe?x", "/*.exe", "block"),
    ("http://any.test/setup_exe", None, "allow"),
    ("http://a.example/x+y(1)/more", "a.example/x+y(1)", "allow"),
    ("http://a.example/xxy1", "a.example/x", "block"),
    ("http://a.example/xxy1", "a.example/x", "block"),
    ("http://TIE.test/", "tie.test/", "block"),
    ("http://lazy.test", "*z*", "block"),
    ("http://a.example/" + "y" * 100_000, None, "allow"),
    (None, None, "allow"),
]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_url_patterns(spark, configure, broadcast_bytes):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    pages = with_colliding_columns(
        make_df(spark, "url string, host int", [(url, 0) for url, _, _ in URL_CASES])
    )
    result = url_filter.classify_urls(pages, url_filter.parse_rules(spark, URL_RULES))
    assert sorted(
        map(tuple, result.select("url", "rule", "verdict").collect()), key=str
    ) == sorted(URL_CASES, key=str)
    assert_colliding_columns_preserved(result)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = make_df(
        spark,
        "token string",
        [("com",)] * 5 + [("en",)] * 3 + [("shop",)] + [("",)] * 5,
    )
    rules = url_filter.parse_rules(
        spark, ["block shop.com/en/", "block com/en/", "block com/en", "block *shop*"]
    )
    token_by_rule = {
        row.rule: row.token
        for row in url_filter.build_rule_index(rules, tokens).collect()
    }
    assert token_by_rule == {
        "shop.com/en/": "shop",
        "com/en/": "en",
        "com/en": "com",
        "*shop*": "",
    }


def test_license_scan_ignores_formatting_but_rejects_changed_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    commented = "\r\n".join(
        f" * {line}"
        for line in textwrap.wrap(mit.upper().replace("LICENSE", "LICENCE"), 31)
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Nobody\n\n{mit}\n",
            "MIT",
            ["MIT"],
        ),
        (f"/* © 1999 Nobody Ltd\r\n{commented}\r\n */", "MIT", ["MIT"]),
        (
            bsd.replace("1. ", "* ")
            .replace("2. ", "- ")
            .replace("copyright holder", "copyright\nowner"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            f"Copyright 2001 Nobody\nAll rights reserved.\n\n{LICENSE_TEXTS['ISC']}",
            "ISC",
            ["ISC"],
        ),
        (
            f"{generate_prose(1, 50)}\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n{generate_prose(2, 50_000)}",
            None,
            ["MPL-2.0"],
        ),
        (
            f"{generate_prose(3, 50)}\nLicenced under CC BY-NC 4.0\nAll rights reserved.",
            None,
            ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        ("It is not released under the MIT License.", None, []),
        ("Copyright 2020 Nobody", None, []),
        ("", None, []),
        (None, None, []),
    ]
    rows = [(i or None, text) for i, (text, _, _) in enumerate(cases)]
    actual = licenses.scan_licenses(
        documents(spark, rows + rows[:2]), licenses.load_known_licenses(spark)
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.license_id, row.licenses) for row in actual
    ) == [(i, *case[1:]) for i, case in enumerate(cases)]


@pytest.mark.parametrize("data", ["generated", "empty"])
def test_license_query_detects_standalone_notice_lines(spark, corpus_folders, data):
    docs = queries.read_table(spark, corpus_folders[data], "documents").collect()
    licenses_by_doc = {
        row.doc_id: row.licenses.split(",")
        for row in queries.document_licenses(spark, corpus_folders[data]).collect()
    }
    assert len(licenses_by_doc) == len(docs)
    for doc in docs:
        assert "MIT" in licenses_by_doc[
            doc.doc_id
        ] or "Released under the MIT License." not in doc.text.split("\n")
        assert "MIT" not in licenses_by_doc[doc.doc_id] or "MIT" in doc.text


def test_rules_are_ordered_by_rejections_per_cost():
    estimates = [
        RuleEstimate("dear", 0.5, 1000),
        RuleEstimate("idle", 0, 5),
        RuleEstimate("cheap", 0.1, 10),
    ]
    assert quality_rules.order_rules_by_efficiency(estimates) == [
        "cheap",
        "dear",
        "idle",
    ]


def test_estimates_distinguish_cheap_and_expensive_rules(spark):
    sample = make_df(
        spark, "text string", [(generate_prose(i, 3000 * (i % 4)),) for i in range(40)]
    )
    rules = {
        "cheap": "text = ''",
        "dear": f"{quality_rules.MEASURES['n_repeat_words']} < 0",
    }
    cheap, expensive = quality_rules.estimate_rules(sample, rules)
    assert (cheap.rejection, expensive.rejection) == (
        0.25,
        0,
    ) and cheap.nanoseconds < expensive.nanoseconds


def test_rules_short_circuit_on_first_failure_without_python_udfs(spark):
    rows = [(doc_id, generate_low_quality_text(doc_id)) for doc_id in range(4)] + [
        (4, None),
        (5, ""),
        (None, generate_prose(0, 100)),
        (None, generate_prose(0, 100)),
    ]
    result = quality_rules.apply_rules(
        documents(spark, rows).selectExpr("*", "0 AS kept"), measures=["n_words"]
    )
    actual = sorted(
        ((row.doc_id, row.failed_rule, row.kept) for row in result.collect()), key=str
    )
    failed_rules = [
        "symbols",
        "capitals",
        "symbols",
        "repeated_phrases",
        "too_short",
        "too_short",
    ]
    assert actual == [
        *((doc_id, rule, False) for doc_id, rule in enumerate(failed_rules)),
        *[(None, None, True)] * 2,
    ]
    assert_colliding_columns_preserved(result)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    guarded_rules = {
        "empty": "text = ''",
        "fails": "IF(text = '', raise_error('reached'), false)",
    }
    assert (
        not quality_rules.apply_rules(
            documents(spark, [(1, "")]), guarded_rules, sample_rows=0
        )
        .first()
        .kept
    )


def test_ranker_learns_non_monotonic_scores_from_pairwise_preferences():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (600, 2))
    i, j = rng.integers(0, 400, (2, 4000))
    true_scores = -np.abs(features[:, 0])
    ranker = fit_ranker(
        features,
        np.where(true_scores[i] > true_scores[j], i, j),
        np.where(true_scores[i] > true_scores[j], j, i),
    )
    assert (
        np.corrcoef(ranker.basis(features[400:]) @ ranker.weights, true_scores[400:])[
            0, 1
        ]
        > 0.98
    )


def test_classifier_handles_edge_case_rows_and_explicit_quantile(spark):
    rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id % 4 == 0
                else generate_prose(doc_id, 60 + doc_id)
            ),
        )
        for doc_id in range(200)
    ]
    docs = documents(
        spark,
        [
            *rows,
            rows[1],
            (None, None),
            (300, ""),
            (301, generate_prose("long", 50_000)),
        ],
    )
    label_rows = [(i, int(i % 4 > 0)) for i in range(150)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (999, 0),
        (3, 7),
    ]
    labels = make_df(spark, "doc_id long, quality int", label_rows)
    result = fit_quality_model(docs, labels, rows_per_class=30, n_pairs=2000).apply(
        docs
    )
    scored = result.collect()
    assert len(scored) == 204 and all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in scored
    )
    assert all(
        row.kept == (row.doc_id % 4 > 0)
        for row in scored
        if row.doc_id in range(150, 200)
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert_colliding_columns_preserved(result)
    median_model = fit_quality_model(docs, labels, reject_share=0.5, n_pairs=2000)
    assert 0.45 < median_model.reject_share <= 0.5 and median_model.apply(docs).filter(
        "NOT kept"
    ).count() == round(204 * median_model.reject_share)
    assert (
        fit_quality_model(docs, labels.filter("quality = 1"))
        .apply(docs)
        .filter("NOT kept")
        .isEmpty()
    )


def test_both_filters_agree_with_held_out_labels(spark, corpus_folders):
    folder = corpus_folders["generated"]
    labels = queries.read_table(spark, folder, "labels")
    predictions = (
        queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    )
    assert (
        predictions.select(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.95
    )
    rule_results = (
        queries.quality_rule_verdicts(spark, folder)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert (
        rule_results.select(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.95
    )
