"""Test license scanning against a reference and on system license files. Names and notices are synthetic."""

import hashlib
import re
from pathlib import Path

import pytest

from tallyhouse.llm import licenses, queries
from tallyhouse.llm.license_texts import LICENSE_TEXTS
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import documents, generate_prose

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FILE_IDS = {
    "Apache-2.0": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-2.0": "MPL-2.0",
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def scan(spark, texts: list[str]) -> list[tuple]:
    result = licenses.scan_licenses(
        documents(spark, enumerate(texts)), licenses.load_known_licenses(spark)
    )
    return [tuple(row)[1:] for row in sorted(result.collect())]


def reference_canonical_lines(text: str) -> list[str]:
    """Return the normalized lines of a text, assuming each copyright statement is a single simple sentence."""
    lines = []
    for line in text.lower().split("\n"):
        line = re.sub(
            r"^[^\w©]*((copyright *(\(c\)|©|\d{4})|©).*?(\. |$)|(\d\d?|[a-z])[.)] )",
            "",
            line,
        )
        for variant, canonical in (
            licenses.EQUIVALENT_WORDS | licenses.EQUIVALENT_PHRASES
        ).items():
            line = line.replace(variant, canonical)
        lines.append("".join(filter(str.isalnum, line)))
    return lines


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence files"
)
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_system_licenses_standalone_and_in_source_code(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    texts = [(SYSTEM_LICENSES / name).read_text() for name in FILE_IDS]
    commented = [
        "#!/bin/sh\n"
        + "".join(f"# {line}\r\n" for line in text.splitlines())
        + "exit 0\n"
        for text in texts
    ]
    altered = [text.replace(" not ", " ", 1).replace(" NOT ", " ", 1) for text in texts]
    filled_template = texts[0].replace(
        "[yyyy] [name of copyright owner]", "2021 Nobody & Co. Ltd"
    )
    actual = scan(
        spark,
        [
            *texts,
            *commented,
            *altered,
            filled_template,
            texts[0].partition("APPENDIX")[0],
        ],
    )
    assert actual[:16] == [(name, [name]) for name in FILE_IDS.values()] + [
        (None, [name]) for name in FILE_IDS.values()
    ]
    assert [license_id for license_id, _ in actual[16:]] == [None] * 8 + [
        "Apache-2.0"
    ] * 2


def test_ignores_copyright_statement_but_scans_rest_of_line(spark):
    mit = LICENSE_TEXTS["MIT"]
    cases = {
        "Copyright 2020 Foo. All rights reserved.": (None, [ALL_RIGHTS_RESERVED]),
        f"Copyright 2020 Foo, Inc. <foo@example.com> All rights reserved.\n{mit}": (
            "MIT",
            ["MIT"],
        ),
        f"Copyright 2020 Foo. Commercial use is forbidden.\n\n{mit}": (None, ["MIT"]),
        "(c) 2020 Dr. J. Foo; released under the MIT License.": ("MIT", ["MIT"]),
        f"{generate_prose(1, 40)}\n{mit}\n{LICENSE_TEXTS['BSD-3-Clause']}\n{generate_prose(2, 40)}": (
            None,
            ["BSD-3-Clause", "MIT"],
        ),
        "Copyright 2020 " + "Foo.bar, " * 50_000: (None, []),
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_license_query_matches_brute_force_over_line_ranges(spark, corpus_folders):
    id_by_digest = {
        row.digest: row.license_id
        for row in sorted(licenses.load_known_licenses(spark).collect(), reverse=True)
    }
    expected = {}
    for doc in queries.read_table(
        spark, corpus_folders["generated"], "documents"
    ).collect():
        lines = reference_canonical_lines(doc.text or "")
        matches = set()
        for start in range(len(lines)):
            digest = hashlib.sha256()
            for line in lines[start:]:
                digest.update(line.encode())
                matches.add(id_by_digest.get(digest.hexdigest()))
        expected[doc.doc_id] = ",".join(sorted(matches - {None}))
    result = queries.document_licenses(spark, corpus_folders["generated"])
    assert dict(result.select("doc_id", "licenses").collect()) == expected and any(
        expected.values()
    )
