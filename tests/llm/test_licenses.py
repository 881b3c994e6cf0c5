"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import re
import textwrap

from pyspark.sql import functions as F

from crawlframe.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    LICENSE_TEXTS_DIR,
    canonical_digest,
    load_known_licenses,
    scan_licenses,
)
from crawlframe.llm.queries import license_findings
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_text
from tests.support import assert_same_rows, load, get_executed_plan

MIT, BSD, MPL = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "MPL-2.0")
)

# Each case is (text, expected licenses, whether the text consists solely of a license).
CASES = [
    (f"MIT Licence\n\nCopyright (c) 2021 Jo Example\n\n{MIT}", ["MIT"], True),
    (
        textwrap.indent(textwrap.fill(MIT.upper(), 16), " * ").replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    (
        MIT.replace("sublicense", "sub-licence").replace(
            "COPYRIGHT HOLDERS", "copyright\nowners"
        ),
        ["MIT"],
        True,
    ),
    (MIT.replace('"Software"', "“Software”").replace(" and ", " & "), ["MIT"], True),
    (
        "© Example Ltd\nAll rights reserved.\n" + re.sub(r"\d\.", "*", BSD),
        ["All-Rights-Reserved", "BSD-3-Clause"],
        True,
    ),
    (MIT + "The Software shall not be sold.", [], False),
    (f"Copyright Jo Example and contributors\n\n{MIT}", ["MIT"], True),
    (
        f"(c) Dr. Jo Q. Example, Example Inc. and others <jo@example.no>\n{MIT}",
        ["MIT"],
        True,
    ),
    (f"Copyright 2020 Jo. Commercial use is forbidden.\n\n{MIT}", ["MIT"], False),
    (f"Copyright The Example Authors, not for resale\n\n{MIT}", ["MIT"], False),
    (
        f"/*\n * Copyright Jo Example\n *\n{textwrap.indent(MIT, ' * ')} */\n"
        + "int x = 1;\n" * 60_000,
        ["MIT"],
        False,
    ),
    (f"#!/bin/sh\n{textwrap.indent(BSD, '# ')}\n\nexit 0", ["BSD-3-Clause"], False),
    (MIT.replace("without restriction", "with restriction"), [], False),
    (
        f"{random_text(1, 30)}\n\n{textwrap.indent(MPL, '# ')}#\n{random_text(2, 30)}",
        ["MPL-2.0"],
        False,
    ),
    (
        f"{random_text(3, 50_000)}\nReleased under the MIT licence\n// SPDX-License-Identifier: Zlib",
        ["MIT", "Zlib"],
        False,
    ),
    (
        "Copyright 1999 Jo Example. Licensed under the Apache License, Version 2.0",
        ["Apache-2.0"],
        True,
    ),
    ("This is not released under the MIT License.", [], False),
    (
        "Licensed under CC BY-NC 4.0.\nlicensed under cc-by-nc-4.0",
        ["CC-BY-NC-4.0"],
        False,
    ),
]


def test_matching_ignores_formatting_but_not_wording(spark):
    findings_df = scan_licenses(
        create_df(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)])
    )
    assert_same_rows(
        findings_df.drop("text_digest"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)],
    )


def test_long_licenses_match_on_full_text(spark):
    cases = []
    for name in ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"):
        text = (LICENSE_TEXTS_DIR / f"{name}_full.txt").read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        cases += [
            (name, variant, True)
            for variant in (
                text,
                textwrap.indent(text.upper(), "# "),
                terms,
                terms + end_marker,
            )
        ]
        # Appending a fictional clause makes it a different license.
        cases.append((name, f"{text}\nThe work shall not be sold.", False))
    rows = sorted(
        scan_licenses(
            create_df(spark, [(doc_id, case[1]) for doc_id, case in enumerate(cases)])
        ).collect()
    )
    assert [row.is_license for row in rows] == [is_license for *_, is_license in cases]
    assert all(
        row.licenses == [name]
        for row, (name, _, is_license) in zip(rows, cases)
        if is_license
    )


def test_digests_match_reference_regardless_of_line_wrapping(spark):
    texts, digests = [], []
    for name in ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib"):
        terms = re.sub(
            r"(?m)^\s*\d\. ", "", (LICENSE_TEXTS_DIR / f"{name}.txt").read_text()
        )
        canonical = "".join(filter(str.isalnum, terms.lower()))
        for variant, standard_spelling in EQUIVALENT_SPELLINGS.items():
            canonical = canonical.replace(variant, standard_spelling)
        for width in range(20, 100, 3):
            texts.append(f"Copyright Jo Example\n{textwrap.fill(terms, width)}")
            digests.append(hashlib.sha256(canonical.encode()).hexdigest())
    findings_df = scan_licenses(create_df(spark, list(enumerate(texts))))
    assert_same_rows(
        findings_df.filter("is_license").select("doc_id", "text_digest"),
        enumerate(digests),
    )


def test_built_in_licenses_have_unique_digests(spark):
    digest_rows = (
        load_known_licenses(spark)
        .select(canonical_digest(F.col("text")), "license_id")
        .distinct()
        .collect()
    )
    assert len(dict(digest_rows)) == len(digest_rows) > 1000


def test_custom_catalog_handles_edge_case_rows(spark, odd_docs, distributed):
    entries = [
        ("A", "ONE!"),
        ("B", "one"),
        ("B", "one"),
        ("empty", " "),
        ("none", None),
        (None, "another"),
    ]
    rows = scan_licenses(
        odd_docs, create_df(spark, entries, "license_id string, text string")
    ).collect()
    assert len(rows) == len(set(EDGE_CASE_ROWS))
    assert [
        (row.doc_id, row.licenses, row.is_license) for row in rows if row.licenses
    ] == [(3, ["A", "B"], True)]
    assert {row.doc_id for row in rows if row.text_digest is None} == {0, 1, 2, None}


def test_finds_all_license_notices_in_sample(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for name, notice in notices.items()
                if notice in row["text"].split("\n")
            ),
        )
        for row in load(sample_dir, "documents")
    ]
    result = license_findings(spark, sample_dir)
    assert_same_rows(result.select("doc_id", "licenses"), expected)
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
