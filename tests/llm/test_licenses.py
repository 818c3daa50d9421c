"""Test license detection and inheritance from parent directories. All files are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from gaugeline.llm.license_templates import PROPRIETARY, LICENSE_TEXTS
from gaugeline.llm.licenses import scan_licenses
from tests.compare import assert_rows, to_records
from tests.llm.corpus import generate_words, table, with_extra_columns


def files(spark, rows):
    return table(spark, rows, "doc_id long, path string, text string")


def make_license_header(text, comment_prefix):
    return (
        textwrap.indent(
            textwrap.fill(f"Copyright 2020 Someone. {text}"), comment_prefix
        )
        + "\nrun()"
    )


FILLER = " ".join(generate_words(0, 40_000))

# (path, text, expected license, path of the declaring file if the license is inherited)
REPO_FILES = [
    (
        "p/LICENSE",
        "Copyright 2020 Someone\n\n" + textwrap.fill(LICENSE_TEXTS["MIT"]),
        "MIT",
        None,
    ),
    ("p/a/b/deep.py", "print('a license to print')", "MIT", "p/LICENSE"),
    ("p/null.py", None, "MIT", "p/LICENSE"),
    ("p/empty/LICENSE", "", "MIT", "p/LICENSE"),
    ("p/empty/x.py", "", "MIT", "p/LICENSE"),
    (
        "p/own.py",
        make_license_header(LICENSE_TEXTS["Apache-2.0"], "# "),
        "Apache-2.0",
        None,
    ),
    (
        "p/vendor/COPYING.txt",
        f"{FILLER}\n\n{LICENSE_TEXTS['GPL-2.0']}",
        "GPL-2.0",
        None,
    ),
    ("p/vendor/x/y.c", "int y;", "GPL-2.0", "p/vendor/COPYING.txt"),
    ("p/vendored/y.c", "int y;", "MIT", "p/LICENSE"),
    (
        "q/lesser.c",
        make_license_header(LICENSE_TEXTS["LGPL-3.0"], " * "),
        "LGPL-3.0",
        None,
    ),
    (
        "q/two.c",
        f"All rights reserved.\n{LICENSE_TEXTS['BSD-2-Clause']}",
        "BSD-2-Clause",
        None,
    ),
    (
        "q/three.c",
        make_license_header(LICENSE_TEXTS["BSD-3-Clause"], "// "),
        "BSD-3-Clause",
        None,
    ),
    ("q/tag.rs", "// SPDX-License-Identifier: MPL-2.0\nfn f() {}", "MPL-2.0", None),
    ("q/end.txt", f"{FILLER}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
    ("q/closed.txt", "ALL RIGHTS RESERVED", PROPRIETARY, None),
    ("q/comments.py", "# free software is nice to use\n" * 20_000, None, None),
    (
        "q/plain.txt",
        "The general public has a right to know which version is true.",
        None,
        None,
    ),
    ("q/german.txt", "Mit.", None, None),
    (None, "Released under the MIT License.", "MIT", None),
    (None, None, None, None),
]


def test_inline_notice_takes_precedence_over_nearest_license_file(spark):
    rows = [(doc_id, path, text) for doc_id, (path, text, *_) in enumerate(REPO_FILES)]
    scanned_df = scan_licenses(
        with_extra_columns(files(spark, rows * 2), "license", "file", "directory")
    )
    expected = [
        (path, name, name and (declared_in or path))
        for path, _, name, declared_in in REPO_FILES
    ]
    assert_rows(scanned_df.select("path", "license", "declared_in"), expected * 2)


def test_detects_wrapped_license_without_line_comment_prefixes(spark):
    code = textwrap.fill(" ".join(generate_words(1, 400)))
    rows = []
    expected = []
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
        clauses = [
            textwrap.fill(clause, 60)
            for clause in re.split(r"(?<=[.:]) ", LICENSE_TEXTS[name])
        ]
        for comment_format in ('"""{}"""', "<!--\n{}\n-->", "/*\n{}\n*/", "{}"):
            for separator in ("\n", "\n\n"):
                text = separator.join(
                    [code, comment_format.format(separator.join(clauses)), code]
                )
                expected.append((len(rows), name))
                rows.append((len(rows), f"{len(rows)}.txt", text))
    assert_rows(
        scan_licenses(files(spark, rows * 2)).select("doc_id", "license"), expected * 2
    )


def test_cosine_similarity_matches_tfidf_reference(spark):
    templates = [
        ("A", "red red green blue"),
        ("A", "red pink"),
        ("B", "green grey grey grey 2.0"),
    ]
    texts = [
        "red green",
        "red red red x y",
        "grey 2.0 x",
        "green x y z w",
        "blue blue pink x x",
    ]

    def compute_tfidf(text):
        def idf(term):
            licenses_with_term = {
                name for name, template in templates if term in template.split()
            }
            return 1 + math.log(2 / max(len(licenses_with_term), 1))

        counts = Counter(re.findall(r"\S+", text))
        weights = {term: (1 + math.log(n)) * idf(term) for term, n in counts.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rows = [(doc_id, f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)]
    for row in to_records(
        scan_licenses(files(spark, rows), templates, min_cosine=0.5, min_terms=1)
    ):
        doc_vector = compute_tfidf(texts[row["doc_id"]])
        cosine, name = max(
            (
                sum(
                    doc_vector.get(term, 0) * weight
                    for term, weight in compute_tfidf(template).items()
                ),
                name,
            )
            for name, template in templates
        )
        expected = (name, pytest.approx(cosine)) if cosine >= 0.5 else (None, None)
        assert (row["license"], row["cosine"]) == expected


def test_root_directory_ties_resolve_to_last_license_alphabetically(spark):
    rows = [
        (None, "COPYING", "beta"),
        (None, "LICENSE", "alpha"),
        (None, "x/y", ""),
        (1, None, ""),
    ]
    scanned_df = scan_licenses(
        files(spark, rows), [("A", "alpha"), ("B", "beta")], min_terms=1
    )
    expected = [("COPYING", "B"), ("LICENSE", "A"), ("x/y", "B"), (None, None)]
    assert_rows(scanned_df.select("path", "license"), expected)


def test_empty_table_returns_empty_result(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
