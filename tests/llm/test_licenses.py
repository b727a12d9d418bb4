"""Tests for license detection. All files and author names are synthetic."""

import re
from collections import Counter
from math import log, sqrt
from random import Random
from textwrap import fill, indent

import pytest

from samefolk import cli
from samefolk.llm import licenses
from samefolk.llm.__main__ import JOBS
from samefolk.llm.license_templates import NOTICES, RIGHTS_RESERVED, TEMPLATES, TITLES
from samefolk.llm.licenses import scan_licenses
from samefolk.operators.frames import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import get_published_dir, read_records, collect_sorted_rows

COPYRIGHT = "Copyright (c) 2020 Mira Holt\nAll rights reserved.\n"

# Each entry is (path, text, expected license, expected origin, source path if the license is inherited).
FILE_TREE = [
    ("a/LICENSE", f"{COPYRIGHT}\n{NOTICES['MIT']}", "MIT", "license_file", None),
    ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("/a//./x/y/z/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/license.py", "# Checks the license key.", "MIT", "inherited", "a/LICENSE"),
    (
        "a/own.py",
        indent(COPYRIGHT + NOTICES["Apache-2.0"], "# ") + "\nimport os",
        "Apache-2.0",
        "header",
        None,
    ),
    (
        "a/two.c",
        f"/* {COPYRIGHT}{NOTICES['BSD-2-Clause']} */ int x;",
        "BSD-2-Clause",
        "header",
        None,
    ),
    (
        "a/three.c",
        f"/* {COPYRIGHT}{NOTICES['BSD-3-Clause']} */ int x;",
        "BSD-3-Clause",
        "header",
        None,
    ),
    ("a/lib.c", indent(NOTICES["LGPL-2.1"], "// "), "LGPL-2.1", "header", None),
    (
        "a/tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        "header",
        None,
    ),
    (
        "a/gpl/COPYING",
        f"{TITLES['GPL-2.0']}\n\n{prose(1, 500)}",
        "GPL-2.0",
        "license_file",
        None,
    ),
    ("a/gpl/sub/code.c", "", "GPL-2.0", "inherited", "a/gpl/COPYING"),
    ("a/gplx/code.c", "", "MIT", "inherited", "a/LICENSE"),
    (
        "a/odd/Licence.txt",
        "Ask Mira before you use this.",
        "NOASSERTION",
        "license_file",
        None,
    ),
    ("a/odd/code.c", "", "NOASSERTION", "inherited", "a/odd/Licence.txt"),
    ("b/LICENSE-MIT", "Released under the MIT License.", "MIT", "license_file", None),
    ("b/LICENSE-ISC", "Released under the ISC Licence.", "ISC", "license_file", None),
    ("b/either.py", "", "ISC", "inherited", "b/LICENSE-ISC"),
    (
        "c/late.txt",
        f"{prose(2, 50_000)}. Licensed under CC BY-NC 4.0. The end.",
        "CC-BY-NC-4.0",
        "header",
        None,
    ),
    ("c/closed.txt", COPYRIGHT, RIGHTS_RESERVED, "header", None),
    (
        "c/story.txt",
        "She lost her driving license at MIT and was released under the bridge.",
        None,
        None,
        None,
    ),
    ("c/comments.py", "# a remark about permission\n" * 20_000, None, None, None),
    (None, "Released under the MIT License.", "MIT", "header", None),
    *(
        (path, text, None, None, None)
        for path in (None, "")
        for text in EDGE_CASE_TEXTS
    ),
]


def create_files_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id BIGINT, path STRING, text STRING")
    )


def test_files_use_own_license_or_inherit_from_nearest_directory(spark):
    cases = [*enumerate(FILE_TREE), (1, FILE_TREE[1]), (None, FILE_TREE[4])]
    result_df = scan_licenses(
        create_files_df(spark, [(doc_id, *case[:2]) for doc_id, case in cases])
    )
    assert collect_sorted_rows(result_df.drop("similarity")) == collect_sorted_rows(
        (doc_id, path, license_id, origin, origin and (source_path or path))
        for doc_id, (path, _, license_id, origin, source_path) in cases
    )


def test_matches_entire_line_wrapped_notice_in_plain_text(spark):
    prefix = fill(prose(1, 60), 78)
    suffix = fill(prose(2, 60), 78)
    cases = []
    for license_id in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"):
        wrapped = fill(NOTICES[license_id], 78)
        multi_paragraph = "\r\n\r\n".join(
            fill(part, 78)
            for part in re.split(r"(?<=[a-z][.:])\s", NOTICES[license_id])
        )
        texts = (
            f"{COPYRIGHT}\n{wrapped}\n\n{suffix}",
            f"{multi_paragraph}\n\n{suffix}",
            f"{prefix}\n{wrapped}\n{suffix}",
        )
        cases += [(license_id, text) for text in texts]
    rows = [(doc_id, f"{doc_id}.txt", text) for doc_id, (_, text) in enumerate(cases)]
    result_df = scan_licenses(create_files_df(spark, rows * 2)).select(
        "doc_id", "license", "similarity"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        [(doc_id, license_id, 1.0) for doc_id, (license_id, _) in enumerate(cases)] * 2
    )


def test_detects_notice_containing_only_template_words(spark):
    texts = {
        "CC0-1.0": "CC0 1.0 Universal",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "# GNU GPL v3",
    }
    rows = [
        (1, "LICENSE", NOTICES["MIT"]),
        *((2, name, f"{text}\n{prose(1, 30)}") for name, text in texts.items()),
    ]
    result_df = scan_licenses(create_files_df(spark, rows)).filter("doc_id = 2")
    assert collect_sorted_rows(
        result_df.select("path", "license")
    ) == collect_sorted_rows(zip(texts, texts))
    custom_result_df = scan_licenses(
        create_files_df(spark, [(1, "a.txt", "Nur für Freunde!")]),
        [("Own", "nur für Freunde")],
    )
    assert collect_sorted_rows(custom_result_df.select("license", "origin")) == [
        ("Own", "header")
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.7])
def test_prefilter_does_not_change_results(spark, monkeypatch, min_similarity):
    # Generate synthetic notices by deliberately corrupting the templates.
    rng, rows = Random(1), []
    for doc_id, (_, template_text) in enumerate(TEMPLATES * 2):
        words = [
            word
            for word in template_text.replace("icense", "icence").split()
            if rng.random() < 0.7
        ]
        separators = rng.choices(
            [" ", " -- ", " THE ", "_", "\n"], [8, 2, 2, 2, 1], k=len(words)
        )
        rows.append(
            (
                doc_id,
                f"{doc_id}.txt",
                "".join(
                    word.swapcase() + separator
                    for word, separator in zip(words, separators)
                ),
            )
        )
    prefiltered_rows = collect_sorted_rows(
        scan_licenses(create_files_df(spark, rows), min_similarity=min_similarity)
    )
    monkeypatch.setattr(licenses, "_has_cue", lambda *_: "true")
    assert prefiltered_rows == collect_sorted_rows(
        scan_licenses(create_files_df(spark, rows), min_similarity=min_similarity)
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("One", "permission to use use it"), ("Two", "permission to sell")]
    notice = "Permission to use it, and to use more"

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text: str) -> dict:
        doc_frequencies = {
            term: max(
                1,
                sum(
                    term in count_terms(template_text) for _, template_text in templates
                ),
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + log(count)) * log(1 + 2 / doc_frequencies[term])
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / sqrt(sum(w * w for w in weights.values()))
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_tf_idf(notice).items()
    )
    result_df = scan_licenses(
        create_files_df(spark, [(1, "LICENSE", notice), (2, "x/y", "")]),
        templates,
        min_similarity=0.1,
    )
    assert (
        collect_sorted_rows(result_df.select("license", "similarity"))
        == [("One", pytest.approx(cosine, abs=1e-6))] * 2
    )


def test_cli_writes_empty_report_for_empty_input(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    create_files_df(spark, []).write.parquet(str(tmp_path / "tree.parquet"))
    cli.main(
        ["find_licenses", str(tmp_path), "--table", "tree", "--output-dir", output_dir],
        JOBS,
    )
    assert (
        read_records(get_published_dir(spark, output_dir, "find_licenses"), "result")
        == []
    )
