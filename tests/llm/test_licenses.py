"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

import textwrap

from pyspark.sql.functions import col, lit

from cargomix.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from cargomix.llm.licenses import UNKNOWN_LICENSE, find_notices, scan_licenses
from cargomix.small_tables import create_small_df
from cargomix.sources.tables import read_table
from tests.llm.corpus import generate_words
from tests.tables import values

MIT = "Released under the MIT License."
APACHE = "SPDX-License-Identifier: Apache-2.0"


def make_files_df(spark, files):
    rows = [(i or None, *file) for i, file in enumerate(files)]
    df = create_small_df(spark, rows, "doc_id long, path string, text string")
    return df.withColumns(
        {name: lit(0) for name in ("license", "folder", "similarity")}
    )


def notices(spark, texts) -> list:
    return values(
        find_notices(make_files_df(spark, [("", text) for text in texts])),
        "license",
        order=["doc_id"],
    )


def test_detects_every_template_when_rewrapped_as_comment(spark):
    def make_source_file(template: str) -> str:
        comment = textwrap.indent(textwrap.fill(" ".join(template.split()), 50), "# ")
        return f"# Copyright 2031 Nobody. All rights reserved.\n{comment}\n\nimport {generate_words(1, 30)}"

    assert notices(spark, [make_source_file(text) for _, text in TEMPLATES]) == [
        license_id for license_id, _ in TEMPLATES
    ]


def test_matches_minor_variations_but_not_unknown_license_names(spark):
    cases = {
        "This file is licensed under the Apache License (Version 2.0).": "Apache-2.0",
        f"{'. '.join(generate_words(2, 30_000))}. {MIT} More.": "MIT",
        "Licensed under the Zorkl License.": None,
        "The license of the work is under review at MIT.": None,
        "": None,
        None: None,
    }
    assert notices(spark, cases) == list(cases.values())


def test_file_inherits_from_nearest_license_file(spark):
    cases = [
        ("LICENSE", MIT, "MIT", None),
        ("top.txt", None, "MIT", "LICENSE"),
        ("a/COPYING.txt", APACHE, "Apache-2.0", None),
        ("a/LICENSE.md", "See the other file.", UNKNOWN_LICENSE, None),
        *[("a/b/c/deep.py", "", "Apache-2.0", "a/COPYING.txt")] * 2,
        ("a/b/own.py", MIT, "MIT", None),
        ("a/b/license.py", "", "Apache-2.0", "a/COPYING.txt"),
        ("ab/cousin.py", "", "MIT", "LICENSE"),
        ("a/vendor/licence", None, UNKNOWN_LICENSE, None),
        ("a/vendor/x/lib.c", "", UNKNOWN_LICENSE, "a/vendor/licence"),
        ("two/LICENSE-APACHE", APACHE, "Apache-2.0", None),
        ("two/LICENSE-MIT", MIT, "MIT", None),
        ("two/main.rs", "", "MIT", "two/LICENSE-MIT"),
        (None, "", None, None),
    ]
    licenses_df = scan_licenses(make_files_df(spark, [case[:2] for case in cases]))
    assert values(licenses_df, "license", "inherited_from", order=["doc_id"]) == [
        case[2:] for case in cases
    ]
    assert scan_licenses(make_files_df(spark, [])).isEmpty()


def test_classifies_license_notices_in_corpus(spark, data_dir):
    licenses = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        MIT: "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    docs = read_table(spark, data_dir, "documents")
    for text, license_id in values(
        find_notices(docs.withColumn("path", col("text"))), "path", "license"
    ):
        if declared := {
            licenses[line] for line in text.splitlines() if line in licenses
        }:
            assert license_id in declared
        elif "icense" not in text:
            assert license_id is None
