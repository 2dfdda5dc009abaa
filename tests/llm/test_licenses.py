"""Tests for license scanning. The notices and their modifications are synthetic."""

import random
import textwrap

import pyarrow.parquet as pq
import pytest

from loamlake.llm import queries
from loamlake.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from loamlake.llm.licenses import ALTERED, EXACT, VARIANT, LicenseScanner, scan_licenses
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents, prose, with_clashing_columns

TEMPLATES = standard_templates()
MIT_GRANT = max((wording for name, wording in TEMPLATES if name == "MIT"), key=len)


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES)


def test_identifies_each_template_in_a_wrapped_comment(spark):
    rng = random.Random(1)
    comments = [
        textwrap.fill(wording.upper(), 50, subsequent_indent=" * ")
        for _, wording in TEMPLATES
    ]
    result_df = scan_licenses(
        create_documents(
            spark, [f"{prose(rng, 30)} {text} {prose(rng, 30)}" for text in comments]
        )
    )
    expected = [
        (doc_id, [template.license], [EXACT])
        for doc_id, template in enumerate(TEMPLATES)
    ]
    assert_same_rows(
        result_df.select("doc_id", "licenses", "findings.wording"), expected
    )


def test_compression_ranks_matching_template_first(scanner):
    compression_gain, template_index = scanner.ranking(
        "permission is hereby granted free of charge to any person obtaining".split()
    )[0]
    assert TEMPLATES[template_index].wording == MIT_GRANT and compression_gain > 30


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Released under the terms of the MIT licence",
            ("MIT", VARIANT, [], ["of", "terms", "the"]),
        ),
        ("Licensed under GPLv3 or later", ("GPL-3.0-or-later", VARIANT, ["the"], [])),
        (
            "Licensed under the Apache License, Version 1.1",
            ("Apache-2.0", ALTERED, ["2"], []),
        ),
        ("This is not licensed under the MIT License.", ("MIT", ALTERED, [], [])),
        ("This isn’t licensed under the MIT License.", ("MIT", ALTERED, [], [])),
        ("THIS ISN'T LICENSED UNDER THE MIT LICENSE.", ("MIT", ALTERED, [], [])),
        ("Published under CC BY-SA 2.0.", ("CC-BY-SA-2.0", EXACT, [], [])),
        (
            "See https://creativecommons.org/licenses/by-nc/4.0/ for more.",
            ("CC-BY-NC-4.0", EXACT, [], []),
        ),
        ("© 2020. Tous droits réservés.", (ALL_RIGHTS_RESERVED, EXACT, [], [])),
        ("Ready or not. Licensed under the MIT License.", ("MIT", EXACT, [], [])),
        (
            MIT_GRANT.replace("any person", "anyone"),
            ("MIT", VARIANT, ["any", "person"], ["anyone"]),
        ),
        (MIT_GRANT.replace("hereby", "not"), ("MIT", ALTERED, ["hereby"], ["not"])),
        (
            "Licensed under the GNU Affero General Public License, version 9",
            ("AGPL-3.0", ALTERED, ["3"], []),
        ),
    ],
)
def test_word_differences_are_reported_and_determine_match_type(
    scanner, text, expected
):
    [finding] = scanner.scan(text)
    assert (
        finding.license,
        finding.wording,
        finding.missing_words,
        sorted(finding.added_words),
    ) == expected


def test_adjacent_notices_have_correct_offsets(scanner):
    notices = [
        "All rights reserved",
        "Released under the MIT License",
        "Licensed under CC BY-NC 4.0",
    ] * 2000
    text = "é🌿 " + ".\n".join(notices)
    assert [
        text[finding.start : finding.end] for finding in scanner.scan(text)
    ] == notices


def test_incidental_license_terms_yield_no_confirmed_matches(scanner):
    text = "She is licensed under state law. The MIT campus has a public license office, and all seats are reserved."
    assert [
        finding for finding in scanner.scan(text) if finding.wording != ALTERED
    ] == []


def test_edge_case_rows_with_custom_templates(spark):
    notice = "Free for all gardeners"
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (None, f"{prose(random.Random(2), 300_000)} {notice}"),
    ]
    templates = [Template("Garden-1", notice), Template("Garden-2", notice)]
    result_df = scan_licenses(
        with_clashing_columns(create_documents(spark, rows)), templates
    ).select("doc_id", "licenses")
    assert_same_rows(
        result_df,
        [(1, []), (2, []), (3, ["Garden-1"]), (3, ["Garden-1"]), (None, ["Garden-1"])],
    )


def test_empty_input(spark):
    assert scan_licenses(create_documents(spark, [])).isEmpty()


def test_query_matches_substring_search_for_known_notices(spark, medium_snapshot):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    rows = collect_rows(
        pq.read_table(
            f"{medium_snapshot}/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [
        (doc_id, [name for name, notice in notices.items() if notice in text])
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.license_findings(spark, medium_snapshot).select("doc_id", "licenses"),
        expected,
    )
