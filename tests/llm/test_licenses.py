"""Tests that license detection tolerates cosmetic changes but rejects modified terms."""

import textwrap

from matchlytics.llm import queries
from matchlytics.llm.license_texts import FULL_TEXTS, iter_license_texts
from matchlytics.llm.licenses import (
    license_catalog,
    read_license_catalog,
    scan_licenses,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_texts,
)


def test_detects_every_known_license_text(spark):
    known_licenses = dict(enumerate(iter_license_texts()))
    result = scan_licenses(
        documents(spark, {doc_id: text for doc_id, (_, text) in known_licenses.items()})
    )
    assert collect_by_id(result, "license_id") == {
        doc_id: license_id for doc_id, (license_id, _) in known_licenses.items()
    }


def test_ignores_formatting_but_rejects_modified_terms(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictional.
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 Example Author\n{mit}", "MIT"),
        (
            textwrap.indent(textwrap.fill(mit.upper(), 47), " * ").replace(
                "\n", "\r\n"
            ),
            "MIT",
        ),
        (
            mit.replace("sublicense", "sub-licence")
            .replace('"', "”")
            .replace(" and ", " & "),
            "MIT",
        ),
        (f"© 1999 Example Ltd.\nAll rights reserved.\n{bsd}", "BSD-3-Clause"),
        (bsd.replace("copyright holder", "copyright\nowner"), "BSD-3-Clause"),
        (
            bsd.replace("1.", " *").replace("2.", " (b)").replace("3.", "iii."),
            "BSD-3-Clause",
        ),
        (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (mit.replace("free of charge", "for a fee"), None),
        (f"{mit}\nThe Software shall not be used commercially.", None),
        ("Copyright 2020 Example Author", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    result = scan_licenses(
        documents(spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)})
    )
    assert collect_by_id(result, "license_id") == {
        doc_id: license_id for doc_id, (_, license_id) in enumerate(cases)
    }


def test_detects_licenses_regardless_of_line_wrapping(spark):
    cases = [
        (name, textwrap.fill(text, width))
        for name, text in FULL_TEXTS.items()
        for width in range(30, 100)
    ]
    result = scan_licenses(
        documents(spark, {doc_id: text for doc_id, (_, text) in enumerate(cases)})
    )
    assert collect_by_id(result, "license_id") == {
        doc_id: name for doc_id, (name, _) in enumerate(cases)
    }


def test_notice_must_match_entire_line(spark):
    texts = {
        1: f"{generate_prose(1, 30)}\n// SPDX-License-Identifier: MPL-2.0\nReleased under the MIT licence\n{generate_prose(2, 9)}",
        2: "It was never released under the MIT License.",
    }
    result = collect_by_id(
        scan_licenses(documents(spark, texts)), "license_id", "licenses"
    )
    assert result == {1: (None, ["MIT", "MPL-2.0"]), 2: (None, [])}


def test_custom_catalog_handles_ties_and_empty_entries(spark):
    catalog = license_catalog(
        spark,
        [("B", "Use freely."), ("A", "USE FREELY"), ("Empty", "..."), ("Null", None)],
    )
    result = scan_licenses(
        documents(spark, {1: "use,\nfreely", 2: "", 3: FULL_TEXTS["MIT"]}), catalog
    )
    assert collect_by_id(result, "license_id", "licenses") == {
        1: ("A", ["A", "B"]),
        2: (None, []),
        3: (None, []),
    }


def test_reads_catalog_from_directory(spark, tmp_path):
    # Both licenses are fictional.
    (tmp_path / "House-1.0+.txt").write_text(
        f"{generate_prose(1, 30)}\n\n{generate_prose(2, 30)}\n"
    )
    (tmp_path / "Garden terms").write_text(generate_prose(3, 30))
    texts = {
        1: f"{generate_prose(1, 30)} {generate_prose(2, 30)}".upper(),
        2: generate_prose(3, 30),
        3: generate_prose(1, 30),
    }
    result = scan_licenses(
        documents(spark, texts), read_license_catalog(spark, str(tmp_path))
    )
    assert collect_by_id(result, "license_id") == {
        1: "House-1.0+",
        2: "Garden terms",
        3: None,
    }


def test_detects_notices_in_sample_corpus(spark, league_dir):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        doc_id: ",".join(
            name
            for name, marker in markers.items()
            if any(marker in line for line in get_notice_lines(text))
        )
        for doc_id, text in load_texts(league_dir).items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.document_licenses(spark, league_dir), "licenses")
        == expected
    )


def get_notice_lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if len(line) <= 70]
