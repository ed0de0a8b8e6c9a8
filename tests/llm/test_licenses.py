"""Tests that unseen notices are classified by license family and other text stays unlabelled."""

from itertools import permutations

import pytest

from pacehouse.llm.license_templates import NAMES
from pacehouse.llm.licenses import scan_licenses, train_license_model
from pacehouse.llm.queries import document_licenses
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import values

# Synthetic notices that do not appear in the training data.
NOTICES = {
    "You may use this library under the APACHE LICENCE (v2).": "Apache",
    "SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "Our tools come with the MIT license, so do as you like.": "MIT",
    "Covered by the GNU Lesser General Public\nLicense, version 2.1 or later.": "LGPL",
    "The server falls under the GNU Affero General Public License v3.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by a reader, CC BY-SA 2.0.": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NonCommercial 3.0 Unported.": "CC-BY-NC",
    "Figures: CC BY 4.0, please cite us.": "CC-BY",
    "Reprints are welcome (CC BY-ND).": "CC-BY-ND",
    "Ships with a three-clause BSD license.": "BSD",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "The data set is dedicated to the public domain.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "She studied at MIT and then lost her fishing license.",
    "The Apache lived in these mountains.",
    "A general spoke in public about the license plates.",
    "We reserved a table and read about the rights of all guests.",
    "Licensed under the Example Community Terms, Version 2.0.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )


def detect_license_families(spark, model, texts) -> list[list[str]]:
    scanned = scan_licenses(documents(spark, enumerate(texts)), model)
    return [families for _, families in values(scanned, "doc_id", "licenses")]


def test_classifies_held_out_notices(spark, model):
    embedded_notices = [
        f"{generate_text(200, n)} {text} {generate_text(50, -n)}"
        for n, text in enumerate(NOTICES)
    ]
    expected = [[family] for family in NOTICES.values()]
    assert (
        detect_license_families(spark, model, [*NOTICES, *embedded_notices])
        == expected * 2
    )


def test_no_false_positives_on_license_like_text(spark, model):
    assert detect_license_families(spark, model, NON_LICENSE_TEXTS) == [[]] * len(
        NON_LICENSE_TEXTS
    )


def test_classifies_paragraphs_independently(spark, model):
    text = f"Released under the MIT License.\r\n{generate_text(40_000, 1)}\n\nAll rights reserved."
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert row.licenses == ["MIT", "proprietary"]
    assert [(n.paragraph, n.template, n.coverage) for n in row.notices] == [
        (0, "MIT License", 1.0),
        (2, "All rights reserved", 1.0),
    ]
    assert all(0.8 < notice.probability < 1 for notice in row.notices)


def test_detects_all_families_in_a_paragraph(spark, model):
    # Synthetic notices.
    notices = {
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-2.0": [
            "GPL",
            "MIT",
        ],
        "Choose among MPL-2.0, GPL-2.0 and LGPL-2.1.": ["GPL", "LGPL", "MPL"],
        "Mozilla and the Apache Software people put Apache tools under the MIT License.": [
            "MIT"
        ],
        "Copyright Example Press. All rights reserved. Released under the BSD License.": [
            "BSD"
        ],
        "Proprietary and confidential, with parts under the MIT License.": [
            "MIT",
            "proprietary",
        ],
    }
    assert detect_license_families(spark, model, notices) == list(notices.values())


def test_detects_any_two_families_in_one_sentence(spark, model):
    pairs = list(permutations(NAMES, 2))
    # Synthetic notices.
    texts = [
        f"Use it under the {NAMES[first][0]} or the {NAMES[second][0]}."
        for first, second in pairs
    ]
    actual = detect_license_families(spark, model, texts)
    assert sum(
        families == sorted(pair) for families, pair in zip(actual, pairs, strict=True)
    ) == len(pairs)


def test_edge_case_rows(spark, model):
    rows = edge_case_rows() + [
        (None, "MIT License"),
        (9, "MIT License"),
        (9, "MIT License"),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(scanned) == len(rows)
    assert all(row.licenses == ["MIT"] * (row.text == "MIT License") for row in scanned)


def test_empty_table(spark):
    model = train_license_model(documents(spark, []))
    assert detect_license_families(spark, model, []) == []
    assert detect_license_families(
        spark, model, ["Released under the MIT License."]
    ) == [["MIT"]]


def test_query_on_sample_data(spark, data_dir):
    notice_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    sample_dir = data_dir / "sf0.1"
    assert values(document_licenses(spark, sample_dir), "doc_id", "licenses") == [
        (
            doc_id,
            ",".join(
                family for family, notice in notice_by_family.items() if notice in text
            )
            or "unknown",
        )
        for doc_id, text in read_sample_rows(sample_dir)
    ]
