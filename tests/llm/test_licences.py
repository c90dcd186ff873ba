import random
import textwrap

import pytest

from moodmill.llm.licences import UNKNOWN, LicenceModel, scan_licences
from moodmill.llm.tables import read_table
from tests.llm.corpora import to_multiset, documents, edge_case_rows, prose

# Synthetic licence statements and near misses, worded differently from the training examples.
LICENCE_STATEMENTS = {
    "Everything here is shared under the MIT licence, so enjoy.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction.': "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "The firmware comes under the GNU GPL, v2 only.": "gpl",
    "You get this library under the terms of the GNU Lesser General Public License.": "lgpl",
    "Our server is offered under the GNU Affero General Public License, version 3.": "agpl",
    "# License: BSD-3-Clause": "bsd",
    "Photographs appear under CC BY 4.0.": "cc-by",
    "Maps may be reused under CC BY-SA 3.0; other terms may apply.": "cc-by-sa",
    "These notes are published under a Creative Commons Attribution-NonCommercial licence.": "cc-by-nc",
    "The data are made available under CC0.": "public-domain",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He left MIT to work on public transport.": UNKNOWN,
    "The general said that the public would need a license.": UNKNOWN,
    "Apache is also the name of several peoples.": UNKNOWN,
    "We reserved a table for all, by rights.": UNKNOWN,
}
# Opening text of public licence notices. The copyright lines that the tests prepend are fictitious.
LICENCE_NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction.',
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation.",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return LicenceModel.fit(read_table(spark, small_dir, "documents"))


def test_classifies_unseen_statements_and_ignores_near_misses(spark, model):
    actual = sorted(
        scan_licences(
            documents(spark, list(enumerate(LICENCE_STATEMENTS))), model
        ).collect()
    )
    assert (
        dict(zip(LICENCE_STATEMENTS, (row.family for row in actual)))
        == LICENCE_STATEMENTS
    )


def test_detects_notices_regardless_of_line_wrapping(spark, model):
    cases = [
        (
            family,
            newline.join(
                prefix + line
                for line in ["(c) 2021 Example Ltd", "", *textwrap.wrap(notice, width)]
            ),
        )
        for family, notice in LICENCE_NOTICES.items()
        for width in (15, 40, 72, 80)
        for prefix, newline in (("", "\n"), (" * ", "\n"), ("# ", "\r\n"))
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    actual = sorted(scan_licences(docs_df, model).collect())
    assert [(row.family, row.families) for row in actual] == [
        (family, [family]) for family, _ in cases
    ]


def test_wrapped_and_adjacent_notices_are_each_reported_once(spark, model):
    mit, bsd, isc = (
        textwrap.fill(LICENCE_NOTICES[family], 72) for family in ("mit", "bsd", "isc")
    )
    cases = {
        f"Copyright (c) Example Ltd.\nAll rights reserved.\n\n{bsd}": [
            "proprietary",
            "bsd",
        ],
        f"All rights reserved.\n{bsd}\n{mit}\n{isc}": [
            "proprietary",
            "bsd",
            "mit",
            "isc",
        ],
        "Released under the\nMIT License.\nAll rights\nreserved.": [
            "mit",
            "proprietary",
        ],
        "This work is licensed under a Creative Commons Attribution-\nNonCommercial licence.": [
            "cc-by-nc"
        ],
        "Photographs appear under CC BY.\nMaps appear under CC BY-SA.": [
            "cc-by",
            "cc-by-sa",
        ],
        "They gave up all rights\n\nReserved seats were scarce.": [],
    }
    rows = sorted(
        scan_licences(documents(spark, list(enumerate(cases))), model).collect()
    )
    assert [
        [finding.family for finding in row.findings if finding.confirmed]
        for row in rows
    ] == list(cases.values())
    assert (
        rows[0].family,
        rows[0].findings[-1].line,
        rows[0].findings[-1].n_lines,
    ) == ("bsd", 3, 3)


def test_wrapped_notice_is_scored_in_full_and_overrides_all_rights_reserved(
    spark, model
):
    cases = [
        (family, width)
        for family in ("mit", "bsd", "isc")
        for width in (15, 30, 72, 80, 120)
    ]
    texts = [
        f"All rights reserved.\n\n{textwrap.fill(LICENCE_NOTICES[family], width)}"
        for family, width in cases
    ]
    actual = sorted(
        scan_licences(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [(row.family, row.findings[-1].similarity) for row in actual] == [
        (family, 1) for family, _ in cases
    ]


def test_prediction_without_template_match_is_reported_but_not_counted(spark, model):
    row = scan_licences(
        documents(spark, [(1, "GNU General Public License")]), model
    ).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("gpl", False)
    ]
    assert (row.family, row.probability, row.families) == (UNKNOWN, None, [])


def test_classifies_ordinary_prose_as_unknown_with_high_probability(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                "The river is high this spring, and all of the paths to the mill are under water.",
            )
        ],
    )
    prediction = docs_df.select(model.classify(docs_df.text)).first()[0]
    assert prediction.family == UNKNOWN and 0.9 < prediction.probability <= 1


def test_scans_every_paragraph_of_very_long_document(spark, model):
    rng = random.Random(0)
    lines = ["All rights reserved.", *(prose(rng, 10) for _ in range(30_000))]
    text = "\r\n".join(
        [*lines, prose(rng, 200_000) + " Released under the MIT License."]
    )
    row = scan_licences(documents(spark, [(1, text)]), model).first()
    assert row.families == ["mit", "proprietary"]
    assert [(finding.line, finding.family) for finding in row.findings] == [
        (0, "proprietary"),
        (30_001, "mit"),
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [(4, "All rights reserved")] * 2
    actual = scan_licences(
        documents(spark, rows), LicenceModel.fit(documents(spark, rows))
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [(doc_id, UNKNOWN) for doc_id, _ in edge_case_rows()] + [(4, "proprietary")] * 2
    )


def test_fits_custom_templates_with_empty_corpus(spark):
    model = LicenceModel.fit(
        documents(spark, []), {"house": ["for use inside Example Ltd only"]}
    )
    assert scan_licences(documents(spark, []), model).collect() == []
    memo_df = documents(spark, [(1, "This memo is for use inside Example Ltd only.")])
    assert scan_licences(memo_df, model).first().family == "house"


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model, small_dir, capsys):
    scan_licences(read_table(spark, small_dir, "documents"), model).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "Exchange", "from_json")
    )
    assert plan.count("regexp_extract_all") == 1
