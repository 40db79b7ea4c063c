import re
import textwrap
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from starweave.llm.jobs import licence_report
from starweave.llm.licence_scan import (
    UNKNOWN,
    WEIGHT_UNIT,
    fit_licence_model,
    build_vocabulary,
)
from starweave.llm.licence_templates import HARD_NEGATIVES, NOTICES
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    has_python_operator,
)
from tests.support import assert_same_rows, get_physical_plan

# Held-out examples that are not in the templates. The names in them are fictional.
UNSEEN_NOTICES = {
    "This file is licensed under the Apache Licence, Version 2.0 (the 'Licence').": "apache",
    "Frobnicator was released under the MIT license in 2019.": "mit",
    "/* SPDX-License-Identifier: GPL-2.0 */ licensed under the GNU General Public License": "gpl",
    "Our tools are licensed under the GNU Lesser General Public License, version 3": "lgpl",
    "LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "agpl",
    "Photo by A. Nobody, licensed under CC BY-SA 3.0": "cc-by-sa",
    "Maps are licensed under CC BY-NC 4.0 unless noted.": "cc-by-nc",
    "Figure 2 is licensed under CC BY 4.0.": "cc-by",
    "Copyright 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Copyright 2031 Example Ltd. All rights reserved. Licensed under the MIT license.": "mit",
    "Licensed under the Frobnitz Public License 2.0.": UNKNOWN,
    "Our logo is not released under the Apache License 2.0": UNKNOWN,
    "Anglers need a licence, which is free of charge to any person under 16.": UNKNOWN,
    "The general public may use all of the reserved seats.": UNKNOWN,
    "They studied at MIT under the direction of a creative teacher.": UNKNOWN,
}

# Licence headers with their standard line breaks. The copyright holder is fictional.
MIT_HEADER = """Copyright (c) 2031 Example Ltd.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
BSD_HEADER = """ * Copyright (c) 2031 Example Ltd.\r
 * All rights reserved.\r
 * Redistribution and use in source and binary forms, with or without\r
 * modification, are permitted provided that the following conditions\r
 * are met:"""


@pytest.fixture(scope="module")
def model(spark):
    background_texts = [
        f"The {prose(n, 4)} of the {prose(-n, 3)} is in a work by all"
        for n in range(200)
    ]
    return fit_licence_model(
        make_documents_df(spark, [*background_texts, *make_edge_case_rows()])
    )


def test_scan_classifies_unseen_notices_and_all_templates(spark, model):
    expected = UNSEEN_NOTICES | {
        text: family for family, texts in NOTICES.items() for text in texts
    }
    expected |= dict.fromkeys(HARD_NEGATIVES, UNKNOWN)
    rows = [f"{prose(i, 30)}\n{text}\nthe end" for i, text in enumerate(expected)]
    scanned_df = model.scan(make_documents_df(spark, rows))
    result = collect_by_id(scanned_df)
    assert {text: result[i].licence for i, text in enumerate(expected)} == expected
    assert not has_python_operator(
        scanned_df
    ) and "NestedLoop" not in get_physical_plan(scanned_df)


def test_notices_are_ordered_and_edge_case_rows_are_unknown(spark, model):
    mit = NOTICES["mit"][0]
    proprietary = NOTICES["proprietary"][0]
    rows = [
        f"{proprietary}\n\n{prose(0, 20_000)} {mit}\n{proprietary}",
        *make_edge_case_rows(),
    ]
    result = collect_by_id(model.scan(make_documents_df(spark, rows)))
    licensed_row = result.pop(0)
    assert (licensed_row.licence, licensed_row.families) == (
        "mit",
        ["mit", "proprietary"],
    )
    assert [notice.paragraph_no for notice in licensed_row.notices] == [0, 1, 2]
    assert all(
        notice.probability > 0.9 and notice.similarity == 1
        for notice in licensed_row.notices
    )
    assert result == {
        doc_id: (doc_id, UNKNOWN, [], [])
        for doc_id in resolve_texts_by_id(rows)
        if doc_id
    }


def get_notice_locations(row):
    return [(notice.paragraph_no, notice.family) for notice in row.notices]


def test_report_detects_hard_wrapped_headers(spark, tmp_path):
    rows = [MIT_HEADER, GPL_HEADER, BSD_HEADER, *(prose(n, 20) for n in range(100))]
    make_documents_df(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_by_id(licence_report(spark, str(tmp_path)))
    locations = {
        doc_id: get_notice_locations(row)
        for doc_id, row in result.items()
        if row.notices
    }
    assert locations == {
        0: [(1, "mit")],
        1: [(0, "gpl")],
        2: [(1, "proprietary"), (2, "bsd")],
    }
    assert result[2].licence == "bsd"


def test_notice_is_reported_once_at_any_wrap_width_and_ends_at_blank_line(spark, model):
    expected = {
        "All\nrights\nreserved.": [(0, "proprietary")],
        "All rights\n\nreserved.": [],
    }
    for family in ("mit", "bsd", "gpl", "lgpl", "agpl", "mpl", "cc-by", "cc-by-nc"):
        for width in (1, 25, 50, 72):
            lines = textwrap.wrap(NOTICES[family][-1], width, break_long_words=False)
            text = "\n".join([prose(width, 50) + ".", *lines, "", *lines, "the end"])
            expected[text] = [(1, family), (2, family)]
    result = collect_by_id(model.scan(make_documents_df(spark, list(expected))))
    assert {
        text: get_notice_locations(result[i]) for i, text in enumerate(expected)
    } == expected


def test_scan_discards_prediction_without_template_match(spark, model):
    docs_df = make_documents_df(
        spark, ["The Mozilla 2 Public MPL 0 License MPL, Mozilla Public"]
    )
    assert (
        collect_by_id(model.classify(docs_df.select("doc_id", "text")))[0].family
        == "mpl"
    )
    assert collect_by_id(model.scan(docs_df))[0].licence == UNKNOWN


def test_scan_selects_best_supported_family_and_breaks_ties_by_first_occurrence(
    spark, model
):
    expected = {
        f"License: MIT\n\n{GPL_HEADER}": "gpl",
        "Released under the GNU LGPL.\nReleased under the GNU AGPL.": "lgpl",
        "Released under the GNU AGPL.\nReleased under the GNU LGPL.": "agpl",
        "All rights reserved.\n" * 20 + "a line.\n" * 100_000 + "License: MIT": "mit",
    }
    result = collect_by_id(model.scan(make_documents_df(spark, list(expected))))
    assert [result[i].licence for i in range(len(expected))] == list(expected.values())


def test_scan_classifies_system_licence_files(spark, model):
    files = sorted(Path("/usr/share/common-licenses").glob("*"))
    if not files:
        pytest.skip("this system keeps no licence texts")
    result = collect_by_id(
        model.scan(make_documents_df(spark, [file.read_text() for file in files]))
    )
    filename_families = {file.name: file.name.lower().split("-")[0] for file in files}
    actual = {file.name: result[i].licence for i, file in enumerate(files)}
    assert actual == {
        name: family.replace("cc0", "public-domain")
        for name, family in filename_families.items()
    }


def brute_force_scan(model, rows):
    """Classify each passage of each paragraph and verify it against the templates in pure Python."""
    weights = {
        ngram: np.array(quantized) * WEIGHT_UNIT
        for ngram, quantized in model.weights.collect()
    }
    vocabulary = set(build_vocabulary(NOTICES))
    classes = [UNKNOWN, *NOTICES]

    def tokenize(text):
        normalized = re.sub("[0-9]+", "0", text.lower().replace("licenc", "licens"))
        return re.findall("[a-z0-9à-ɏ]+", normalized)

    def classify_passage(tokens):
        masked = [token if token in vocabulary else "?" for token in tokens]
        ngrams = {*masked, *map(" ".join, pairwise(masked))} & weights.keys()
        logits = (
            sum(map(weights.get, ngrams), np.array(model.intercepts))
            / model.temperature
        )
        logits[0] += model.unknown_bias
        family = classes[logits.argmax()] if ngrams else UNKNOWN
        templates = [set(pairwise(tokenize(text))) for text in NOTICES.get(family, ())]
        similarity = max(
            (
                len(bigrams & set(pairwise(tokens))) / len(bigrams)
                for bigrams in templates
            ),
            default=0,
        )
        return family, 1 / np.exp(logits - logits.max()).sum(), similarity

    max_scores = {}
    for doc_id, text in resolve_texts_by_id(rows).items():
        paragraphs = re.split(r"(?:(?<=[.!?])(?<!\sv\.)\r?\n|\n\n)\n*", text)
        for paragraph_no, paragraph in enumerate(paragraphs):
            tokens = tokenize(paragraph)
            for start in range(0, max(len(tokens) - 40, 1), 80):
                family, *scores = classify_passage(tokens[start : start + 120])
                if scores[1] >= 0.7:
                    key = doc_id, paragraph_no, family
                    max_scores[key] = np.maximum(
                        max_scores.get(key, 0), scores
                    ).tolist()
    return [(*key, *scores) for key, scores in max_scores.items()]


def test_notices_match_brute_force(spark, model):
    statements = [
        *UNSEEN_NOTICES,
        *HARD_NEGATIVES[::9],
        *(texts[-1] for texts in NOTICES.values()),
    ]
    rows = [
        f"{prose(i, 7 * i)}\n{textwrap.fill(text, 40)} {prose(-i, i)}\n\n{statements[i - 5]}"
        for i, text in enumerate(statements)
    ]
    rows += [MIT_HEADER, GPL_HEADER, BSD_HEADER, *make_edge_case_rows()]
    notices = (
        model.scan(make_documents_df(spark, rows))
        .selectExpr("doc_id", "inline(notices)")
        .collect()
    )
    assert len(notices) > 40
    assert_same_rows(notices, brute_force_scan(model, rows))
