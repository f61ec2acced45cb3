import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from regvault.llm import licenses, queries
from regvault.llm.licenses import (
    classify_paragraphs,
    detect_document_licenses,
    train_license_model,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, to_multiset, get_physical_plan

# Synthetic notices, none of which appear in the training set.
HELD_OUT_NOTICES = {
    "Our toolkit is licenced under the Apache License, Version 2.0 (see NOTICE).": "apache",
    "// SPDX-License-Identifier: MIT": "mit",
    "CODE RELEASED UNDER THE MIT LICENSE!!": "mit",
    "The parser is distributed under the terms of the BSD 2-Clause License.": "bsd",
    "Widget is licensed under the GNU General Public License, version 2.": "gpl",
    "The codec was released under the GNU Lesser General Public License in 2009.": "lgpl",
    "Server licensed under the GNU Affero General Public License v3.": "agpl",
    "These files are released under the Mozilla Public License 2.0.": "mpl",
    "Photo by Ann, licensed under CC BY 2.0.": "cc-by",
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.": "cc-by-sa",
    "Slides licensed under CC BY-NC 3.0": "cc-by-nc",
    "Essay released under CC BY-ND 2.5": "cc-by-nd",
    "The data set is released under the CC0 license.": "public-domain",
    "© 1999 Example Ltd. All Rights Reserved": "proprietary",
    "The font is licensed under the Open Font License.": "unknown",
    "The plug-in is licensed under the Frobnicator License.": "unknown",
    "A fishing license is available to the general public.": "unknown",
    "Er kommt mit dem Rad.": "unknown",
    "The rights of all tenants were discussed.": "unknown",
    "An Apache helicopter flew over the gnu herd.": "unknown",
}

# The opening paragraphs of two licenses, with a fictional copyright holder.
FULL_LICENSE_TEXTS = {
    "mit": [
        "Copyright (c) 2011 Example Ltd.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "bsd": [
        "Copyright (c) 2011 Example Ltd. All rights reserved.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_held_out_notices_and_labels_other_text_unknown(spark, model):
    texts = {
        i: f"{random_text(i, 30)}\n\n{line}\n{random_text(-i, 9)}"
        for i, line in enumerate(HELD_OUT_NOTICES)
    }
    detected = collect_by_id(detect_document_licenses(documents(spark, texts), model))
    assert {
        line: detected[i].family for i, line in enumerate(HELD_OUT_NOTICES)
    } == HELD_OUT_NOTICES
    assert {row.paragraph for row in detected.values()} == {1, None}


def test_classifies_hard_wrapped_licenses(spark, model):
    layouts = [
        ("\n", "\n\n"),
        ("\r\n", "\r\n\r\n"),
        ("\n * ", "\n *\n * "),
        ("\n", "\n"),
    ]
    cases = [
        (
            family,
            paragraph_sep.join(
                line_sep.join(textwrap.wrap(paragraph, width))
                for paragraph in paragraphs
            ),
        )
        for family, paragraphs in FULL_LICENSE_TEXTS.items()
        for width in (40, 70, 80)
        for line_sep, paragraph_sep in layouts
    ]
    cases += [
        (family, textwrap.fill(line, 25)) for line, family in HELD_OUT_NOTICES.items()
    ]
    texts = {i: text for i, (_, text) in enumerate(cases)}
    detected = collect_by_id(detect_document_licenses(documents(spark, texts), model))
    assert [(detected[i].family, text) for i, text in texts.items()] == cases
    assert detected[0].paragraph == 1


def test_notice_takes_precedence_over_mention_of_another_license(spark, model):
    text = (
        "You may combine it with a work licensed under the GNU Affero General Public License.\n\n"
        "Widget is free software: you can redistribute it and/or modify\nit under the terms of the "
        "GNU General Public License as published by\nthe Free Software Foundation."
    )
    detected = detect_document_licenses(documents(spark, {1: text}), model)
    assert_same_rows(
        to_multiset(detected, "family", "families"), [("gpl", ("agpl", "gpl"))]
    )


def test_ignores_negated_license_statements(spark, model):
    texts = {
        1: "This project is NOT licensed under the MIT License.",
        2: "Licensed under the MIT License; do not remove this line.",
    }
    detected = detect_document_licenses(documents(spark, texts), model)
    assert_same_rows(
        to_multiset(detected, "doc_id", "family"), [(1, "unknown"), (2, "mit")]
    )


def test_joining_lines_adds_no_false_positives_and_preserves_paragraph_index(
    spark, model
):
    texts = {
        1: "The plug-in is licensed under the Frobnicator License.\nEr kommt mit dem Rad.",
        2: f"{random_text(1, 30)}\nReleased under the MIT License.\n{random_text(2, 30)}",
    }
    detected = detect_document_licenses(documents(spark, texts), model)
    assert_same_rows(
        to_multiset(detected, "doc_id", "family", "paragraph"),
        [(1, "unknown", None), (2, "mit", 1)],
    )


def test_prediction_is_confirmed_only_with_sufficient_template_coverage(spark, model):
    texts = {1: "Reserved rights, all.", 2: "All rights reserved."}
    predictions = collect_by_id(classify_paragraphs(documents(spark, texts), model))
    assert [
        (predictions[i].family, predictions[i].coverage, predictions[i].is_confirmed)
        for i in texts
    ] == [
        ("proprietary", 0.6, False),
        ("proprietary", 1.0, True),
    ]
    assert predictions[1].probability < predictions[2].probability <= 1


def test_trains_on_custom_notices(spark):
    notices = [("house", "For staff eyes only"), ("unknown", "The staff went home")]
    texts = {1: "Memo, for staff eyes only!", 2: "All staff went home."}
    detected = detect_document_licenses(
        documents(spark, texts), train_license_model(spark, notices)
    )
    assert_same_rows(
        to_multiset(detected, "doc_id", "family"), [(1, "house"), (2, "unknown")]
    )
    with pytest.raises(ValueError):
        train_license_model(spark, [])


def test_scoring_plan_has_no_python_execution(spark, sample_dir, model):
    detected = detect_document_licenses(
        queries.read_table(spark, sample_dir, "documents"), model
    )
    assert not re.search("Python|Arrow|ExistingRDD", get_physical_plan(detected))


def test_handles_edge_case_rows(spark, model):
    notices = "All rights reserved.\nReleased under the MIT License.\nReleased under the MIT License."
    rows = [
        *EDGE_CASE_ROWS,
        (10, notices),
        (11, notices),
        (11, notices),
        (12, f"{LONG_TEXT} {notices[:20]}"),
    ]
    detected = collect_by_id(
        detect_document_licenses(
            with_conflicting_columns(documents(spark, rows)), model
        )
    )
    assert {detected[row[0]][1:5] for row in EDGE_CASE_ROWS} == {
        ("unknown", None, None, None)
    }
    assert detected[10][1:] == detected[11][1:]
    assert (detected[10].families, detected[10].paragraph) == (
        ["mit", "proprietary"],
        1,
    )
    assert detected[12].family == "proprietary"
    assert detect_document_licenses(documents(spark, []), model).collect() == []


def test_probabilities_and_coverage_match_reference_implementation(spark, model):
    weights = dict(model.weights.collect())
    templates = dict(model.templates.collect())
    texts = dict(
        enumerate(
            [*HELD_OUT_NOTICES, *FULL_LICENSE_TEXTS["mit"], *FULL_LICENSE_TEXTS["bsd"]]
        )
    )
    expected = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W\d_]+\d*", text.lower().replace("licenc", "licens"))
        words = [word for word in words if word not in licenses._STOP_WORDS]
        ngrams = {*words, *map(" ".join, pairwise(words))} & set(weights)
        logits = np.sum(
            [model.intercepts, *(weights[ngram] for ngram in ngrams)], axis=0
        )
        if ngrams and (label := int(logits.argmax())):
            probability = 1 / np.exp((logits - logits[label]) / model.temperature).sum()
            coverage = max(
                len(ngrams & set(template.grams)) / len(template.grams)
                for template in templates[label]
            )
            expected[doc_id] = (
                model.families[label],
                pytest.approx(probability),
                coverage,
            )
    predictions = classify_paragraphs(documents(spark, texts), model).collect()
    assert {
        row.doc_id: (row.family, row.probability, row.coverage) for row in predictions
    } == expected
    assert len(expected) > 15
