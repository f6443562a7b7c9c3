"""Tests that the licence classifier generalizes to statements outside its training data."""

import random

import numpy as np
import pytest

from riskloom.llm import licences
from riskloom.llm.licences import fit_licence_model, scan_licences
from riskloom.llm.texts import TextBatch
from tests.llm.corpus import collect_sorted_by_id, documents, random_text

LICENCE_STATEMENTS = {
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "apache",
    "This project is open source, available under the MIT licence.": "mit",
    "You can redistribute it under the terms of the GNU General Public License v2 or later.": "gpl",
    "This library is covered by the GNU Lesser General Public License.": "lgpl",
    "The server is offered under the GNU Affero General Public License, version 3.": "agpl",
    "Use of this source code is governed by a BSD-style license found in the root folder.": "bsd",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "cc-by-sa",
    "Photo: A. Person (CC BY 4.0)": "cc-by",
    "Shared under a Creative Commons Attribution-NonCommercial 3.0 licence.": "cc-by-nc",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Copyright Beispiel GmbH, alle Rechte vorbehalten": "proprietary",
    "These notes are dedicated to the public domain by their author.": "public-domain",
    "Source files fall under the Mozilla Public License 2.0.": "mpl",
    "He lost his driving license in a general public outcry.": "unknown",
    "MIT researchers tuned an Apache server.": "unknown",
    "Licensed under the Homemade Jam License.": "unknown",
    "We reserved all tables on the right.": "unknown",
    "License: MIT": "mit",
    "Licensed under GPLv2.": "gpl",
    "Use it as allowed by the GNU General\nPublic License, version 2": "gpl",
    "This file is not released under the MIT License.": "unknown",
}

# Evaluation set for precision and recall. Some examples are deliberately difficult.
UNSEEN_STATEMENTS = {
    "agpl": [
        "The backend ships under AGPLv3 terms.",
        "Self-host it freely (AGPL-3.0 license).",
    ],
    "apache": [
        "Our SDK comes with an Apache 2 licence.",
        "Contributions fall under Apache-2.0 too.",
    ],
    "bsd": [
        "Everything here carries a 3-clause BSD license.",
        "Reuse is permitted under the BSD licence.",
    ],
    "cc-by": [
        "Figure adapted, CC BY 2.0.",
        "Open under a Creative Commons Attribution licence.",
    ],
    "cc-by-nc": [
        "Slides: CC BY-NC-SA 3.0",
        "Artwork shared as CC BY-NC 2.5, so no selling.",
    ],
    "cc-by-nd": ["Republish our stories under CC BY-ND terms."],
    "cc-by-sa": [
        "Map tiles CC-BY-SA 2.0",
        "Wiki text: Creative Commons Attribution-ShareAlike 3.0",
    ],
    "gpl": [
        "This plugin is free software under the GNU GPL, v2 or newer.",
        "License: GPL-3.0-or-later",
        "GPL'd code",
    ],
    "isc": ["The package uses the ISC licence."],
    "lgpl": [
        "The bindings may be linked under the LGPLv3.",
        "see the GNU Lesser General\r\nPublic License for more",
    ],
    "mit": [
        "Fork away, it is all under the MIT licence!",
        '"license": "MIT",',
        "An MIT-licensed toolkit.",
    ],
    "mpl": ["The core is offered under MPL 2.0."],
    "proprietary": [
        "(c) Example Press; all rights\nreserved worldwide.",
        "Société Exemple, tous droits réservés.",
    ],
    "public-domain": [
        "I hereby place this snippet under CC0.",
        "The scans are released into the public domain.",
    ],
    "unknown": [
        "Our fonts are not covered by the GNU General Public License.",
        "Since May the tool is no longer available under the Apache License.",
        "The logo is not licensed under CC BY 4.0.",
        "A taxi license costs more every year.",
        "Apache helicopters flew under the radar.",
        "She left MIT to found a company.",
        "The public reserved judgement on all their rights.",
        "Add 40 cc by syringe.",
        "The general published his memoirs.",
        "Should I pick the MIT License for my project?",
    ],
}
# Holdout set, used neither for training nor for choosing the built-in templates.
HOLDOUT_STATEMENTS = {
    "agpl": ["The community edition stays under the GNU AGPL."],
    "apache": [
        "All samples in this folder are Apache 2.0 licensed.",
        "Weights: Apache-2.0 license",
    ],
    "bsd": [
        "We publish the solver under a new BSD licence.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "cc-by": ["Icons by a friend, used under CC BY 3.0."],
    "cc-by-nc": ["Course notes are Creative Commons Attribution-NonCommercial 4.0."],
    "cc-by-nd": [
        "The essay appears here under a Creative Commons Attribution-NoDerivs licence."
    ],
    "cc-by-sa": [
        "User posts are licensed under CC BY-SA.",
        "Picture: Some Body, CC BY-SA 4.0, cropped",
    ],
    "gpl": [
        "The firmware is distributed under GPL v3.",
        "Themes inherit the GNU General Public Licence.",
    ],
    "isc": ["License: ISC (see the file)"],
    "lgpl": ["You may use the toolkit under the terms of the LGPL."],
    "mit": [
        "Code and docs released under MIT.",
        "The generator is MIT licensed, so do as you like.",
    ],
    "mpl": ["The add-on is made available under the Mozilla Public License."],
    "proprietary": [
        "2024 Example Corp. All Rights Reserved",
        "Ejemplo S.A. Todos los derechos reservados.",
    ],
    "public-domain": [
        "The dataset is under the Unlicense.",
        "Its author put the poem into the public domain.",
    ],
    "unknown": [
        "Trademarks are not covered by the Apache License.",
        "The pro edition is not available under the MIT License.",
        "The GNU General Public License does not apply to the artwork.",
        "Renew your license at the general office.",
        "The MIT campus lies by the river.",
        "Two rooms are reserved for the public.",
        "Restart Apache after the change.",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    return fit_licence_model(
        documents(
            spark, [f"{random_text(rng, 30)} the\nMIT License" for _ in range(200)]
        )
    )


def test_classifies_statements_by_licence_family(spark, model):
    rng = random.Random(17)
    texts = [
        f"{random_text(rng, 40)}\n{statement}\n{random_text(rng, 5)}"
        for statement in LICENCE_STATEMENTS
    ]
    actual = collect_sorted_by_id(scan_licences(documents(spark, texts), model))
    assert (
        dict(zip(LICENCE_STATEMENTS, (row["licence"] for row in actual), strict=True))
        == LICENCE_STATEMENTS
    )


def test_finding_offsets_match_paragraph_boundaries(spark, model):
    long_paragraph = f"{random_text(random.Random(18), 3000)} released under the MIT License and so on"
    text = f"é😀\nAll rights reserved.\n\n{long_paragraph}"
    first_row, *blank_rows = collect_sorted_by_id(
        scan_licences(documents(spark, [text, "", None]), model)
    )
    actual = [
        (finding["family"], text[finding["start"] : finding["end"]])
        for finding in first_row["findings"]
    ]
    assert actual == [("proprietary", "All rights reserved."), ("mit", long_paragraph)]
    assert [
        (row["licence"], row["probability"], row["findings"]) for row in blank_rows
    ] == [("unknown", None, [])] * 2


@pytest.mark.parametrize(
    "sentences", [UNSEEN_STATEMENTS, HOLDOUT_STATEMENTS], ids=["unseen", "fresh"]
)
def test_precision_and_recall_on_unseen_sentences(
    spark, model, sentences, record_property
):
    families, texts = zip(
        *(
            (family, text)
            for family, examples in sentences.items()
            for text in examples
        ),
        strict=True,
    )
    predictions = [
        row["licence"]
        for row in collect_sorted_by_id(scan_licences(documents(spark, texts), model))
    ]
    true_positives = sum(
        predicted == family != "unknown"
        for predicted, family in zip(predictions, families, strict=True)
    )
    precision, recall = (
        true_positives / sum(label != "unknown" for label in labels)
        for labels in (predictions, families)
    )
    record_property("precision_and_recall", (precision, recall))
    assert min(precision, recall) >= 0.9, [
        row
        for row in zip(families, predictions, texts, strict=True)
        if row[0] != row[1]
    ]


def test_probabilities_match_reference_softmax(spark, model):
    (row,) = collect_sorted_by_id(
        scan_licences(documents(spark, ["The ISC License.\nthe isc licence!"]), model)
    )
    ngrams = ("the", "isc", "license", "the isc", "isc license")
    ngram_hashes = {
        int(licences._hash_ngrams(TextBatch.of([gram]))[1][-1]) for gram in ngrams
    }
    is_present = [
        ngram_hash in ngram_hashes
        for ngram_hash in model.templates.ngrams.hashes.tolist()
    ]
    exp_logits = np.exp(
        model.classifier.weights[:, is_present].sum(axis=1) + model.classifier.biases
    )
    expected = pytest.approx(exp_logits[model.families.index("isc")] / exp_logits.sum())
    assert [record["probability"] for record in (row, *row["findings"])] == [
        expected
    ] * 3


def test_training_sample_includes_long_paragraphs(spark, model):
    docs_df = documents(spark, [f"{'kalo ' * 5000} fishing"])
    assert [
        len(features)
        for features in licences._sample_paragraph_features(
            docs_df, 10, model.templates.ngrams
        )
    ] == [1]
