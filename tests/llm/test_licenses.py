import pyarrow as pa
import pytest

from deedmill.llm.licenses import (
    sample_background_examples,
    fit_license_model,
    scan_licenses,
)
from tests.llm.corpus import generate_words
from tests.support import assert_same_rows, create_df

# Synthetic notices and sentences. None of them appears in the training data.
HELD_OUT_LICENSE_TEXTS = {
    "This library is released under the MIT licence, see the repository.": "MIT",
    "(c) 2011 Somebody. All rights reserved. Licensed under the MIT License.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software"
    " and associated documentation\nfiles, to deal in the Software without restriction": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "The code is distributed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our engine is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Everything here is released under the GNU General Public License.": "GPL",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Text is licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "The article is licensed under CC BY 4.0 by its authors.": "CC-BY",
    "© Acme Ltd, ALL RIGHTS RESERVED": "proprietary",
    "This work is licensed under the Frobnitz Community License.": "unknown",
    "Released under the Zeta Public License, version 4.": "unknown",
    "We met at MIT and talked about the Apache server.": None,
    "The general public was not given a copy of the program.": None,
    "Er kam mit dem Zug, und sie ist mit ihm gefahren.": None,
}


@pytest.fixture(scope="module")
def model(docs):
    return fit_license_model(sample_background_examples(docs))


@pytest.mark.parametrize(("text", "family"), HELD_OUT_LICENSE_TEXTS.items())
def test_classifies_held_out_paragraphs(model, text, family):
    (notices,) = model.notices(pa.array([text]))
    assert [notice[1] for notice in notices] == [family] * bool(family)


def test_notices_are_detected_at_any_position_and_ranked(spark, model):
    filler = " ".join(generate_words(0, 50_000))
    texts = [
        f"{filler} Released under the MIT License. {filler}",
        f"All rights reserved.\n{filler}\n\nLicensed under the Artistic License.\nLicense: GPL-3.0",
    ]
    licenses_df = scan_licenses(
        create_df(spark, "doc_id bigint, text string", enumerate(texts)), model
    )
    assert_same_rows(
        licenses_df.select("doc_id", "license", "families", "notices.paragraph"),
        [
            (0, "MIT", ["MIT"], [0]),
            (1, "GPL", ["GPL", "proprietary", "unknown"], [0, 2, 3]),
        ],
    )


def test_edge_case_documents_have_no_license(docs, documents, model):
    expected = [(doc_id, "none", [], []) for doc_id, _ in documents]
    assert_same_rows(scan_licenses(docs, model), expected)
