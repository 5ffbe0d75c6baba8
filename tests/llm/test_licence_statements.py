"""Licence statements that only their context or their line breaks set apart."""

import pytest

from foldwise.llm.licences import WORDINGS, fit_licence_model, scan_licences


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(spark.createDataFrame([("The river rose after the rain. Nobody was hurt.",)], "text string"))


def found(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in scan_licences(docs, model=model).orderBy("doc_id").collect()]


def test_denied_licences_do_not_count(spark, model):
    assert found(spark, model, ["This project is not licensed under the MIT License", "Their fork is no longer under the Apache License 2.0",
                                "The code is MIT licensed", "This project uses the MIT License"]) == ["", "", "MIT", "MIT"]


def test_notices_with_a_word_on_each_line(spark, model):
    """However a notice is wrapped, it is found."""
    families = ["MIT", "BSD", "ISC"]
    notices = [next(w for w in WORDINGS[f] if len(w.split()) > 12).replace(" ", "\n") for f in families]
    assert found(spark, model, notices) == families
