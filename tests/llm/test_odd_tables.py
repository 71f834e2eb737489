"""Operators on empty tables, repeated rows, and columns named like their own helpers."""

import pytest
from pyspark.sql import functions as F

from lapwise.llm import byte_pairs, language, page_text, personal_data, secrets, toxicity, url_rules

DOCS = "doc_id long, text string, lang string, source string, spans string, score string, mark string, value string, token_ids string"
PAGES = "page_id long, url string, html string, host string, text string, blocks string, row string"


def learned_language(docs):
    return language.with_language(docs, language.train(*language.training_sample(docs, ~language.is_held_out())))


def learned_toxicity(docs):
    labels = docs.select("doc_id", F.when(F.col("doc_id") > 1, 1).otherwise(0).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels, ~toxicity.is_held_out()))


ON_DOCS = {
    "secrets": lambda docs: secrets.secret_spans(docs, F.col("source"), F.col("source")),
    "language": learned_language,
    "identified": language.keep_identified,
    "personal data": personal_data.find_personal_data,
    "tokens": lambda docs: byte_pairs.with_tokens(docs, byte_pairs.read_vocabulary()),
    "digests": lambda docs: byte_pairs.token_digests(docs, byte_pairs.read_vocabulary()),
    "toxicity": learned_toxicity,
}
ON_PAGES = {"verdicts": lambda pages: url_rules.judge_urls(pages, url_rules.RULES), "main text": page_text.main_text}


@pytest.mark.parametrize("name", ON_DOCS)
def test_every_document_row_has_one_result(spark, name):
    rows = [(i, text, "en", None, *["x"] * 5) for i, text in [(1, "one two"), (1, "one two"), (1, "three"), (2, "four"), (2, "four"), (3, "token=abcdefgh1")]]
    docs = spark.createDataFrame(rows, DOCS)
    found = ON_DOCS[name](docs)
    assert sorted(r.doc_id for r in found.collect()) == [1, 1, 1, 2, 2, 3]
    assert ON_DOCS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ON_PAGES)
def test_every_page_row_has_one_result(spark, name):
    rows = [(i, url, html, *["x"] * 4) for i, url, html in [(1, "http://a.org/", "<p>one"), (1, "http://a.org/", "<p>one"), (1, None, None), (2, "http://b.net/x", "<article>two")]]
    pages = spark.createDataFrame(rows, PAGES)
    assert sorted(r.page_id for r in ON_PAGES[name](pages).collect()) == [1, 1, 1, 2]
    assert ON_PAGES[name](pages.limit(0)).count() == 0
