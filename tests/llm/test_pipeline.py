"""The corpus pipeline from end to end on small made-up tables."""

import random

import corpus_pipeline
from lapwise.llm import byte_pairs

SYLLABLES = {"en": "the ing tion wh".split(), "de": "sch ung keit ei".split()}


def prose(seed, lang, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_drops_what_it_should_and_clean_documents_stay(spark, tmp_path):
    base, columns = str(tmp_path), "doc_id long, text string, lang string, source string, n_chars int"
    langs = {i: "en" if i % 2 else "de" for i in range(80)}
    texts = {i: prose(i, lang) for i, lang in langs.items()}
    item = prose(1000, "en", 30)
    extra = {
        100: texts[3],  # an exact copy: the larger id stays
        101: texts[4] + " einung",  # a near copy: one of the two stays
        102: f"{prose(7, 'en', 40)} {item}",  # quotes a benchmark item
        103: "12 34 --", 104: None, 105: "",  # no language
    }
    rows = [(i, t, langs.get(i), "s", None) for i, t in {**texts, **extra}.items()]
    write(spark, base, "documents", rows, columns)
    write(spark, base, "benchmark", [(1, item), (2, None)], "item_id long, text string")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert set(found) - {4, 101} == set(texts) - {3, 4} | {100} and len(found) == 80
    assert {i: r.lang for i, r in found.items() if i < 80} == {i: langs[i] for i in found if i < 80}
    encoder = byte_pairs.Encoder(byte_pairs.read_vocabulary())
    for i, row in found.items():
        assert b"".join(encoder.decode(t.to_bytes(4, "little")) for t in row.token_ids).decode() == row.text == {**texts, **extra}[i]


def test_an_empty_table_goes_through(spark, tmp_path):
    base = str(tmp_path)
    write(spark, base, "documents", [], "doc_id long, text string, lang string, source string, n_chars int")
    write(spark, base, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, base).count() == 0
