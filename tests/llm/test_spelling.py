"""Spelling variants against a brute-force search over all pairs of words."""

import itertools
import random

from lapwise.llm import spelling


def one_edit(a, b):
    """Whether two different words differ by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(counts):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    first = {w: min(others, key=lambda x: (-counts[x], x)) for w, others in near.items() if others}
    form = {w: f for w, f in first.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants_of(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert len({r.word for r in found}) == len(found)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


def made_up_words(seed, n=400, letters="abé", lengths=(5, 8)):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(n)}
    return {w: 3 + min(int(rng.paretovariate(0.8)), 60) for w in sorted(words)}


def test_variants_match_all_pairs(spark):
    counts = made_up_words(1) | {"x" * 3000: 3, "x" * 3001: 9, "x" * 1500 + "y" + "x" * 1500: 4}
    assert variants_of(spark, counts) == by_brute_force(counts)


def test_crowded_states_are_cut_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "STATE_WORDS", 3)
    monkeypatch.setattr(spelling, "TASK_WORDS", 50)
    counts = made_up_words(2, 300, "ab", (5, 10))
    assert variants_of(spark, counts) == by_brute_force(counts)


def test_rare_short_and_missing_words_take_no_part(spark):
    rows = [("colour",)] * 3 + [("color",)] * 6 + [("colors",)] * 2 + [("colo",)] * 9 + [(None,)] * 5
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert sorted(tuple(r) for r in found) == [("color", None, "color", 6, 1, None), ("colour", "color", "color", 3, 1, 6)]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_letters_of_whole_texts(spark):
    docs = [(1, "Über-Straße, ÉTÉ x1y"), (2, None), (3, ""), (3, "1 2")]
    found = spelling.word_occurrences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [r.word for r in found] == ["Über", "straße", "ÉtÉ", "x", "y"]
    long = spark.createDataFrame([(1, "word " * 100_000)], "doc_id long, text string")
    assert spelling.word_occurrences(long).count() == 100_000


def test_an_acceptor_shares_states_and_numbers_its_words():
    acceptor = spelling.Acceptor()
    first = acceptor.add(["", "ab", "abc", "b"])
    assert acceptor.words[first] == 4 and acceptor.add(["", "ab", "abc", "b"]) == first
    assert sorted(map(tuple, map(sorted, acceptor.near(first)))) == [(0, 3), (1, 2), (1, 3)]
