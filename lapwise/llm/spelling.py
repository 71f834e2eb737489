"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced
character, each led to its most frequent neighbour.

Near words are found by finite-state composition. The vocabulary becomes a minimal acceptor,
which is composed with a transducer of exactly one edit and with the acceptor again; what the
composed machine accepts are the pairs of near words.

The machine is cut by its initial states, so that many tasks run it side by side. Two near words
agree before or after the place of the edit, so each word takes part once for every half that
may have stayed as it is: that half picks the initial state, and only the rest of the word is
left to the machine. A half that very many words share is cut again, until each state's words
fit into a task.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.tables import stored

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
#: Words of one initial state above which it is cut again, and words that a task takes, about.
STATE_WORDS, TASK_WORDS = 4000, 20000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """One row per run of letters in `text`, as `doc_id` and `word`, with A-Z as small letters.

    Whole texts are read; null and empty ones have no words.
    """
    small = F.translate("text", _CAPITALS, _CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(WORD_PATTERN), F.lit(0))).alias("word"))


def vocabulary(occurrences: DataFrame) -> DataFrame:
    """`word` and its number of occurrences `n`, for words long and frequent enough to judge."""
    long_enough = occurrences.where(F.length("word") >= MIN_LENGTH)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


class Acceptor:
    """A minimal acceptor for many sets of words, one initial state for each set.

    States with the same continuations are one state. Each has its arcs in character order, as
    (character, target, words that sort before those of this arc), and the number of words that
    it accepts; so a path also gives the position of its word in the sorted set.
    """

    def __init__(self) -> None:
        self.arcs: list[tuple] = []
        self.final: list[bool] = []
        self.words: list[int] = []
        self._known: dict[tuple, int] = {}
        self._near: list[list[tuple[int, int]] | None] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        found = self._known.get(key)
        if found is None:
            found = self._known[key] = len(self.arcs)
            before, numbered = int(final), []
            for character, target in arcs:
                numbered.append((character, target, before))
                before += self.words[target]
            self.arcs.append(tuple(numbered))
            self.final.append(final)
            self.words.append(before)
            self._near.append(None)
        return found

    def add(self, words: list[str]) -> int:
        """The initial state that accepts exactly `words`, which are sorted and distinct."""
        path: list[tuple[list[bool], list]] = [([False], [])]
        last = ""

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], self._state(final[0], arcs)))

        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            close(shared)
            path.extend(([False], []) for _ in range(len(word) - shared))
            path[-1][0][0] = True
            last = word
        close(0)
        return self._state(path[0][0][0], path[0][1])

    def _common(self, a: int, b: int, at_a: int, at_b: int, out: list[tuple[int, int]]) -> None:
        """Positions of the words that both states accept: the part after the edit."""
        open_pairs = [(a, b, at_a, at_b)]
        while open_pairs:
            a, b, at_a, at_b = open_pairs.pop()
            if a == b:
                out.extend((at_a + i, at_b + i) for i in range(self.words[a]))
                continue
            if self.final[a] and self.final[b]:
                out.append((at_a, at_b))
            others = {character: (target, before) for character, target, before in self.arcs[b]}
            for character, target, before in self.arcs[a]:
                if character in others:
                    other, before_other = others[character]
                    open_pairs.append((target, other, at_a + before, at_b + before_other))

    def near(self, initial: int) -> list[tuple[int, int]]:
        """Positions of all pairs of words of `initial` that are one edit apart, each pair once.

        The edit takes place where the two words first differ; of equal characters in a row,
        the last one counts as inserted.
        """
        waiting = [initial]
        while waiting:
            state = waiting[-1]
            if self._near[state] is not None:
                waiting.pop()
                continue
            missing = [t for _, t, _ in self.arcs[state] if self._near[t] is None and self.words[t] > 1]
            if missing:
                waiting.extend(missing)
                continue
            waiting.pop()
            self._near[state] = self._near_from(state) if self.words[state] > 1 else []
        return self._near[initial]

    def _near_from(self, state: int) -> list[tuple[int, int]]:
        found: list[tuple[int, int]] = []
        arcs = self.arcs[state]
        for k, (character, target, before) in enumerate(arcs):
            found.extend((before + i, before + j) for i, j in self._near[target] or ())
            for _, other, before_other in arcs[k + 1 :]:
                self._common(target, other, before, before_other, found)
            # `character` inserted: the rest of the longer word is a word from here, and does
            # not begin with `character` itself.
            if self.final[state] and self.final[target]:
                found.append((0, before))
            after = {c: (t, n) for c, t, n in self.arcs[target]}
            for other_character, other, before_other in arcs:
                if other_character != character and other_character in after:
                    t, n = after[other_character]
                    self._common(other, t, before_other, before + n, found)
        return found


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For words with near ones among `rows`: how many, and the most frequent of them."""
    rows = rows.sort_values(["state", "rest", "word"])
    acceptor, found = Acceptor(), {}
    columns = [rows[c].tolist() for c in ("state", "rest", "word", "n", "shorter", "open")]
    for _, group in groupby(zip(*columns, strict=True), key=lambda r: r[0]):
        group = list(group)
        if len(group) < 2:
            continue
        for i, j in acceptor.near(acceptor.add([r[1] for r in group])):
            a, b = (group[i], group[j]) if len(group[i][1]) <= len(group[j][1]) else (group[j], group[i])
            # Longer pairs, and characters inserted behind the part to be edited, belong to
            # other states.
            if len(a[2]) > a[4] or not (a[5] or len(a[1]) == len(b[1]) or not b[1].startswith(a[1])):
                continue
            for word, near in ((a, b), (b, a)):
                count, best = found.get(word[2], (0, (0, "")))
                found[word[2]] = (count + 1, min(best, (-near[3], near[2])))
    return pd.DataFrame([(w, k, form, -n) for w, (k, (n, form)) in found.items()], columns=["word", "n_near", "near", "near_n"])


def _initial_states(words: DataFrame) -> DataFrame:
    """Rows (word, n, shorter, low, high): pairs whose shorter word has `shorter` characters and
    whose edit lies at one of the places `low` to `high`."""
    halves = lambda shorter: F.array(
        F.struct(shorter.alias("shorter"), F.lit(0).alias("low"), (F.floor(shorter / 2) - 1).cast("int").alias("high")),
        F.struct(shorter.alias("shorter"), F.floor(shorter / 2).cast("int").alias("low"), shorter.alias("high")),
    )
    length = F.length("word")
    roles = F.when(length > MIN_LENGTH, F.concat(halves(length), halves(length - 1))).otherwise(halves(length))
    return words.select("word", "n", F.inline(roles))


def _state_name(kept_after: Column) -> Column:
    return F.concat_ws(" ", "shorter", "low", "high", F.expr("substring(word, 1, low)"), F.right("word", kept_after))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct `word`s (with counts `n`) that has near words: `n_near`, and the
    most frequent near word as `near` and `near_n`; ties go to the first in code-point order."""
    kept_after = F.greatest(F.col("shorter") - F.col("high") - 1, F.lit(0))
    named = lambda rows: rows.withColumn("state", _state_name(kept_after))
    todo, ready = named(_initial_states(words)), []
    while True:
        todo = stored(todo, "initial-states")
        crowded = todo.groupBy("state").agg(F.count("*").alias("size"), F.max(F.col("high") > F.col("low")).alias("divisible"))
        crowded = stored(crowded.where((F.col("size") > STATE_WORDS) & F.col("divisible")).select("state"), "crowded-states")
        if crowded.isEmpty():
            ready.append(todo)
            break
        ready.append(todo.join(crowded, "state", "left_anti"))
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
        parts = F.array(F.struct("low", (middle - 1).alias("high")), F.struct(middle.alias("low"), "high"))
        todo = named(todo.join(crowded, "state", "left_semi").select("word", "n", "shorter", F.inline(parts)))
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.unionByName(more)
    tasks = max(1, -(-rows.count() // TASK_WORDS))
    rest = F.expr("substring(word, low + 1, length(word) - low - greatest(shorter - high - 1, 0))")
    rows = rows.select("state", "word", "n", "shorter", (F.col("high") >= F.col("shorter")).alias("open"), rest.alias("rest"))
    found = rows.groupBy(F.pmod(F.xxhash64("state"), F.lit(tasks))).applyInPandas(_near_words, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.near").alias("near"), (-F.col("first.order")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of its chain of `form`s; each round doubles the steps taken."""
    at = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(at.join(further, "root", "left"), "roots")
        if moved.where("next is not null").isEmpty():
            return at
        at = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, dominance: int = 2) -> DataFrame:
    """Every frequent word of the column `word` with the form that it is probably a variant of.

    Columns: word; form, the most frequent near word if it occurs at least `dominance` times as
    often, else null; root, the last word reached by following forms; n, n_near and form_n, the
    occurrences of the word, its near words, and the occurrences of its form. Null words and
    those below MIN_LENGTH or MIN_COUNT take no part; without words the result is empty.
    """
    words = stored(vocabulary(occurrences), "vocabulary")
    judged = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= dominance * F.col("n")
    judged = stored(
        judged.select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
