"""Spans of credentials and personal data against a plain regular-expression search.

All credentials, addresses and numbers here are made up by chance."""

import random
import re

from pyspark.sql import functions as F

from lapwise.llm import personal_data, secrets


def luhn(digits):
    turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in turned) % 10 == 0


def digits_of(m):
    return re.sub("[^0-9]", "", m[0])


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m)) <= 15),
}
PARTS = """é 😀 \n a.b @ c-d .org 255 .0 .1 .300 4 1111 4111111111111111 - +49 (0) 12345678 token secret: PASSWORD= ' " api_key AKIA QWERTYUIOPAS 0123456789abcdef x_Y z+ = :""".split(" ")


def plain_search(text, kinds):
    return [(kind, m.start(), m.end()) for kind, (pattern, keep) in kinds.items() for m in re.finditer(pattern, text or "") if keep(m)]


def test_spans_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices([*PARTS, " ", " "], k=rng.randint(0, 60))) for _ in range(1500)] + [None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "text", secrets.candidates(F.col("text")).alias("secret"), personal_data.personal_spans(F.col("text")).alias("personal")
    ).collect()
    total = 0
    for row in rows:
        want = sorted(plain_search(row.text, SECRETS), key=lambda s: (s[1], list(SECRETS).index(s[0])))
        assert [(s.kind, s.start, s.end) for s in row.secret] == want, row.text
        found = [(s.kind, s.start, s.end) for s in row.personal if s.kind != "iban"]
        assert found == plain_search(row.text, PERSONAL), row.text
        total += len(want) + len(found)
    assert total > 1000


def test_a_text_with_very_many_matches_has_every_position(spark):
    text = "".join(f"mail a.b{i}@c.org é " for i in range(20_000))
    spans = spark.createDataFrame([(text,)], "text string").select(personal_data.personal_spans(F.col("text")).alias("s")).first().s
    assert [(s.kind, s.start, s.end) for s in spans] == plain_search(text, {"email": PERSONAL["email"]})
    assert {round(s.score, 6) for s in spans} == {1.0}
