"""Find personal data in texts: patterns propose spans, checksums confirm them, and words
nearby adjust how sure the finding is. SQL functions do all of the work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.spans import count_kind, matches, span_texts
from lapwise.llm.tables import joined_sha256, read_table, stored

#: Kinds in the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "iban"]
#: Score of a span by its form alone, and what a context word nearby adds.
FORM_SCORE = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8}
CONTEXT_SCORE = 0.2
#: Characters before a span in which context words count (reaching back over one earlier match
#: of its pattern at most), and the words of each kind.
NEARBY = 40
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|address|server|host|adresse",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|anruf",
    "iban": "iban|account|bank|konto|compte|cuenta",
}

# A match begins where a run of name characters or digits does, or where the last match
# ended. That is what a plain search finds too, but takes linear time in long runs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Length of account numbers by country, with countries that use them but have not registered.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# The match is only the country and the check digits; the rest is looked at, as long as the
# country has it. So words after a number do not matter, nor does what only looks like the
# beginning of one before it.
_IBAN_REST = "|".join(rf"(?<=(?:{countries.replace(' ', '|')})[0-9]{{2}})(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())
_IBAN = rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?=({_IBAN_REST})(?![A-Za-z0-9]))"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(numbers, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Whether an account number of digits and capitals has the remainder 1 of ISO 7064."""
    turned = F.concat(F.substring(code, 5, 100), F.substring(code, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        value = F.ascii(c) - 48
        return F.when(value < 10, (rest * 10 + value) % 97).otherwise((rest * 100 + value - 7) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _account_numbers(text: Column) -> Column:
    whole = F.transform(matches(text, _IBAN, _IBAN, 1, NEARBY), lambda m: F.struct(m["start"].alias("start"), (m["end"] + F.length(m["part"])).alias("end"), F.concat(m["match"], m["part"]).alias("match"), m["before"].alias("before")))
    return F.filter(whole, lambda m: passes_mod_97(F.replace(m["match"], F.lit(" "), F.lit(""))))


def personal_spans(text: Column) -> Column:
    """Spans `kind`, `start`, `end` and `score` (0 to 1), by kind as in KINDS, then start."""
    text = F.coalesce(text, F.lit(""))
    length = lambda m: F.length(_digits(m["match"]))
    found = {
        "email": matches(text, _EMAIL, _EMAIL, context=NEARBY),
        "ip": F.filter(matches(text, _IP, _IP, context=NEARBY), lambda m: m["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(matches(text, _CARD, r"[0-9](?:[\x20-]?[0-9]){12}", context=NEARBY), lambda m: length(m).between(13, 19) & F.when(length(m).between(13, 19), passes_luhn(_digits(m["match"])))),
        "phone": F.filter(matches(text, _PHONE, _PHONE, context=NEARBY), lambda m: length(m).between(9, 15)),
        "iban": _account_numbers(text),
    }

    def scored(kind: str) -> Column:
        def score(m: Column) -> Column:
            near = F.lower(m["before"]).rlike(CONTEXT[kind])
            return F.lit(FORM_SCORE[kind]) + F.when(near, F.lit(min(CONTEXT_SCORE, 1 - FORM_SCORE[kind]))).otherwise(F.lit(0.0))

        return F.transform(found[kind], lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score(m).alias("score")))

    return F.concat(*[scored(kind) for kind in KINDS])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans` for every row of `docs`, whatever its id.

    A null or empty text has no spans; an empty table gives an empty result.
    """
    return stored(docs.select("doc_id", personal_spans(F.col("text")).alias("spans")), "personal-data")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document; account numbers are listed beside the base kinds."""
    spans = F.col("spans")
    base = span_texts(F.filter(spans, lambda s: s["kind"] != "iban"))
    sure = F.size(F.filter(spans, lambda s: s["score"] >= 0.8)).cast("long")
    counts = [count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *counts[:4], joined_sha256(base).alias("base_sha256"), F.array_join(span_texts(spans), ",").alias("spans"), counts[4], sure.alias("n_sure")
    )
