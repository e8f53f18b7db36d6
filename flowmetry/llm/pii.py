"""Personal data in texts, with DataFrame functions only.

Regular expressions propose spans, checksums confirm them, and words nearby raise the score of those that look like
many other things. E-mail addresses, IP addresses, payment cards and international phone numbers are always reported;
the kinds in ``SCORED`` only with a score of ``LEAST_SCORE`` or more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import count_of_kind, joined_spans
from flowmetry.sources.tables import read_table

LEAST_SCORE = 0.6
#: Characters before and after a span in which context words count.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: the first four characters go last, letters count from 10."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code > 57, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _n_digits(low: int, high: int):
    return lambda hit: F.length(_digits(hit)).between(low, high)


#: kind: pattern, a character without which no text can match ("" for none), and the check of a match. Quantifiers
#: don't give back what they took, and runs are entered at their start only, so that long runs take linear time.
ALWAYS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", None),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
           lambda hit: hit.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$")),
    "card": (r"[0-9](?:[ -]?[0-9])++", "", lambda hit: F.when(_n_digits(16, 19)(hit), luhn(_digits(hit))).otherwise(False)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", _n_digits(8, 15)),
}


#: Characters of an account number by country, so that a match ends where the number does and not in the words behind it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())
#: Cards of 13 to 15 digits: in one piece or in the groups printed on them, whatever follows; grouped otherwise, only without digits behind.
_SHORT_CARD = ("(?:[0-9]{13,15}+(?![0-9])|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}+(?![0-9])|[0-9]{4}(?:[ -][0-9]{3}){3}(?![0-9])"
               "|[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9]))")


@dataclass(frozen=True)
class Scored:
    """A kind whose matches need a checksum or context: ``score`` if the check passes, and ``context`` more beside ``words``."""

    pattern: str
    score: float
    context: float
    words: str
    check: object = None


SCORED = {
    "iban": Scored(rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", 0.8, 0.2, "iban|account|konto|compte|cuenta", mod97),
    "short_card": Scored(rf"(?<![0-9+-]){_SHORT_CARD}", 0.4, 0.4, "card|visa|amex|credit|karte|carte|tarjeta", lambda hit: luhn(_digits(hit))),
    "social_security": Scored(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, 0.4, "ssn|social security|tax id|taxpayer"),
    "local_phone": Scored(r"(?<![0-9+.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![0-9])", 0.3, 0.4, "phone|call|tel|mobile|cell|fax|telefon|teléfono|téléphone"),
}
KINDS = (*ALWAYS, *SCORED)


def _places(text: Column, pattern: str, hits: Column) -> Column:
    """Matches with their places: they alternate with the pieces that the same pattern splits the text into."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, hit: string>>)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit")))).alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(hits) > 0, F.filter(placed, lambda s: s["hit"].isNotNull()))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with an array column ``into`` of ``kind``, ``start`` and ``end`` (exclusive), in characters, by kind and start.

    Null and empty texts hold none; whole texts are read; repeated rows each get their spans. Scored spans inside one
    that is always reported are left out. No shuffle and no Python.
    """
    whole, columns = F.coalesce(F.col(text), F.lit("")), docs.columns
    patterns = {kind: x[0] for kind, x in ALWAYS.items()} | {kind: x.pattern for kind, x in SCORED.items()}
    needed = {kind: x[1] for kind, x in ALWAYS.items()}

    def all_matches(kind: str) -> Column:
        found = F.regexp_extract_all(whole, F.lit(patterns[kind]), F.lit(0))
        return F.when(F.contains(whole, F.lit(needed[kind])), found) if needed.get(kind) else found

    hits = docs.withColumns({f"{kind}_hits__": all_matches(kind) for kind in KINDS})
    places = hits.select(*columns, *(_places(whole, patterns[kind], F.col(f"{kind}_hits__")).alias(f"{kind}__") for kind in KINDS))

    def named(kind: str, keep) -> Column:
        return F.transform(F.filter(F.col(f"{kind}__"), keep), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def confirmed(check):
        return lambda s: check(s["hit"]) if check else F.lit(True)

    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")
    always = F.concat(*(F.coalesce(named(kind, confirmed(check)), none) for kind, (_, _, check) in ALWAYS.items()))
    based = places.withColumn("always__", always)

    def convincing(kind: Scored):
        def keep(s: Column) -> Column:
            first = F.greatest(s["start"] - CONTEXT_BEFORE, F.lit(0))
            around = F.lower(F.substr(whole, first + 1, s["end"] + CONTEXT_AFTER - first))
            score = kind.score + F.when(around.rlike(kind.words), kind.context).otherwise(0.0)
            inside = F.exists(F.col("always__"), lambda a: (a["start"] <= s["start"]) & (s["end"] <= a["end"]))
            return (kind.check(s["hit"]) if kind.check else F.lit(True)) & (score >= LEAST_SCORE) & ~inside
        return keep

    scored = [F.coalesce(named(kind, convincing(x)), none) for kind, x in SCORED.items()]
    return based.select(*(c for c in columns if c != into), F.concat("always__", *scored).alias(into))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans get one mark.

    The text is held in pieces of 1024 characters, so that reaching a span costs the same wherever it lies.
    """
    pieces = F.regexp_extract_all(text, F.lit("(?s).{1,1024}"), F.lit(0))

    def part(start: Column, end: Column) -> Column:
        first = F.floor(start / 1024).cast("int")
        return F.substr(F.array_join(F.slice(pieces, first + 1, F.floor(end / 1024).cast("int") - first + 1), ""), start % 1024 + 1, end - start)

    def add(done: Column, s: Column) -> Column:
        new = F.concat(done["out"], F.array(part(done["upto"], s["start"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(done["upto"], s["end"]).alias("upto"), F.when(s["start"] >= done["upto"], new).otherwise(done["out"]).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begun = F.struct(F.lit(0).alias("upto"), F.expr("cast(array() as array<string>)").alias("out"))
    masked = F.aggregate(ordered, begun, add, lambda done: F.concat(F.array_join(done["out"], ""), part(done["upto"], F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked, and ``n_chars``, if there is one, counted anew for changed texts.

    Null texts stay null, repeated rows are masked alike, and an empty table stays empty.
    """
    found = find_personal_data(docs, into="spans__").withColumn("masked__", mask(F.col("text"), F.col("spans__")))
    changed = {"text": F.col("masked__"), "n_chars": F.when(F.size("spans__") > 0, F.length("masked__")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(c) for c in docs.columns))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    counts = [count_of_kind(spans, kind).alias(f"n_{kind}") for kind in ALWAYS]
    base = F.filter(spans, lambda s: s["kind"].isin(*ALWAYS))
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(spans).alias("spans"))
