"""Personal data in texts: patterns propose spans, checksums confirm them, context adds weight.

Everything is an expression of built-in functions. Patterns that could run over a long text
again and again are written so that they never go back: repeats are possessive, and a match
starts only where the characters before it cannot belong to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,place:int,end:int,kind:string,score:double>>"
MIN_SCORE = 0.5
CONTEXT_SCORE = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20  # characters
CHUNK = 4096  # characters of a text that are read to cut out a few
BLOCK = 256  # entries of a long array that are walked together

# Characters of an account number by country. Numbers are often followed by capitals, such as a
# bank's code, so that only the length tells where they end.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers in groups of four. Countries that are not listed may have any length."""
    codes = {length: names.replace(" ", "|") for length, names in ACCOUNT_LENGTHS.items()}
    known = [rf"(?:{names})..(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
             + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, names in codes.items()]
    other = rf"(?!{'|'.join(codes.values())})....(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*known, other])})\b))[A-Z]"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap test that a text may hold it. A span's score is ``score``, more by
    ``CONTEXT_SCORE`` if one of the ``context`` words is near. Kinds that are ``certain`` are
    reported whatever their score, others from ``MIN_SCORE`` on. The pattern of a kind that
    ``overlaps`` takes one character and has the match as its group, so that a match which turns
    out wrong does not hide one that starts inside it.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    certain: bool = True
    overlaps: bool = False


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         0.7, "mail|contact|kontakt|contacto|correo"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.5, "ip|address|server|host|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", 0.6,
         "card|visa|credit|debit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"),
    Kind("iban", _account_pattern(), r"[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank|konto|compte|cuenta",
         certain=False, overlaps=True),
    Kind("local_phone", r"(?<![0-9+][\x20(]{0,2})\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         r"[0-9]{3}[\x20.-][0-9]{4}", 0.3, "phone|tel|call|mobile|fax|telefon|téléphone|teléfono", certain=False),
]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and its letters
    counted from 10 on, leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10)
                                                         + value(c)) % 97) == 1


def _confirmed(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern is really one."""
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return passes_mod97(found) if kind == "iban" else F.lit(True)


def _chunks(text: Column) -> Column:
    """A text in pieces of ``CHUNK`` characters, from which ``_cut`` takes parts."""
    return F.when(F.length(text) > CHUNK, F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{CHUNK}}}"), F.lit(0))).otherwise(
        F.array(text))


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end``. Counting characters from the beginning of a long
    text for each of its spans would take the square of its length."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    near = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substr(near, start - first * CHUNK + 1, end - start)


def _walk(entries: Column, made: str, make: Callable[[Column, Column], Column],
          move: Callable[[Column, Column], Column]) -> Column:
    """``make(at, entry)`` for each entry of an array; ``at`` starts at 0 and goes on to
    ``move(at, entry)``. ``made`` is the type of the results.

    An aggregate copies what it has gathered at every step, so long arrays are walked in blocks:
    first to find where each block starts, then to make its results.
    """

    def gather(items: Column, at: Column, kind: str, new: Callable, after: Callable) -> Column:
        return F.aggregate(
            items, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("made")),
            lambda done, item: F.struct(after(done["at"], item).alias("at"),
                                        F.concat(done["made"], F.array(new(done["at"], item))).alias("made")),
            lambda done: done["made"])

    def in_blocks(blocks: Column) -> Column:
        starts = gather(blocks, F.lit(0), "int", lambda at, block: at, lambda at, block: F.aggregate(block, at, move))
        return F.flatten(F.zip_with(blocks, starts, lambda block, at: gather(block, at, made, make, move)))

    cut = lambda whole: F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)),
                                    lambda first: F.slice(whole, first, BLOCK))
    return _once(entries, lambda whole: _once(cut(whole), in_blocks))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _find(docs: DataFrame, kind: Kind, place: int) -> DataFrame:
    """Add the column ``_spans_<place>`` with one kind's spans of the column ``_text``."""
    text, pattern = F.col("_text"), F.lit(kind.pattern)
    hinted = F.contains(text, F.lit("@")) if kind.hint == "@" else text.rlike(kind.hint)
    # What the pattern matches and what stands between the matches, in turn, give the places.
    parts = docs.withColumn("_match", F.when(hinted, F.regexp_extract_all(text, pattern, F.lit(int(kind.overlaps)))))
    parts = parts.withColumn("_gap", F.when(F.size("_match") > 0, F.split(text, kind.pattern)))
    start = lambda at, part: at + F.length(part["_gap"])
    end = lambda at, part: start(at, part) + F.length(part["_match"])
    after = (lambda at, part: start(at, part) + 1) if kind.overlaps else end
    spans = F.filter(
        _walk(F.arrays_zip("_gap", "_match"), "struct<start:int,end:int,found:string>",
              lambda at, part: F.struct(start(at, part).alias("start"), end(at, part).alias("end"),
                                        part["_match"].alias("found")), after),
        lambda span: span["found"].isNotNull() & _confirmed(kind.name, span["found"]))

    def scored(span: Column) -> Column:
        near = F.concat(_cut(F.col("_chunks"), F.greatest(span["start"] - CONTEXT_BEFORE, F.lit(0)), span["start"]),
                        F.lit(" "), _cut(F.col("_chunks"), span["end"], span["end"] + CONTEXT_AFTER))
        bonus = F.when(near.rlike(rf"(?iu)\b(?:{kind.context})\b"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(place).alias("place"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(F.lit(kind.score) + bonus, F.lit(1.0)).alias("score"))

    found = F.transform(F.when(F.size("_match") > 0, spans), scored)
    if not kind.certain:
        found = F.filter(found, lambda span: span["score"] >= MIN_SCORE)
    return (parts.withColumn(f"_spans_{place}", F.coalesce(found, F.array().cast(SPANS)).cast(SPANS))
            .drop("_match", "_gap"))


def _search(docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs``, renamed to their numbers, with the text's ``_chunks`` and ``_spans``."""
    numbers = [str(i) for i in range(len(docs.columns))]
    found = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"), "*").toDF("_text", *numbers)
    found = found.withColumn("_chunks", _chunks(F.col("_text")))
    for place, kind in enumerate(KINDS):
        found = _find(found, kind, place)
    together = F.array_sort(F.concat(*[F.col(f"_spans_{place}") for place in range(len(KINDS))]))
    return found.select(*numbers, "_chunks", together.alias("_spans"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: the spans of personal data in each whole text.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``place`` (the
    kind's rank) and ``score``; spans are sorted by start and kind and may overlap. Null and
    empty texts have none. A column of ``docs`` with this name is replaced.
    """
    kept = [F.col(str(i)).alias(name) for i, name in enumerate(docs.columns) if name.lower() != "personal_data"]
    return _search(docs, text).select(*kept, F.col("_spans").alias("personal_data"))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of personal data in the text by its kind, such as ``<EMAIL>``.

    Overlapping spans become one, named after the first. Texts without any, null ones included,
    and all other columns stay as they are.
    """
    chunks, spans = F.col("_chunks"), F.col("_spans")
    parts = _walk(
        spans, "string",
        lambda at, span: F.when(span["start"] >= at, F.concat(
            _cut(chunks, at, span["start"]), F.lit("<"), F.upper(span["kind"]), F.lit(">"))),
        lambda at, span: F.greatest(at, span["end"]))
    last = F.array_max(F.transform(spans, lambda span: span["end"]))
    rest = F.substr(F.array_join(chunks, ""), last + 1)
    redact = lambda body: F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(body)
    return _search(docs, text).select(*[
        (redact(F.col(str(i))) if name.lower() == text.lower() else F.col(str(i))).alias(name)
        for i, name in enumerate(docs.columns)])
