"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Email and network addresses, card and phone numbers are always reported.
Account and identity numbers are reported when their checksum, their form and
the words around them together make them likely enough.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.secret_scans import listing
from riskframe.llm.words import read_table

SPAN = "struct<start:int,stop:int,rank:int,kind:string,score:double>"
#: Characters before and after a span whose words count as its context, and what such a word adds.
BEFORE, AFTER, CONTEXT = 60, 30, 0.3
#: Least score of a span that is not always reported.
LEAST = 0.6

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Characters of an international bank account number by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}
#: Check letters of Spanish identity numbers, by remainder.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether every second digit from the right, doubled and summed by digits, makes a multiple of ten."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def is_card(text: str) -> bool:
    number = digits(text)
    return 14 <= len(number) <= 19 and luhn(number)


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_phone(text: str) -> bool:
    return 10 <= len(digits(text)) <= 15


def is_account(text: str) -> bool:
    """Remainder 1 modulo 97, with the first four characters last and letters as 10 to 35."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_french_id(text: str) -> bool:
    number = digits(text)
    return int(number[-2:]) == 97 - int(number[:-2]) % 97


def is_spanish_id(text: str) -> bool:
    return DNI_LETTERS[int(text[:8]) % 23] == text[-1]


def is_american_id(text: str) -> bool:
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern)
    return lambda text: (m.span() for m in found.finditer(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap; each part of the text is looked at once."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


@dataclass(frozen=True)
class Kind:
    """One sort of personal data: where it may be, what confirms it, and the words that stand by it."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool] | None
    score: float
    context: frozenset[str]
    always: bool = False


def kind(name: str, propose, confirm, score: float, context: str, always: bool = False) -> Kind:
    return Kind(name, propose, confirm, score, frozenset(context.split()), always)


#: In the order of listing. Runs of digits are taken whole, so no start is tried twice within one.
KINDS = [
    kind("email", emails, None, 0.9, "email mail contact kontakt correo courriel", True),
    kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_address, 0.5, "ip address server host adresse adresa dirección", True),
    kind("card", matches(r"[0-9]++(?:[ -][0-9]++)*+"), is_card, 0.7,
         "card credit debit visa mastercard carte karte kreditkarte tarjeta", True),
    kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone, 0.6,
         "phone call tel mobile fax telefon anruf handy téléphone portable teléfono móvil", True),
    kind("iban", matches("(?<![A-Za-z0-9])(?:" + "|".join(f"{c}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for c, n in IBAN_LENGTHS.items())
                         + ")(?![A-Za-z0-9])"), is_account, 0.9, "iban account bank konto compte cuenta"),
    kind("nir", matches(r"(?<![0-9])[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2])(?: ?[0-9]{2})(?: ?[0-9]{3}){2} ?[0-9]{2}(?![0-9])"),
         is_french_id, 0.5, "nir sécurité sociale insee assuré"),
    kind("dni", matches(r"(?<![A-Za-z0-9])[0-9]{8}[A-Z](?![A-Za-z0-9])"), is_spanish_id, 0.5, "dni nif identidad documento"),
    kind("ssn", matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_american_id, 0.4, "ssn social security"),
]
WORD = re.compile(r"[^\W\d_]+")


def find_spans(text: str, least: float = LEAST) -> list[dict]:
    """Spans of one text by start, then by kind as listed; places are code points.

    A span that lies within one that is always reported is left out.
    """
    found = []
    for rank, sort in enumerate(KINDS):
        for start, stop in sort.propose(text):
            if sort.confirm and not sort.confirm(text[start:stop]):
                continue
            near = WORD.findall(f"{text[max(0, start - BEFORE):start]} {text[stop:stop + AFTER]}".lower())
            score = min(1.0, sort.score + CONTEXT * (not sort.context.isdisjoint(near)))
            if sort.always or score >= least:
                found.append({"start": start, "stop": stop, "rank": rank, "kind": sort.name, "score": score})
    out, covered = [], 0
    for span in sorted(found, key=lambda s: (s["start"], s["rank"])):
        if KINDS[span["rank"]].always:
            covered = max(covered, span["stop"])
        elif span["stop"] <= covered:
            continue
        out.append(span)
    return out


def personal_data(text: Column, least: float = LEAST) -> Column:
    """An array of the spans (start, stop, rank, kind, score) of personal data in a text column.

    Null and empty texts have none. Very long texts are read whole, in time
    proportional to their length.
    """
    @F.arrow_udf(f"array<{SPAN}>")
    def find(texts: pa.Array) -> pa.Array:
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("rank", pa.int32()),
                                    ("kind", pa.string()), ("score", pa.float64())]))
        return pa.array((find_spans(t.as_py() or "", least) for t in texts), kinds)

    return find(text)


def mask(text: Column, found: Column) -> Column:
    """The text with each stretch covered by spans replaced by the kind of its first span in brackets."""
    @F.arrow_udf("string")
    def cover(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def parts(whole: str, places: list[dict]) -> Iterator[str]:
            at = 0
            for s in places:
                if s["start"] >= at:
                    yield whole[at:s["start"]]
                    yield f"[{s['kind']}]"
                at = max(at, s["stop"])
            yield whole[at:]

        return pa.array((None if (whole := t.as_py()) is None else "".join(parts(whole, s.as_py() or [])) for t, s in zip(texts, spans)),
                        pa.string())

    return cover(text, found)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, places, and the highest score."""
    docs = read_table(spark, root, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    always = [k.name for k in KINDS if k.always]

    def count(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    fixed = F.filter("found", lambda s: s["rank"] < len(always))
    return docs.select("doc_id", *map(count, always), F.sha2(listing(fixed), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"),
                       F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("top_score"))
