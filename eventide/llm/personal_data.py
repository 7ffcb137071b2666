"""Personal data in texts: patterns propose, checksums confirm, context decides.

E-mail and IP addresses, card numbers (Luhn) and international phone numbers
are always reported once their pattern and check hold. Patterns that also fit
harmless text (IBANs, national identity numbers) carry a score: the pattern's
own, more for a valid mod-97 checksum, more for a telling word close by. They
are reported from a score of `MIN_SCORE` on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, map_batches, texts

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: Kinds whose matches don't depend on the score.
CERTAIN = KINDS[:4]
MIN_SCORE = 0.6
#: Characters before and after a match in which context words count.
NEARBY = 60

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Look-behinds and possessive repeats only save retries inside one run of characters.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
_IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}")
#: Characters of an IBAN, without spaces, and the country codes that prescribe them.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: What follows a country code: groups of four, the last one may be shorter.
_IBAN_REST = {code: re.compile(rf"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b")
              for n, codes in _IBAN_LENGTHS.items() for code in codes.split()}
#: Score of the bare pattern.
_START = {"email": 0.8, "ip": 0.7, "card": 0.4, "phone": 0.7, "iban": 0.3, "national_id": 0.4}
#: What a valid checksum adds.
_CHECKED = {"card": 0.4, "iban": 0.5}
#: Words that suggest the kind, in the languages of the corpus; each match gains 0.2 from any of them.
_CONTEXT = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|adresse", re.I),
    "card": re.compile(r"card|visa|credit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|telefon|llam|appel", re.I),
    "iban": re.compile(r"iban|bank|account|konto|cuenta|compte", re.I),
    "national_id": re.compile(r"\bssn\b|social security|identity|ausweis|\bdni\b", re.I),
}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a dotted domain, found from each @ outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs as long as their country prescribes and with a valid checksum, whatever follows them."""
    end = 0
    for start in _IBAN_START.finditer(text):
        rest = _IBAN_REST.get(start[1])
        found = rest and start.start() >= end and rest.match(text, start.end(1))
        if found and mod97(text[start.start(): found.end()]):
            end = found.end()
            yield start.start(), end


#: Kinds with a search of their own, which checks what it finds.
_SEARCHES = {"email": _emails, "iban": _ibans}


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in found.split("."))
    if kind == "national_id":
        return True
    n = sum(map(found.count, "0123456789"))
    return 8 <= n <= 15 if kind == "phone" else 16 <= n <= 19 and luhn(re.sub("[ -]", "", found))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind, then start; offsets in characters, end exclusive."""
    out = []
    for kind in KINDS:
        matches = _SEARCHES[kind](text) if kind in _SEARCHES else (m.span() for m in _PATTERNS[kind].finditer(text))
        for start, end in matches:
            if kind not in _SEARCHES and not _valid(kind, text[start:end]):
                continue
            near = text[max(0, start - NEARBY): start] + "\n" + text[end: end + NEARBY]
            score = _START[kind] + _CHECKED.get(kind, 0) + 0.2 * bool(_CONTEXT[kind].search(near))
            if kind in CERTAIN or score >= MIN_SCORE:
                out.append((kind, start, end, min(1.0, round(score, 2))))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and its spans: an array of (kind, start, end, score), empty if there are none."""
    names = ("kind", "start", "end", "score")

    def run(part: pa.RecordBatch) -> dict:
        return {"doc_id": part["doc_id"], "spans": [[dict(zip(names, s, strict=True)) for s in find_spans(t)] for t in part["text"].to_pylist()]}

    return map_batches(texts(docs), run, "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>")


def redact(text: str) -> str:
    """Each span replaced by its kind in brackets; of overlapping spans the first one names the gap."""
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same table with personal data in `text` replaced; null texts stay null."""
    key = free_name(docs, "redacted")
    clean = F.pandas_udf(lambda s: s.map(redact, na_action="ignore"), "string")
    return docs.withColumn(key, clean("text")).withColumn("text", F.col(key)).drop(key)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the certain kinds per document, a digest of their spans, and all spans as text.

    Spans are written kind:start:end, by kind and start, joined by commas.
    """
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_personal_data(docs).select(
        "doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in CERTAIN],
        F.sha2(written(of(CERTAIN)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
