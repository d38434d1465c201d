"""Finds personal data in texts by weak supervision.

Addresses, card and phone numbers of a fixed form are always reported. Other numbers and names are
candidates: small labelers vote on each by its form, by word lists and by the words before it.
Expectation-maximisation estimates from all votes how reliable each labeler is, and a logistic
classifier learns from the resulting labels which candidates to report.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.llm.spans import Covered, in_text_order
from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Kinds of a fixed form, and the kinds that the classifier decides on.
FORMS, LEARNED = ("email", "ip", "card", "phone"), ("number", "name")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Searches are several times faster for patterns that begin with a character than with a condition on
# the one before it, so such conditions stand after the first character.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(
    r"[(0-9](?<![\w+.,$#/-][(0-9])(?:(?:(?<=\()[0-9]{2,4}|(?<=[0-9])[0-9]{1,3})\)?(?:[\x20.-]{1,2}[0-9]{2,5}){1,4}|(?<=[0-9])[0-9]{6,11})(?![\w%/-])"
)

#: Frequent given names, without accents.
GIVEN_NAMES = frozenset(
    "Alejandro Alexander Alice Amanda Amelie Ana Andrea Andreas Andrew Angela Anja Anna Anne Anthony Antoine Antonio Barbara Beatriz Bernard "
    "Bernd Birgit Brian Camille Carlos Carmen Carol Caroline Catherine Charles Christian Christina Christine Christoph Christopher Claire "
    "Claudia Cristina Daniel David Deborah Diego Dieter Donald Dorothy Eduardo Edward Elena Elizabeth Emily Emma Enrique Eric Eva Felix "
    "Fernando Francisco Francois Frank Franz Gabriel George Gerard Giovanni Giulia Guillaume Hannah Hans Heike Heinz Helen Helga Henri "
    "Isabel Isabelle Jacques James Jan Jason Javier Jean Jeffrey Jennifer Jessica Joachim Joan Johannes John Jonathan Jorge Jose Josef "
    "Joseph Juan Juergen Julia Julien Jurgen Karen Karin Karl Katharina Kenneth Kevin Klaus Lars Laura Laurent Linda Lisa Lucia Luis Lukas "
    "Manuel Manuela Marco Margaret Maria Marie Martin Martina Mary Matthew Matthias Melissa Michael Michel Michelle Miguel Monika Monique "
    "Nancy Nathalie Nicolas Nicole Olivier Pablo Pamela Pascal Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rafael Ralf Raquel "
    "Rebecca Renate Richard Robert Robin Ronald Rosa Ruth Sabine Sandra Sarah Scott Sebastian Sergio Sharon Simon Sofia Sophie Stefan "
    "Stefanie Stephanie Stephen Steven Susan Susanne Sylvie Teresa Thomas Timothy Ursula Ute Uwe Valerie Veronique Werner William Wolfgang".split()
)
_CONTACT = re.compile(r"(?i)(?<!\w)(phone|tel|telefon|call|mobile|cell|fax|contact|ssn|social security|passport|patient|mr|mrs|ms|dr|name|born)(?!\w)")
_THING = re.compile(r"(?i)(?<!\w)(order|invoice|version|isbn|item|page|part|serial|total|price|row|chapter|figure)(?!\w)")
_TITLE = re.compile(r"(?i)(?<!\w)(herr|herrn|frau|monsieur|madame|mme|señor|señora|sr|sra|prof|dear|liebe|lieber|cher|chère|querido|querida)(?!\w)")
_NATIONAL_FORM = re.compile(r"\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")

_LETTERS = [chr(c) for c in range(0x2000) if chr(c).isalpha()]
_UPPER = "[" + "".join(c for c in _LETTERS if c.isupper()) + "]"
_LOWER = "[" + "".join(c for c in _LETTERS if c.islower()) + "\u0300-\u036f]"  # with combining accents
_PART = rf"(?:{_UPPER}['’])?(?:{_UPPER}{_LOWER}++)++"
_WORD = rf"{_PART}(?:-{_PART})*+"
_INITIALS = rf"{_UPPER}\.(?:-?{_UPPER}\.)*+"  # those after a space count as further ones, so there is one way to read a row of them
_PARTICLE = r"(?:von|vom|van|zu|zum|zur|der|den|de|del|della|des|di|da|do|dos|du|la|las|le|los|ten|ter|af|al|el|bin|ibn|y|e)\x20|d['’]"
#: A given name or initials, further ones, particles and a family name. Initials without a name match as ``none``, all at once.
_NAME = re.compile(
    rf"{_UPPER}(?<![\w'’-]{_UPPER})(?:"
    rf"(?:(?:['’]{_UPPER})?{_LOWER}++(?:{_UPPER}{_LOWER}++)*+(?:-{_PART})*+|\.(?:-?{_UPPER}\.)*+)"
    rf"(?:\x20(?:{_INITIALS}|(?:{'|'.join(sorted(GIVEN_NAMES))})(?!\w)))*\x20(?:{_PARTICLE}){{0,3}}{_WORD}(?!\w)"
    rf"|(?P<none>\.(?:[\x20-]?{_UPPER}\.)*+))"
)

#: Labelers by their place in a vote; each says 1 (personal), 0 (nothing) or 2 (not personal).
LABELERS = ("form", "word list", "context")
#: Features of the final classifier by bit.
FEATURES = ("is a name", "has separators", "has ten digits or more", "national form", "listed given name", "contact word before", "thing word before")


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses. Found from their ``@``, so that long words cost no more than short ones."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, last))
            at = text.find("@", last)
        else:
            at = text.find("@", at + 1)
    return found


def _passes_luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return sum(numbers[::2] + [x * 2 - 9 * (x > 4) for x in numbers[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed forms, leftmost and non-overlapping within a kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _is_listed(name: str) -> bool:
    """Whether a name starts with a frequent given name, with or without its accents."""
    first = re.split(r"[\x20-]", name, maxsplit=1)[0]
    return "".join(c for c in unicodedata.normalize("NFD", first) if not unicodedata.combining(c)) in GIVEN_NAMES


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Spans of capitalised words that have the form of a name, whoever's it is."""
    at = 0
    while m := _NAME.search(text, at):
        if m["none"]:
            at = m.end()
            continue
        first, space, _ = m[0].partition(" ")
        second = m.start() + len(first) + len(space)
        # The first word may only open the sentence or address whoever is named after it.
        opens = any(p.fullmatch(first) for p in (_CONTACT, _THING, _TITLE)) or (not _is_listed(first) and _is_listed(text[second : m.end()]))
        if opens and (later := _NAME.match(text, second)):
            m = later
        elif opens and not _is_listed(text[second : m.end()]):
            at = second
            continue
        yield m.span()
        at = m.end()


def candidates(text: str | None) -> list[tuple[str, int, int, int, int]]:
    """All spans of a text with the labelers' votes (two bits each) and the classifier's features."""
    if not text:
        return []
    fixed = fixed_forms(text)
    spans, covered = list(fixed), Covered(fixed)
    spans += [("number", *m.span()) for m in _NUMBER.finditer(text) if len(_digits(m[0])) >= 7 and not covered(*m.span())]
    spans += [("name", *span) for span in _names(text) if not covered(*span)]
    out = []
    for kind, start, end in spans:
        value = text[start:end]
        listed = kind == "name" and _is_listed(value)
        # Of words that are no known name, only those right after a title or the like are taken to be in its context.
        near = max(0, start - (8 if kind == "name" and not listed else 24))
        contact = bool(_CONTACT.search(text, near, start)) or (kind == "name" and bool(_TITLE.search(text, near, start)))
        thing = bool(_THING.search(text, max(0, start - 24), start))
        national = bool(_NATIONAL_FORM.fullmatch(value))
        separated = not value.isalnum()
        form = 1 if kind in FORMS or national else 2 if kind == "number" and not separated else 0
        words = 1 if listed else 2 if kind == "name" else 0
        context = 1 if contact and not thing else 2 if thing and not contact else 0
        bits = (kind == "name", separated, len(_digits(value)) >= 10, national or kind in FORMS, listed, contact, thing)
        out.append((kind, start, end, form | words << 2 | context << 4, sum(b << i for i, b in enumerate(bits))))
    return in_text_order(out, (*FORMS, *LEARNED))


def estimate_labels(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that the candidates of each vote pattern are personal data.

    ``votes`` has a row for each pattern and a column for each labeler; ``counts`` says how many
    candidates voted so. Labelers err independently of each other, each at its own rates, which
    expectation-maximisation fits starting from the balance of votes.
    """
    balance = (votes == 1).sum(axis=1) - (votes == 2).sum(axis=1)
    truth = 1 / (1 + np.exp(-1.5 * balance))
    said = votes[:, :, None] == np.arange(3)
    for _ in range(steps):
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1))
        for sign, weight in ((1, counts * truth), (-1, counts * (1 - truth))):
            rates = np.einsum("p,plv->lv", weight, said) + 1
            rates /= rates.sum(axis=1, keepdims=True)
            odds = odds + sign * np.einsum("plv,lv->p", said, np.log(rates))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def fit_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic model for 0/1 ``features``; the first is the intercept."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - weights
        weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    return weights


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spans of personal data by row: returns ``doc_id`` and ``personal``, an array of (kind, start, end).

    Kinds ``email``, ``ip``, ``card`` and ``phone`` follow fixed forms. ``number`` (telephone and
    identity numbers in other forms) and ``name`` are reported where the classifier gives
    ``threshold`` or more. Votes are counted over all documents; what the driver gets is one row for
    each pattern of votes and features, 2 ** 13 at most. Null and empty texts have no spans.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,votes:int,features:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "votes", "features")
        return pd.Series([[dict(zip(names, c, strict=True)) for c in candidates(t)] for t in texts], dtype=object)

    scanned = stored(docs.select("doc_id", scan("text").alias("found")), "personal-data-candidates")
    patterns = scanned.select(F.explode("found").alias("c")).groupBy("c.votes", "c.features").count().toPandas()
    accepted: list[int] = []
    if len(patterns):
        counts = patterns["count"].to_numpy(dtype=float)
        votes = patterns["votes"].to_numpy()[:, None] >> np.arange(0, 2 * len(LABELERS), 2) & 3
        features = patterns["features"].to_numpy()[:, None] >> np.arange(len(FEATURES)) & 1
        # Capitalised words that no labeler takes for a name outnumber all else; rates fitted to them would say nothing of names.
        judged = (features[:, 0] == 0) | (votes == 1).any(axis=1)
        truth = np.zeros(len(patterns))
        truth[judged] = estimate_labels(votes[judged], counts[judged])
        # Together they weigh no more in the classifier than all others do.
        weight = np.where(judged, counts, counts * min(1, counts[judged].sum() / max(1, counts[~judged].sum())))
        weights = fit_classifier(features, truth, weight)
        likely = weights[0] + features @ weights[1:] >= np.log(threshold / (1 - threshold))
        accepted = sorted({int(f) for f in patterns["features"][likely]})
    reported = F.filter("found", lambda c: c["kind"].isin(*FORMS) | c["features"].isin(accepted))
    span = F.transform(reported, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return scanned.select("doc_id", span.alias("personal"))
