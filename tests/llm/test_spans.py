"""Secrets and personal data: fixed forms against their patterns, and what the methods add.

All names, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import os
import base64
import random
import re
import string
import time

import numpy as np
import pytest

from quillcast.llm.personal_data import candidates, estimate_labels, find_personal_data, fixed_forms
from quillcast.llm.secret_scan import find_secrets, secrets_in

PIECES = [*"aZ09._%+-@ :=()\n\"'", "AKIA", "token", "Secret=", "api_key: ", "a@b.co", "10.0.0.1", "4111 1111 1111 1111", "+1 (286) 555-5136", "deadbeef" * 3, "ſ", "K"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _texts(n: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices(PIECES, k=draw.randint(1, 60))) for _ in range(n)]


def _luhn(digits: str) -> bool:
    numbers = [int(d) for d in digits[::-1]]
    return sum(numbers[::2] + [sum(divmod(2 * d, 10)) for d in numbers[1::2]]) % 10 == 0


def _digits(m: re.Match) -> str:
    return re.sub("[^0-9]", "", m[0])


def test_fixed_forms_of_personal_data_match_their_patterns():
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
    }
    for text in _texts(3000):
        expected = {(k, *m.span()) for k, (p, ok) in forms.items() for m in re.finditer(p, text) if ok(m)}
        assert set(fixed_forms(text)) == expected


def test_fixed_forms_of_secrets_match_their_patterns(ranks):
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    forms = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for text in _texts(3000):
        expected = {(k, *m.span()) for k, (p, ok) in forms.items() for m in re.finditer(p, text) if ok(m)}
        assert {s for s in secrets_in(text, ranks) if s[0] != "random"} == expected


def test_random_strings_are_found_by_their_tokens(ranks):
    key = "xK9vQ2mZr7LpWc4TnB8sYd3F"
    found = secrets_in(f"use {key} for it", ranks)
    assert found == [("random", 4, 4 + len(key))]
    assert secrets_in(f"see?id={key}&x", ranks) == [("random", 7, 7 + len(key))]
    for harmless in ("internationalization", "readTheWholeConfigurationFile", "5D41402ABC4B2A76B9719D911017C592", "123E4567-E89B-12D3-A456-426614174000", "path/to/some/long/module_name2"):
        assert secrets_in(harmless, ranks) == []


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters + string.digits + "+/"])
@pytest.mark.parametrize("before, after", [("", ""), ("com/services/deployments/production/", ""), ("backup-of-", "_configuration/settings")])
def test_random_strings_are_found_in_one_case_and_among_words(ranks, letters, before, after):
    # Invented keys.
    draw = random.Random(7)
    keys = ["".join(draw.choices(letters, k=32)) for _ in range(200)]
    hits = 0
    for key in keys:
        spans = secrets_in(f"see {before}{key}{after} there", ranks)
        hits += any(min(end, 4 + len(before + key)) - max(start, 4 + len(before)) >= 20 for _, start, end in spans)
    assert hits >= 180


def test_identifiers_among_words_are_no_secrets(ranks):
    for harmless in (
        "objects/123E4567-E89B-12D3-A456-426614174000/configuration", "blobs/5D41402ABC4B2A76B9719D911017C592/readme",
        "to-be-or-in-it-is-to-be-or-in-it", "INTERNATIONALIZATION", "Rechtsschutzversicherungsgesellschaften", "2024-01-02/reports/summary_of_the_year",
    ):
        assert secrets_in(harmless, ranks) == []


def test_known_digests_and_identifiers_are_no_secrets(ranks):
    # Made-up digests, fingerprints and identifiers.
    draw = random.Random(12)

    def digest(size: int) -> str:
        return base64.b64encode(draw.randbytes(size)).decode()

    base32 = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"
    for _ in range(100):
        for known in (
            f'"integrity": "sha512-{digest(64)}",', f"sha256-{digest(32)}", f"sha384-{digest(48)}", f"SHA256:{digest(32)[:43]} user@host",
            "01" + "".join(draw.choices(base32, k=24)), f"id=01{''.join(draw.choices(base32, k=24))}&x",
        ):
            assert secrets_in(known, ranks) == [], known
        key = digest(32)
        assert [s[0] for s in secrets_in(f"value {key} of sha512", ranks)] == ["random"], key
    for name in ("_SCALAR_PANDAS_ITER_UDF", "MAX_RESULT_SIZE_EXCEEDED_ERROR", "SQL_GROUPED_MAP_PANDAS_UDF_WITH_STATE"):
        assert secrets_in(f"if kind == {name}:", ranks) == []


def test_odd_rows_of_secrets(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, None, "x"), (2, "", "x"), (3, "ä token=abcdef", "x"), (3, "ä token=abcdef", "x"), (4, "word " * 50_000 + "token=abcdef", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = find_secrets(docs, vocabulary).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.secrets] for r in found] == [[], [], *[[("assign", 2, 14)]] * 2, [("assign", 250_000, 250_012)]]
    assert find_secrets(docs.limit(0), vocabulary).count() == 0


def test_labelers_are_weighed_by_how_they_agree():
    # Two labelers that agree with the truth nine times in ten, and one that says yes at random.
    draw = np.random.default_rng(0)
    truth = draw.random(5000) < 0.4
    votes = np.column_stack([np.where(draw.random(5000) < 0.9, truth, ~truth), np.where(draw.random(5000) < 0.9, truth, ~truth), draw.random(5000) < 0.5])
    patterns, place, counts = np.unique(np.where(votes, 1, 2), axis=0, return_inverse=True, return_counts=True)
    guess = estimate_labels(patterns, counts)[place.ravel()] > 0.5
    assert (guess == truth).mean() > 0.85


NAMES = ["Hans Müller", "José García", "Carmen Núñez", "Karl von Stein", "Jean-Pierre Lefèvre", "John F. Kessler", "Anna Maria de la Cruz", "Giulia Rossi", "Łukasz Żak", "J. R. O'Hara"]


@pytest.mark.parametrize("name", NAMES)
def test_names_of_many_forms_are_candidates(name):
    for before, after in (("", ""), ("gestern kam ", " an"), ("Contact ", ", please"), ("Herr ", " Tel. 5"), ("x\n", "\n")):
        text = before + name + after
        assert [text[s:e] for kind, s, e, *_ in candidates(text) if kind == "name"] == [name]


def test_long_rows_of_initials_take_no_longer_than_other_text():
    began = time.process_time()
    assert candidates("A. " * 24 + "x") == []
    text = "A. B.-C. D.E. " * 20_000 + "Smith left"
    assert [(s, text[e - 5 : e]) for _, s, e, *_ in candidates(text)] == [(0, "Smith")]
    assert time.process_time() - began < 10


def test_names_are_told_from_other_capitalised_words(spark):
    things = ["Die Regierung Baden liest Alte Zeitung", "Released under the Apache License", "Und Und Und Und", "Der Wald Weg ist lang"]
    texts = [f"{things[i % 4]} {i}" for i in range(400)] + [f"we met {n} there" for n in NAMES[:7]] * 5 + [f"please contact {n} there" for n in NAMES] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.personal] for r in find_personal_data(docs).collect()}
    assert [found[i] for i in range(400)] == [[]] * 400
    assert [found[i] for i in range(400, 435)] == [[n] for n in NAMES[:7]] * 5
    assert [found[i] for i in range(435, 465)] == [[n] for n in NAMES] * 3


def test_learned_personal_data_and_odd_rows(spark):
    people = [f"Please call Maria Keller at (286) 555-{1000 + i} today. Mail m{i}@mail.example" for i in range(40)]
    things = [f"See order {1234567 + i} and page 3" for i in range(40)]
    rows = [*enumerate(people + things), (98, None), (99, ""), (100, people[0]), (100, people[0]), (101, "word " * 50_000 + people[1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, personal string")
    found: dict = {}
    for r in find_personal_data(docs).collect():
        found.setdefault(r.doc_id, []).append([(s.kind, s.start, s.end) for s in r.personal])
    texts = dict(rows)

    def told(i: int) -> list:
        return [(k, texts[i][a:b]) for k, a, b in found[i][0]]

    assert told(3) == [("name", "Maria Keller"), ("number", "(286) 555-1003"), ("email", "m3@mail.example")]
    assert told(60) == told(98) == told(99) == []
    assert found[100] == [found[0][0]] * 2
    assert told(101) == told(1)
    assert find_personal_data(docs.limit(0)).count() == 0
    assert candidates(None) == []
