"""Personal data and credentials of fixed form against plain patterns, on
random texts and on very long strings."""

import random
import re

from tickloom.llm.pii import find_personal_data, passes_luhn
from tickloom.llm.secrets import find_secrets

n_digits = lambda text: sum(c in "0123456789" for c in text)


def card(text):
    digits = re.sub("[ -]", "", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: card(m[0])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m[0]) <= 15),
]
SECRET = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]
#: Pieces, made up for the tests, that often build or nearly build a match.
PIECES = {
    "personal": ["1", "42", "255", "256", "007", "4111 1111 1111 1111", "4111-1111", "+", "+4", "(", ")", ".", "..", "-", " ", "@", "a", "é", "x.y", "%", "@b.", "\n"],
    "secret": ["password", "Api_Key", "TOKEN", "secret", "=", ":", " ", "'", '"', "abc123", "AKIA", "ABCDEFGH12345678", "deadbeef01", "f", "G", "é", "/", "_", "\n"],
}


def random_texts(pieces, n=1500):
    draw = random.Random(11)
    return ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(n)]


def plain(text, forms):
    return sorted((k, m.start(), m.end()) for k, pattern, good in forms for m in re.finditer(pattern, text) if good(m))


def assert_same(found, texts, forms):
    rows = {r["doc_id"]: sorted((s["kind"], s["start"], s["end"]) for s in r["base_spans"]) for r in found.collect()}
    for i, text in enumerate(texts):
        assert rows[i] == plain(text, forms), text


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_personal_data_of_fixed_form(spark):
    texts = random_texts(PIECES["personal"])
    assert_same(find_personal_data(table(spark, texts)), texts, PERSONAL)


def test_credentials_of_fixed_form(spark):
    texts = random_texts(PIECES["secret"])
    assert_same(find_secrets(table(spark, texts)), texts, SECRET)


def test_very_long_numbers(spark):
    texts = ["1.2.3." + "0" * 5000, "1.2.3." + "0" * 5000 + "9", "1.2.3." + "9" * 5000, "+" + "1" * 100_000]
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base_spans"]] for r in find_personal_data(table(spark, texts)).collect()}
    assert rows == {0: [("ip", 0, 5006)], 1: [("ip", 0, 5007)], 2: [], 3: []}


def test_very_long_random_string(spark):
    value = "".join(random.Random(2).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=200_000))
    row = find_secrets(table(spark, [value])).first()
    assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == [("entropy", 0, 200_000)]
