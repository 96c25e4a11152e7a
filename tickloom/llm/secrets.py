"""Credentials in texts.

Three kinds have a fixed form: values assigned to names such as ``password``,
access key ids, and long runs of hexadecimal digits.  Random strings without
such a form are found by their entropy: a window slides over each long
string of key characters, and the counts of the characters in it are kept up
to date as one enters and one leaves.  Hexadecimal strings have 16 symbols
and others 64, so each class has its own threshold.  Strings on the allow
list - placeholders, names in words, plain numbers - are not reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.spans import count_kind, listed

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: pattern, group whose length counts, least length
FORMS = {"assign": (ASSIGN, 2, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
#: An equals sign ends a string as padding; elsewhere it parts name and value.
KEY_STRING = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Words before a value that is long enough to be a key itself.
NAME = r"^(?:(?:[A-Z]++|[a-z]++)[/_-])++(?=.{20})"
WINDOW = 20
#: Bits a character that a window must reach; at most log2(20) = 4.32.
HEX_BITS, KEY_BITS = 3.0, 3.7
PLACEHOLDER = r"(?i)example|sample|placeholder|dummy|xxxx|0000|1234567|abcdef|^[0-9]+$"
#: Names in words: capitals only begin words or fill them, unlike in random
#: letters.  Up to four digits may follow.
WORDS = (
    r"^(?:[+/_=-]++|[A-Z]*+[a-z]{3,}+|[A-Z]++(?![a-z])|(?<![A-Za-z])[a-z]++"
    r"|[A-Z][a-z]{2}(?![a-z])|(?:As|At|By|Id|If|In|Is|Of|On|Or|To|Up)(?![a-z]))++[0-9]{0,4}$"
)
SPAN = "array<struct<start:int,kind_order:int,kind:string,end:int,value:string>>"


def _matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches of ``pattern``, those too short left out.

    Splitting at the pattern gives what lies between the matches, and the
    lengths of both give the code points where each begins.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(
        hits.alias("hit"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("gap")
    )

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["hit"])
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"), item["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(zipped, empty, step, lambda state: state["spans"])
    return F.when(F.size(hits) > 0, F.filter(spans, lambda s: F.length(s["value"]) >= least)).otherwise(F.array().cast(SPAN))


def window_bits(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window``
    characters in a row of an ASCII string; for shorter strings 0.

    The entropy follows from the sum of n log n over the counts n of the
    characters.  The counts of the window are kept, and a character that
    enters or leaves changes one of them by one, so that the work grows with
    the length of the string.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))

    def moved(state: Column, entering: Column, leaving: Column) -> Column:
        n_in, n_out = state["counts"][entering], state["counts"][leaving]
        total = state["total"] + weights[n_in + 1] - weights[n_in] + weights[n_out - 1] - weights[n_out]
        counts = F.transform(state["counts"], lambda n, code: F.when(code == entering, n + 1).when(code == leaving, n - 1).otherwise(n))
        return F.struct(counts.alias("counts"), total.alias("total"), F.least(state["least"], total).alias("least"))

    def step(state: Column, pair: Column) -> Column:
        return F.when(pair["entering"] == pair["leaving"], state).otherwise(moved(state, pair["entering"], pair["leaving"]))

    def lowest(codes: Column) -> Column:
        """The lowest sum of n log n of any window."""
        first = F.slice(codes, 1, window)
        counts = F.transform(F.sequence(F.lit(0), F.lit(127)), lambda code: F.size(F.filter(first, lambda c: c == code)))
        total = F.aggregate(counts, F.lit(0.0), lambda sum_, n: sum_ + weights[n])
        pairs = F.arrays_zip(F.slice(codes, window + 1, F.size(codes)).alias("entering"), F.slice(codes, 1, F.size(codes) - window).alias("leaving"))
        return F.aggregate(pairs, F.struct(counts.alias("counts"), total.alias("total"), total.alias("least")), step, lambda s: s["least"])

    # A one-element array names the codes, so that they are read only once.
    least = F.transform(F.array(codes), lowest)[0]
    return F.when(F.length(value) >= window, F.log2(F.lit(float(window))) - least / window).otherwise(F.lit(0.0))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, base_spans, spans``.

    Both are arrays of ``(start, kind, end, value)`` in order of start, in
    code points, end exclusive.  ``base_spans`` holds the strings of fixed
    form; ``spans`` holds them and the random strings (kind ``entropy``) that
    overlap none of them.  A null text counts as empty and has no spans.
    Rows that repeat an id are searched each; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sort_array(F.concat(*[_matches(text, k, i, *form) for i, (k, form) in enumerate(FORMS.items())])).alias("base_spans"),
        _matches(text, "entropy", len(FORMS), KEY_STRING, 0, WINDOW).alias("candidates"),
    )

    def random(s: Column) -> Column:
        overlaps = F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        least = F.when(s["value"].rlike("^[0-9a-fA-F]+$"), F.lit(HEX_BITS)).otherwise(F.lit(KEY_BITS))
        allowed = F.regexp_replace(s["value"], NAME, "").rlike(PLACEHOLDER) | s["value"].rlike(WORDS)
        return ~allowed & ~overlaps & (window_bits(s["value"]) >= least)

    return found.select("doc_id", "base_spans", F.sort_array(F.concat("base_spans", F.filter("candidates", random))).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of credentials of each fixed form and the
    places of all suspicious strings."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [count_kind("base_spans", kind).alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
