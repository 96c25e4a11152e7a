"""Personal data in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers
have a fixed form and are always reported.  People also write numbers and
addresses in ways that no pattern settles: a local phone number looks like a
part number, an address may be spelled out.  For those, generous generators
propose candidates that may overlap; boosted trees judge each by its format
and by the words around it; and a threshold calibrated on examples that the
trees have not seen selects what is reported.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import boosting
from tickloom.llm.byte_bpe import slices
from tickloom.llm.spans import count_kind, listed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
#: Kinds of the judged candidates, listed after the fixed ones.
JUDGED = ("number", "spelled")
#: Share of the selected examples that must be personal when calibrating.
PRECISION = 0.98

# Every number of interest lies in a run of these characters that starts with
# a digit or a plus sign; each run is searched on its own.
_RUN = re.compile(r"[0-9+][\x20().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9]+(?:(?:\)[\x20.-]{0,2}|[\x20.-]{1,2})\(?[0-9]+)*")
_SPELLED = re.compile(r"[\w.+-]{2,40}\s?(?:\(at\)|\[at\]|\bat\b|@)\s?[\w-]{2,40}\s?(?:\(dot\)|\[dot\]|\bdot\b)\s?[A-Za-z]{2,10}\b", re.I)
_NEAR = re.compile(r"phone|tel\b|tél|mobile|call|fax|whatsapp|ssn|social|passport|iban|account|konto|contact|mail|write", re.I)
_FAR = re.compile(r"order|invoice|version|page|item|part|serial|price|total|isbn|model|score|population|code", re.I)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or "0") < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all data of fixed form, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for run in _RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        number, at = run[0], run.start()
        found += [(1, at + m.start(), at + m.end()) for m in _IP.finditer(number) if all(_is_byte(p) for p in m[0].split("."))]
        for m in _CARD.finditer(number):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, at + m.start(), at + m.end()))
        found += [(3, at + m.start(), at + m.end()) for m in _PHONE.finditer(number) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _with_brackets(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the bracket just outside it whose partner is inside."""
    inside = text[start:end]
    opened, closed = inside.count("("), inside.count(")")
    return start - (closed > opened and text[start - 1 : start] == "("), end + (opened > closed and text[end : end + 1] == ")")


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Spans that may be personal; they may overlap each other."""
    found = []
    for run in _RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in _NUMBER.finditer(run[0]):
            at = run.start() + m.start()
            groups = [(at + g.start(), at + g.end()) for g in re.finditer("[0-9]+", m[0])]
            if sum(end - start for start, end in groups) < 7:
                continue
            spans = {(groups[0][0], groups[-1][1])}
            # Numbers beside each other join; propose every few neighbouring groups.
            for i in range(len(groups)):
                for j in range(i + 2, min(i + 5, len(groups)) + 1):
                    if 7 <= sum(end - start for start, end in groups[i:j]) <= 15:
                        spans.add((groups[i][0], groups[j - 1][1]))
            found += [(0, *_with_brackets(text, *span)) for span in sorted(spans)]
    lower = text.lower()
    if "dot" in lower:
        found += [(1, m.start(), m.end()) for m in _SPELLED.finditer(text)]
    return found


def span_features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a candidate and what stands around it."""
    value, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 12]
    groups = [len(g) for g in re.findall("[0-9]+", value)] or [0]
    return [
        kind,
        len(value),
        sum(groups),
        len(groups),
        groups[0],
        groups[1] if len(groups) > 1 else 0,
        groups[-1],
        max(groups),
        value.count("-"),
        value.count("."),
        value.count(" "),
        value.count("("),
        bool(_NEAR.search(before)),
        bool(_FAR.search(before)),
        before[-1:].isalnum() or before[-1:] in ("#", "$", "€", "/", "_", "-", "."),
        after[:1].isalnum() or after[:1] in ("%", "/", "_", "-"),
        value[:2] in ("19", "20") and groups[0] == 4,
        "(at)" in value.lower() or "[at]" in value.lower(),
    ]


def _examples(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in made-up phrases."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    digits = lambda size: "".join(map(str, rng.integers(0, 10, size)))
    word = lambda: "".join(pick("abcdefghiklmnoprstuvw") for _ in range(rng.integers(3, 9)))
    x, y = [], []
    for _ in range(n):
        d = digits
        personal = {
            "phone": lambda: pick([f"{d(3)}-{d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"0{d(2)} {d(3)} {d(2)} {d(2)}", f"0{d(3)} {d(6)}"]),
            "social": lambda: f"{d(3)}-{d(2)}-{d(4)}",
            "mail": lambda: pick(["{0} (at) {1} (dot) com", "{0} [at] {1} [dot] org", "{0} at {1} dot net"]).format(word(), word()),
        }
        other = {
            "order": lambda: d(rng.integers(7, 15)),
            "version": lambda: f"{d(2)}.{d(3)}.{d(4)}",
            "in": lambda: f"20{d(2)}-0{rng.integers(1, 9)}-{rng.integers(10, 28)}",
            "total": lambda: f"{d(3)} {d(3)} {d(3)}",
            "stood": lambda: f"{word()} at the dot on",
            word(): lambda: pick([d(rng.integers(7, 20)), f"{d(4)} {d(4)} {d(4)} {d(4)}", f"{d(2)}-{d(8)}"]),
        }
        label = int(rng.random() < 0.5)
        name, make = pick(list((personal if label else other).items()))
        lead = pick([name, name + ":", word(), "call" if label else "page"])
        text, value = f"{word()} {word()} {lead} ", make()
        values = [value, make()] if name == "phone" and rng.random() < 0.5 else [value]
        whole = f"{text}{' '.join(values)} {word()} {word()}."
        kind = int(not any(c.isdigit() for c in value))
        spans = [(kind, start := whole.index(v, len(text)), start + len(v)) for v in values]
        # Parts of a phone number and parts of two are candidates, but not personal.
        parts = [c for c in candidates(whole) if c not in spans] if name == "phone" else []
        x += [span_features(whole, *c) for c in spans + parts]
        y += [label] * len(spans) + [0] * len(parts)
    return np.array(x, dtype=np.float32), np.array(y)


@lru_cache(maxsize=1)
def candidate_model() -> tuple[boosting.Trees, float]:
    """The trees and the score from which ``PRECISION`` of unseen examples
    are personal."""
    x, y = _examples(6000, seed=1)
    unseen_x, unseen_y = _examples(3000, seed=2)
    trees = boosting.calibrated(boosting.fit_trees(x, y, n_trees=60), unseen_x, unseen_y)
    scores = trees.probability(unseen_x)
    order = np.argsort(-scores, kind="stable")
    precise = np.cumsum(unseen_y[order]) / np.arange(1, len(order) + 1) >= PRECISION
    return trees, float(max(0.5, scores[order[np.flatnonzero(precise)[-1]]])) if precise.any() else 1.0


def _selected(texts: list[str], fixed: list[list], trees: boosting.Trees, least: float) -> list[list[tuple[int, int, int]]]:
    """Per text, the best candidates that overlap neither each other nor
    data of fixed form."""
    where = [(i, c) for i, t in enumerate(texts) for c in candidates(t)]
    scores = trees.probability(np.array([span_features(texts[i], *c) for i, c in where], dtype=np.float32)) if where else []
    by_text: dict[int, list] = {}
    for (i, c), score in zip(where, scores):
        if score >= least:
            by_text.setdefault(i, []).append((-score, c))
    chosen: list[list] = [[] for _ in texts]
    for i, scored in by_text.items():
        taken = np.zeros(len(texts[i]) + 1, dtype=bool)
        for _, start, end in fixed[i]:
            taken[start:end] = True
        for _, (kind, start, end) in sorted(scored):
            if not taken[start:end].any():
                taken[start:end] = True
                chosen[i].append((kind, start, end))
    return [sorted(c) for c in chosen]


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; spans that
    overlap become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", redact: bool = False) -> DataFrame:
    """One row per document: ``doc_id, base_spans, spans`` and, with
    ``redact``, ``redacted``, the text with all spans replaced.

    Spans are ``(kind, start, end)`` in code points, end exclusive, ordered
    by kind and start.  ``base_spans`` holds the data of fixed form and
    ``spans`` also the candidates that the model selects.  A null text counts
    as empty and has no spans.  Rows that repeat an id are searched each;
    other columns are not read.
    """
    trees, least = candidate_model()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def named(spans, kinds):
            return [{"kind": kinds[k], "start": s, "end": e} for k, s, e in spans]

        for rows, texts in slices(batches, "text"):
            fixed = [fixed_spans(t) for t in texts]
            base = [named(f, KINDS) for f in fixed]
            every = [b + named(s, JUDGED) for b, s in zip(base, _selected(texts, fixed, trees, least))]
            columns = [rows.column("doc_id"), pa.array(base, span_type), pa.array(every, span_type)]
            if redact:
                columns.append(pa.array([redacted(t, [tuple(s.values()) for s in spans]) for t, spans in zip(texts, every)]))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base_spans", "spans", "redacted"][: len(columns)])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:int,end:int>>"
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(search, f"doc_id {kind}, base_spans {spans}, spans {spans}" + (", redacted string" if redact else ""))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much personal data of each fixed form it holds and
    the places of all that is found."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [count_kind("base_spans", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
