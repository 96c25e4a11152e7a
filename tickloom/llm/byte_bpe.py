"""Byte-level BPE: texts to token ids and back, without loss.

The vocabulary is a file of byte strings with ranks.  The tokenizers library
works on characters, so every byte is written as one printable character;
decoding reverses that table and joins bytes before it reads characters,
because a token may end in the middle of one.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run in Python workers, which need not have the
# library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the published rank files of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at a time, and pieces remembered by one worker.
SLICE_CHARS = 1_000_000
KNOWN_PIECES = 250_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of base64 and number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that merging by lower ranks leaves of ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    limit = ranks[token]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
        if rank >= limit:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """The definition, as JSON, of a tokenizer that merges by ``ranks``
    within each match of ``pattern`` and knows no special tokens."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    table = byte_characters()
    chars = lambda token: "".join(table[b] for b in token)
    merges = [m for t in sorted(ranks, key=ranks.get) if (m := _last_merge(t, ranks))]
    tokenizer = Tokenizer(models.BPE(vocab={chars(t): r for t, r in ranks.items()}, merges=[(chars(a), chars(b)) for a, b in merges]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    With ``SPLIT_PATTERN`` no token crosses a single space that follows a
    visible character, so the ids of a text are those of its space-separated
    pieces in turn, and each distinct piece is merged once.  Texts in which a
    space follows other white space or that hold special strings, and all
    texts of tokenizers that split otherwise, are encoded whole.

    ``pack`` turns ids into what is kept of a piece, ``join`` adds that up.
    """

    #: A word with the space before it and the ASCII signs after it: two
    #: matches of the pattern at most, which go straight to the merges.
    WORD = re.compile(r"( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-/:-@\[-`{-~]*)")
    CROWDED = re.compile(r"\s ")

    def __init__(self, definition: str, by_piece: bool, pack: Callable, join: Callable):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_piece, self.pack, self.join = by_piece, pack, join
        self.known = _Remembered(lambda piece: self.piece(" " + piece))

    def whole(self, text: str):
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def piece(self, piece: str):
        word = self.WORD.fullmatch(piece)
        if word is None:
            return self.whole(piece)
        parts = [p.encode().decode("latin-1").translate(self.characters) for p in word.groups() if p]
        return self.pack([token.id for part in parts for token in self.model.tokenize(part)])

    def __call__(self, text: str):
        if not self.by_piece or self.CROWDED.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        first, *rest = text.split(" ")
        return self.join([self.piece(first), *map(self.known.__getitem__, rest)])


class _Remembered(dict):
    """What ``make`` gives for each key, made when first asked for."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


def slices(batches: Iterable[pa.RecordBatch], column: str, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows of ``batches`` in slices of about ``chars`` characters each, with
    the texts of ``column``, null as empty."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, value in enumerate(batch.column(column)):
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size >= chars or i == batch.num_rows - 1:
                yield batch.slice(start, len(texts)), texts
                start, size, texts = i + 1, 0, []


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    offsets: bool = False,
) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    With ``offsets`` there are also ``token_starts`` and ``token_ends``, the
    code points that each token covers; tokens that share a character both
    cover it.  Special strings in a text are ordinary text.  A null or empty
    text has no tokens.  Rows that repeat an id are encoded each; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_from_ranks(read_ranks(ranks_path), pattern))
    by_piece = pattern == SPLIT_PATTERN and not offsets

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value, by_piece, _pack_ids, b"".join)
        for rows, texts in slices(batches, "text"):
            if offsets:
                found = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
                packed = [_pack_ids(e.ids) for e in found]
                spans = [pa.array([[o[k] for o in e.offsets] for e in found], pa.list_(pa.int32())) for k in (0, 1)]
            else:
                packed, spans = [encoder(t) for t in texts], []
            counts = pa.array([len(p) // 4 for p in packed], pa.int64())
            names = ["doc_id", "n_tokens", "token_ids", "token_starts", "token_ends"][: 3 + len(spans)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), counts, pa.array(packed, pa.binary()), *spans], names=names)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    more = ", token_starts array<int>, token_ends array<int>" if offsets else ""
    return source.mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, token_ids binary{more}")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for.

    The bytes of all tokens are joined before anything reads characters, so
    characters split between tokens come back whole.  Null ids give null; an
    id that is not in the vocabulary stops the job.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_from_ranks(read_ranks(ranks_path)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        table = {char: byte for byte, char in enumerate(byte_characters())}
        token_bytes = {rank: bytes(table[c] for c in chars) for chars, rank in Tokenizer.from_str(shared.value).get_vocab().items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [
                    None if ids is None else b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                    for ids in rows.column("token_ids").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def document_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text
    that they decode to, to prove that a vocabulary loses nothing."""
    ranks_path = rank_file(tokenizer_dir)
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), ranks_path)
    return decode_documents(encoded, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
