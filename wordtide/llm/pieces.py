"""Exact encoding and decoding with merge-type (BPE) piece models.

Merging joins the neighbours whose joined text has the best score, leftmost
first, until nothing can be joined.  Its result can be recognised without
merging the whole text: it is the only row of pieces in which merging any two
neighbours on their own gives back these two.  So a text is read from left to
right, taking the longest piece that an Aho-Corasick automaton finds at each
place.  A piece that doesn't go with the one before it gives way to a shorter
one; where none is left, the place is marked in a bitfield and the piece
before it is tried anew.  The work grows in proportion to the length of the
text, also for long texts without a space.

A text is first cut where no piece of the model can span: in front of white
space, and around characters that occur in no longer piece.  The parts repeat
a lot and are remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from wordtide.llm.batches import schema_with
from wordtide.session import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
ROWS_AT_ONCE = 500

# a byte that is no valid UTF-8 decodes to one replacement character of its own
codecs.register_error("wordtide-each-byte", lambda error: ("�", error.start + 1))


class _Remembered(dict):
    """Results of a function by text, up to a fixed number of short texts."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, text):
        result = self.function(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = result
        return result


@dataclass
class PieceModel:
    """Pieces of a model file in the order of their ids, with scores and types."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    encoder: PieceEncoder | None = field(default=None, repr=False)

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a model of the sentencepiece library: merge type, byte fallback, no normalisation."""
        spec = model_format.ModelProto()
        with open(path, "rb") as file:
            spec.ParseFromString(file.read())
        kinds, rules = model_format.ModelProto.SentencePiece, spec.normalizer_spec
        supported = (
            spec.trainer_spec.model_type == model_format.TrainerSpec.BPE
            and spec.trainer_spec.byte_fallback
            and rules.add_dummy_prefix
            and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix)
            and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)
        )
        if not supported:
            raise ValueError(f"{path} is not a merge-type model with byte fallback and unchanged text")
        return cls([p.piece for p in spec.pieces], [p.score for p in spec.pieces], [p.type for p in spec.pieces])

    def ready(self) -> PieceEncoder:
        """The encoder of this model, built once in each process."""
        if self.encoder is None:
            self.encoder = PieceEncoder(self)
        return self.encoder


class PieceEncoder:
    def __init__(self, model: PieceModel):
        kinds = model_format.ModelProto.SentencePiece
        listed = list(enumerate(zip(model.pieces, model.scores, model.types, strict=True)))
        self.scores = {piece: score for _, (piece, score, kind) in listed if kind == kinds.NORMAL}
        self.ids = {piece: number for number, (piece, _, kind) in listed if kind == kinds.NORMAL}
        byte_ids = {int(piece[1:-1], 16): number for number, (piece, _, kind) in listed if kind == kinds.BYTE}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.surface = [piece.replace(SPACE, " ").encode() if kind == kinds.NORMAL else b"" for _, (piece, _, kind) in listed]
        for byte, number in byte_ids.items():
            self.surface[number] = bytes([byte])
        self.unknown = model.types.index(kinds.UNKNOWN)
        self.surface[self.unknown] = " ⁇ ".encode()

        # the automaton reads backwards, so that its matches end where a piece begins
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece[::-1], len(piece))
        self.automaton.make_automaton()
        joined = "".join(sorted({c for piece in self.scores if len(piece) > 1 for c in piece} - {SPACE}))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("pieces that go on after a space are not supported")
        self.parts = re.compile(f"{SPACE}*[{re.escape(joined)}]+|{SPACE}+|.", re.DOTALL)
        self.go_together = _Remembered(self._go_together)
        self.known = _Remembered(lambda part: np.array(self._ids(part), dtype="<i4").tobytes())

    def merge(self, text: str) -> list[str]:
        """Plain merging, for short texts."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _go_together(self, pair: tuple[str, str]) -> bool:
        return self.merge(pair[0] + pair[1]) == [piece for piece in pair if piece]

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose white space is already marked, as merging gives them."""
        longest = bytearray(b"\1") * len(text)
        for end, length in self.automaton.iter(text[::-1]):
            start = len(text) - 1 - end
            longest[start] = max(longest[start], length)
        failed = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        at, length = 0, longest[0]
        while at < len(text):
            piece, end = text[at : at + length], at + length
            dead = failed[end >> 3] >> (end & 7) & 1
            if not dead and self.go_together[pieces[-1] if pieces else "", piece]:
                pieces.append(piece)
                at = end
                length = longest[at] if at < len(text) else 0
            elif length > 1:
                length -= 1
                while length > 1 and text[at : at + length] not in self.scores:
                    length -= 1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                length = len(pieces.pop())
                at -= length
        return pieces

    def _ids(self, part: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(part):
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; an empty text has none."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.parts.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "wordtide-each-byte")
        return text[1:] if text.startswith(" ") and ids[0] != self.unknown else text


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Add the ``ids`` of every whole text and, with ``decode``, the ``decoded`` text.

    ``model_path`` is a model file of the sentencepiece library; no begin or end
    ids are added.  A null or empty text has no ids and decodes to an empty text.
    Columns of ``df`` with one of these two names are replaced; the column ``text`` must not be one of them.
    """
    shared = df.sparkSession.sparkContext.broadcast(PieceModel.read(model_path))
    new = {"ids": "array<int>"} | ({"decoded": "string"} if decode else {})
    rest = df.drop(*new)
    names = [*rest.columns, *new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.ready()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
                found = [encoder.encode(t or "") for t in texts]
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
                ids = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
                columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)]
                if decode:
                    columns.append(pa.array([encoder.decode(np.frombuffer(i, dtype="<i4").tolist()) for i in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rest.mapInArrow(encode, schema_with(rest, **new))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; returns the number of ids and checksums of ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(documents, path, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
