"""BPE encoding and decoding with a compiled lexicon of frequent words.

Words that hold at least ``MIN_SHARE`` of all words of the corpus are merged
once and compiled into a minimal acyclic transducer: words with equal endings
share states, and the outputs along a word's path add up to its place in a
table of token ids.  Executors map the compiled file into memory, so the
Python workers of a machine share one copy.  Every other word is merged by the
rules of the vocabulary, so the result is exact for any text.

A word is a run of characters other than white space.  Normalising and splitting never look
across white space, which makes the ids of a text the ids of its words in order.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.batches import schema_with
from wordtide.session import read_table

VOCABULARY = "word_bpe_49k.json"
MIN_SHARE = 1 / 200_000
LONGEST_LEXICON_WORD = 64
CACHED_WORDS = 400_000
ROWS_AT_ONCE = 500

# white space by Unicode; Python's str.split also cuts at four control characters
_WORD = regex.compile(r"[^\p{White_Space}]+")
_NOT_UNICODE_SPACE = re.compile("[\x1c-\x1f]")


class Lexicon:
    """A minimal acyclic transducer from words (bytes) to lists of token ids, in one flat array.

    Layout: four counts, then the sorted edge keys (state * 256 + byte), edge
    targets, edge outputs, final flags of the states, the start of each word's
    ids, and the ids.
    """

    def __init__(self, flat: np.ndarray):
        edges, states, words, ids = (int(n) for n in flat[:4])
        cuts = np.cumsum([4, edges, edges, edges, states, words + 1, ids])
        self.keys, self.targets, self.outputs, self.final, self.starts, self.ids = (
            flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)
        )
        self.root = states - 1

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> np.ndarray:
        """Build the flat array; words are added in order and finished states are shared."""
        registry: dict[tuple, int] = {}
        frozen: list[tuple] = []
        words_below: list[int] = []
        path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]

        def freeze(keep: int, word: bytes) -> None:
            while len(path) > keep:
                final, edges = path.pop()
                state = (final[0], tuple(edges))
                if state not in registry:
                    registry[state] = len(frozen)
                    frozen.append(state)
                    words_below.append(final[0] + sum(words_below[target] for _, target in edges))
                if path:
                    path[-1][1].append((word[len(path) - 1], registry[state]))

        previous = b""
        ordered = sorted(entries)
        for word in ordered:
            common = len(os.path.commonprefix([previous, word]))
            freeze(common + 1, previous)
            path.extend(([False], []) for _ in word[common:])
            path[-1][0][0] = True
            previous = word
        freeze(0, previous)

        keys, targets, outputs = [], [], []
        for number, (final, edges) in enumerate(frozen):
            smaller = int(final)
            for byte, target in edges:
                keys.append(number * 256 + byte)
                targets.append(target)
                outputs.append(smaller)
                smaller += words_below[target]
        ids = [entries[word] for word in ordered]
        starts = np.cumsum([0, *map(len, ids)])
        head = [len(keys), len(frozen), len(ids), int(starts[-1])]
        parts = (head, keys, targets, outputs, [f for f, _ in frozen], starts, [i for word in ids for i in word])
        return np.concatenate([np.asarray(part, dtype=np.int32) for part in parts])

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the id table, or -1; all words advance one byte at a time together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root)
        place = np.zeros(len(words), np.int64)
        alive = np.flatnonzero((lengths > 0) & (lengths <= LONGEST_LEXICON_WORD)) if len(self.keys) else np.zeros(0, int)
        found = np.full(len(words), -1)
        step = 0
        while len(alive):
            wanted = state[alive] * 256 + data[begins[alive] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted.astype(np.int32)), len(self.keys) - 1)
            hit = self.keys[edge] == wanted
            alive, edge = alive[hit], edge[hit]
            state[alive] = self.targets[edge]
            place[alive] += self.outputs[edge]
            step += 1
            ended = lengths[alive] == step
            done = alive[ended]
            done = done[self.final[state[done]] == 1]
            found[done] = place[done]
            alive = alive[~ended]
        return found

    def ids_at(self, place: int) -> bytes:
        return self.ids[self.starts[place] : self.starts[place + 1]].astype("<u4").tobytes()


class Vocabulary:
    """Merge rules and tokens of a word-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"] or ""
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {number: token for token, number in [*self.ids.items(), *self.special.items()]}
        self.symbols = _byte_symbols()
        self.merged: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, special tokens included."""
        if "<" not in word:
            return self._encode_plain(word)
        ids: list[int] = []
        for part in self.special_pattern.split(word):
            ids += [self.special[part]] if part in self.special else self._encode_plain(part)
        return ids

    def _encode_plain(self, word: str) -> list[int]:
        if word.isascii():
            word = word.lower()
        else:
            # each character is lower-cased on its own, without regard to its place in the word
            word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        pieces = [word] if word.isascii() and word.isalpha() else self.pieces.findall(word)
        ids: list[int] = []
        for piece in pieces:
            # words that differ in case or punctuation share their pieces
            if piece not in self.merged:
                if len(self.merged) > CACHED_WORDS:
                    self.merged.clear()
                self.merged[piece] = self._merge([self.symbols[b] for b in piece.encode()])
            ids += self.merged[piece]
        return ids

    def _merge(self, parts: list[str]) -> list[int]:
        parts[-1] += self.suffix
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = list(map(rank_of, zip(parts, parts[1:], strict=False), repeat(none)))
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), none)
        return [self.ids[part] for part in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """Encodes texts in a Python worker; remembers recent words up to a fixed number."""

    _loaded: dict[tuple[str, str], Encoder] = {}

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, vocabulary_file: str, lexicon_file: str) -> Encoder:
        """The encoder of this worker process for two files that Spark has handed out."""
        key = (vocabulary_file, lexicon_file)
        if key not in cls._loaded:
            flat = np.load(SparkFiles.get(lexicon_file), mmap_mode="r")
            cls._loaded = {key: cls(Vocabulary(SparkFiles.get(vocabulary_file)), Lexicon(flat))}
        return cls._loaded[key]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.split() if not _NOT_UNICODE_SPACE.search(t) else _WORD.findall(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        new = list({word for words in split for word in words if word not in known})
        for word, place in zip(new, self.lexicon.find([w.encode() for w in new]).tolist(), strict=True):
            if place >= 0:
                known[word] = self.lexicon.ids_at(place)
            else:
                known[word] = np.array(self.vocabulary.encode_word(word), dtype="<u4").tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in split]


def frequent_words(df: DataFrame, text: str, min_share: float = MIN_SHARE) -> list[str]:
    """Words that hold at least ``min_share`` of all words; at most 1 / ``min_share`` by definition."""
    words = df.select(F.explode(F.split(text, r"[ \t\n\r]+")).alias("word")).filter("word != ''")
    counts = words.groupBy("word").count().filter(F.octet_length("word") <= LONGEST_LEXICON_WORD)
    total = words.count()
    frequent = counts.filter(F.col("count") >= max(2, total * min_share)).select("word")
    return [row.word for row in frequent.toLocalIterator()]


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit) and, with ``decode``, the ``decoded`` text.

    ``tokenizer`` is the path of a word-level BPE file of the tokenizers
    library.  No special tokens are added; those written in a text count as
    such.  A null or blank text has no ids and decodes to an empty text.
    Columns of ``df`` with one of these two names are replaced.
    """
    context = df.sparkSession.sparkContext
    vocabulary = Vocabulary(tokenizer)
    words = [w for w in frequent_words(df, text) if len(_WORD.findall(w)) == 1 and _WORD.fullmatch(w)]
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    with os.fdopen(handle, "wb") as file:
        np.save(file, Lexicon.compile({w.encode(): vocabulary.encode_word(w) for w in words}))
    # Spark serves both files to every executor, later ones included, for the life of the application
    context.addFile(path)
    context.addFile(tokenizer)
    files = os.path.basename(tokenizer), os.path.basename(path)
    new = {"ids": "binary"} | ({"decoded": "string"} if decode else {})
    rest = df.drop(*new)
    names = [*rest.columns, *new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.load(*files)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
                ids = encoder.encode(texts)
                columns = [*batch.columns, pa.array(ids, pa.binary())]
                if decode:
                    back = [encoder.vocabulary.decode(np.frombuffer(i, dtype="<u4")) for i in ids]
                    columns.append(pa.array(back, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rest.mapInArrow(encode, schema_with(rest, **new))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; returns the number of ids and checksums of ids and decoded text."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, tokenizer, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
