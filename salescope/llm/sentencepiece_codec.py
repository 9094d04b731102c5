"""SentencePiece encoding and decoding with work shared between words.

A text's words, each marked with the space before it, are encoded apart: no
piece reaches over the start of a word. Where the vocabulary allows it, words
are also cut before symbols, digits and line ends, so that far fewer distinct
ones are left. Per batch, the distinct words are sorted, which lines them up as a depth-first walk through their trie. The walk
keeps a forward state for each character of the current path; a word that
shares a prefix with the one before it starts from the states of that prefix.

For a unigram model the state is the best score of any segmentation so far
(Viterbi). For a byte-pair model it is the last piece of the prefix's encoding:
a row of pieces is what byte-pair merging produces exactly when each
neighbouring pair is, so each prefix has one valid last piece, found from the
states before it.

Results equal the SentencePiece library's for models that keep the text as it
is (no normalisation). Null texts give null, empty texts no pieces, an empty
table an empty result; other columns pass through, but for one called
``tokens``, which is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.batches import sizes, spans

SPACE = "▁"
UNIGRAM, BYTE_PAIR = 1, 2
# What a worker remembers between texts: encoded words, and whether pieces follow each other.
MAX_KNOWN_WORDS = 200_000
MAX_KNOWN_NEIGHBOURS = 1 << 18
# Texts and tokens that it works on and hands over at once, each in one piece.
CHUNK_BYTES = 2 << 20
CHUNK_TOKENS = 1 << 18
UNKNOWN_PENALTY = 10.0
NO_MERGE = float("-inf")
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts marked text where no piece can lie: before symbols that follow letters, and around digits and white space.

    Marks that pieces join to a letter before them count as letters; digits and
    white space that pieces join to anything count as symbols. Where a piece
    would still be cut, whole words are kept.
    """
    pieces = list(pieces)
    pairs = [pair for piece in pieces for pair in zip(piece, piece[1:], strict=False)]
    marks = {b for a, b in pairs if a.isalpha() and not b.isalnum()}
    symbols = {c for pair in pairs for c in pair if not c.isalpha() and (c.isalnum() or c.isspace())} | {"_"}
    mark, symbol = ("".join(map(re.escape, sorted(chars))) for chars in (marks, symbols))
    letters = rf"(?:[^\W\d{symbol}]|[{mark}])*" if marks else rf"[^\W\d{symbol}]*"
    fine = re.compile(rf"(?![{symbol}])[\d\s]|{SPACE}*(?:[^\w\s{SPACE}{mark}]+|[{symbol}])*{letters}")
    return fine if all(fine.match(piece).end() == len(piece) for piece in pieces) else WORD


def _fields(data: bytes):
    """Field numbers and values of one serialised protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value
    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            yield key >> 3, data[at:at + size]
            at += size


class PieceModel:
    """Pieces, scores and kind of a SentencePiece model file."""

    def __init__(self, serialized: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        ids = range(library.vocab_size())
        special = {i for i in ids if library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.texts = [library.id_to_piece(i) for i in ids]
        self.ids = {self.texts[i]: i for i in ids if i not in special}
        self.scores = {self.texts[i]: library.get_score(i) for i in ids if i not in special}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: int(self.texts[i][3:5], 16) for i in ids if library.is_byte(i)}
        self.unknown = library.unk_id()
        self.silent = {i for i in ids if library.is_control(i)}
        trainer = next((dict(_fields(v)) for k, v in _fields(serialized) if k == 2), {})
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BYTE_PAIR):
            raise ValueError("only unigram and byte-pair models are supported")
        if library.normalize(" a  ﬁ") != f"{SPACE * 2}a{SPACE * 2}ﬁ":
            raise ValueError("the model rewrites its input; only models that keep it are supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("pieces of the model reach over the start of a word")
        self.words = word_pattern(self.ids)
        self.setup()

    def setup(self) -> None:
        # Lengths of the pieces that end in the same two characters, longest first.
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                endings.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: sorted(lengths, reverse=True) for end, lengths in endings.items()}
        self.lowest = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        self.piece_ids = lru_cache(1 << 17)(self._piece_ids)
        self.merges = lru_cache(1 << 17)(self._merges)
        self.follows = lru_cache(MAX_KNOWN_NEIGHBOURS)(self._follows)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "piece_ids", "merges", "follows")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.setup()

    def _merges(self, piece: str) -> tuple[tuple[float, str, str], ...] | None:
        """How byte-pair merging builds a piece: the score of each next merge with the first and last part before it.

        The best-scored neighbours merge first, of equals the leftmost; None if that doesn't end in the piece.
        """
        parts, states = list(piece), []
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.scores), default=None)
            states.append((best[0] if best else NO_MERGE, parts[0], parts[-1]))
            if best is None:
                return tuple(states) if len(parts) == 1 else None
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, last: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole and apart from the piece ``last`` before it."""
        right = self.merges(piece)
        if right is None or not last:
            return right is not None
        left = self.merges(last)
        i = j = 0
        while True:
            (before, _, end), (after, start, _) = left[i], right[j]
            across = self.scores.get(end + start, NO_MERGE)
            if across > before and across >= after:
                return False
            if before == after == NO_MERGE:
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def last_piece(self, word: str, end: int, states: list[tuple[int, float]]) -> tuple[int, float]:
        """Start of the last piece of ``word[:end]`` and the score so far, from those of shorter prefixes."""
        tail = word[end - 2:end] if end > 1 else ""
        if self.kind == BYTE_PAIR:
            for length in self.lengths.get(tail, ()):
                start = end - length
                if start >= 0 and word[start:end] in self.scores and self.follows(
                        word[states[start][0]:start], word[start:end]):
                    return start, 0.0
            return end - 1, 0.0
        score = states[end - 1][1] + self.scores.get(word[end - 1], self.lowest)
        found = end - 1, score
        for length in self.lengths.get(tail, ()):
            start = end - length
            if start >= 0 and word[start:end] in self.scores:
                score = states[start][1] + self.scores[word[start:end]]
                if score > found[1]:
                    found = start, score
        return found

    def _piece_ids(self, piece: str) -> bytes:
        if piece in self.ids:
            ids = [self.ids[piece]]
        else:
            ids = [self.byte_ids[b] for b in piece.encode()] if self.byte_of else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Piece ids (32-bit little-endian) of each of the ``words``."""
        encoded, states, before = {}, [(0, 0.0)], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                states.append(self.last_piece(word, end, states))
            pieces, end = [], len(word)
            while end:
                start = states[end][0]
                pieces.append(self.piece_ids(word[start:end]))
                end = start
            pieces.reverse()
            encoded[word] = b"".join(pieces)
            before = word
        return encoded

    def piece_bytes(self, i: int) -> bytes:
        """What a piece id stands for in a text."""
        if i in self.byte_of:
            return bytes([self.byte_of[i]])
        if i in self.silent:
            return b""
        return (" ⁇ " if i == self.unknown else self.texts[i].replace(SPACE, " ")).encode()


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model file where the job is started; tasks get its pieces."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _encoded(texts: pa.Array, model: PieceModel) -> pa.Array:
    known = model.known
    split = [None if t is None else model.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts.to_pylist()]
    met = {w for words in split if words for w in words}
    new = met.difference(known)
    if len(known) + len(new) > MAX_KNOWN_WORDS:
        # Words of these texts stay known, which most frequent ones are among.
        kept = {w: known[w] for w in met.difference(new)}
        known.clear()
        known.update(kept)
    known.update(model.encode_words(list(new)))
    rows = [None if words is None else b"".join(map(known.__getitem__, words)) for words in split]
    ends = np.cumsum([0] + [len(r or b"") // 4 for r in rows], dtype=np.int32)
    values = pa.array(np.frombuffer(b"".join(r or b"" for r in rows), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([r is None for r in rows], pa.bool_()))


def encoded(batches: Iterable[pa.Array], model: PieceModel) -> Iterator[pa.Array]:
    """Piece ids of each text, handed over after every few texts, so that a task never holds those of a whole batch."""
    for texts in batches:
        for start, count in spans(sizes(texts), CHUNK_BYTES):
            yield _encoded(texts.slice(start, count), model)


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text", to: str = "tokens") -> DataFrame:
    """``docs`` with the piece ids of each whole text in column ``to``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(batches, shared.value)

    # Declared nondeterministic so that Spark doesn't encode again for each use of the ids.
    return docs.withColumn(to, encode.asNondeterministic()(F.col(text)))


def decoded(tokens: Column, docs: DataFrame, model: PieceModel) -> Column:
    """Text of a column of piece ids of ``docs``."""
    pieces = docs.sparkSession.sparkContext.broadcast([model.piece_bytes(i) for i in range(len(model.texts))])

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(pieces.value, pa.large_binary())
        for rows in batches:
            for start, count in spans(sizes(rows), CHUNK_TOKENS):
                part = rows.slice(start, count)
                # The pieces of these rows lie one after the other in memory, so each text is a cut of it.
                found = known.take(part.flatten())
                places = np.frombuffer(found.buffers()[1], np.int64) if len(found) else np.zeros(1, np.int64)
                bounds = places[np.cumsum([0, *sizes(part)])].tolist()
                joined = memoryview(found.buffers()[2] or b"")
                yield pa.array([str(joined[a:b], "utf-8", "replace").removeprefix(" ") if valid else None for a, b, valid in zip(
                    bounds, bounds[1:], part.is_valid().to_pylist(), strict=False)], pa.string())

    return decode(tokens)
