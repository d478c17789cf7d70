"""Encoding text into SentencePiece ids and back, word by distinct word.

The distinct words of a batch, each marked with the space before it, are
sorted, which lines them up as a depth-first walk of their trie. The walk
keeps a forward table for the prefix it stands on and extends it letter by
letter, so a prefix that many words share is scored once.

The table follows the model. A unigram model keeps the best score of each
prefix (Viterbi). In a byte-pair model the pieces of a prefix are settled by
merge order, not by a sum: a piece may end a prefix only if merging would leave
it apart from the piece before it, and exactly one piece fits.
The table then holds that piece, and the ids equal those of merging each word.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"

#: Encoded words, and pairs of pieces, that a worker remembers before it starts afresh.
REMEMBERED = 150_000

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceModel:
    """The pieces of a model file with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.normalizer_spec.name != "identity" or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must have byte fallback and leave text as it is")
        self.unigram = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        self.ids, self.scores, self.byte_ids = {}, [], {}
        self.bytes: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            self.scores.append(p.score)
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:-1], 16)] = i
                self.bytes.append(bytes([int(p.piece[3:-1], 16)]))
            elif p.type == kinds.NORMAL:
                self.ids[p.piece] = i
                self.bytes.append(p.piece.replace(SPACE, " ").encode())
            else:
                self.bytes.append(b"")
        self.unknown_score = min(self.scores, default=0.0) - 10.0
        #: The piece of each id, then letters that occur only inside pieces, the start of a word and letters unheard of.
        inside = sorted({letter for piece in self.ids for letter in piece}.difference(self.ids))
        self.names = [""] * len(self.scores) + inside + ["", ""]
        for piece, i in self.ids.items():
            self.names[i] = piece
        self.start, self.unknown = len(self.names) - 2, len(self.names) - 1
        self.endings = Endings({name: i for i, name in enumerate(self.names) if name})
        self._apart = _Apart(self)
        self._sides: dict[str, tuple[list, list] | None] = {}

    def _merged(self, text: str, until: int = 1) -> list[str]:
        """``text`` by merging the best pair of neighbours again and again, the leftmost of equals."""
        parts = list(text)
        while len(parts) > until:
            best = None
            for k in range(len(parts) - 1):
                piece = self.ids.get(parts[k] + parts[k + 1])
                if piece is not None and (best is None or self.scores[piece] > best[0]):
                    best = self.scores[piece], k
            if best is None:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and at the right end of ``piece`` while it is being merged.

        Each list runs from the whole piece down to a letter and gives, for
        every part, the score of the merge that uses it up. None for pieces
        whose merges do not run from high scores to low ones.
        """
        if piece not in self._sides:
            left, right = [(piece, -math.inf)], [(piece, -math.inf)]
            if len(piece) > 1:
                score, halves = self.scores[self.ids[piece]], self._merged(piece, 2)
                inner = [self._edges(h) if len(h) == 1 or self.scores[self.ids[h]] > score else None for h in halves]
                if len(halves) != 2 or None in inner:
                    self._sides[piece] = None
                    return None
                for side, half, known in ((left, halves[0], inner[0][0]), (right, halves[1], inner[1][1])):
                    side += [(half, score), *known[1:]]
            self._sides[piece] = left, right
        return self._sides[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before those that complete the two pieces.

        Of equal merges the leftmost comes first: one across the border goes
        before those of the right piece and after those of the left one.
        """
        if not left:
            return len(right) == 1 or self._edges(right) is not None or self._merged(right) == [right]
        a, b = self._edges(left), self._edges(right)
        if a is None or b is None:
            return self._merged(left + right) == [left, right]
        for end, used_up in a[1]:
            for begin, used_up_too in b[0]:
                across = self.ids.get(end + begin)
                if across is not None and used_up < self.scores[across] >= used_up_too:
                    return False
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, as 32-bit numbers in a row."""
        out: dict[str, bytes] = {}
        apart, width, unigram, real = self._apart, len(self.names), self.unigram, len(self.scores)
        follow, found_at = self.endings.follow, self.endings.found
        worth = self.scores + [self.unknown_score] * (width - real)
        if len(apart) > REMEMBERED:
            apart.clear()
        # For each prefix of the word at hand: its last piece, its score in a
        # unigram model, and the state of the search for pieces that end there.
        last, pieces, scores, states = "", [self.start], [0.0], [0]
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del pieces[shared + 1 :], scores[shared + 1 :], states[shared + 1 :]
            state, end = states[shared], shared
            for letter in word[shared:]:
                end += 1
                state = follow(state, letter)
                best, top = self.unknown, 0.0
                if unigram:
                    top = scores[end - 1] + self.unknown_score
                    for piece, length in found_at[state]:
                        score = scores[end - length] + worth[piece]
                        if score > top:
                            best, top = piece, score
                else:
                    for piece, length in found_at[state]:
                        if apart[pieces[end - length] * width + piece]:
                            best = piece
                            break
                pieces.append(best)
                scores.append(top)
                states.append(state)
            ids: list[int] = []
            while end:
                piece = pieces[end]
                if piece < real:
                    ids.append(piece)
                    end -= len(self.names[piece])
                else:
                    ids += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
            ids.reverse()
            out[word] = array("i", ids).tobytes()
            last = word
        return out


class Endings:
    """Finds, letter by letter, all pieces that end at a place in a word, the longest first.

    A state stands for the longest beginning of a piece that the letters so far end in.
    """

    def __init__(self, pieces: dict[str, int]):
        self._next: dict[tuple[int, str], int] = {}
        self._shorter = [0]
        self.found: list[tuple[tuple[int, int], ...]] = [()]
        depth = [0]
        for name, number in pieces.items():
            state = 0
            for letter in name:
                after = self._next.setdefault((state, letter), len(depth))
                if after == len(depth):
                    depth.append(depth[state] + 1)
                    self._shorter.append(0)
                    self.found.append(())
                state = after
            self.found[state] = ((number, len(name)),)
        for (before, letter), state in sorted(self._next.items(), key=lambda step: depth[step[1]]):
            if before:
                self._shorter[state] = self.follow(self._shorter[before], letter)
            self.found[state] += self.found[self._shorter[state]]

    def follow(self, state: int, letter: str) -> int:
        """The state after one more letter."""
        after = self._next.get((state, letter))
        while after is None and state:
            state = self._shorter[state]
            after = self._next.get((state, letter))
        return after or 0


class _Apart(dict):
    """Remembers which pairs of pieces stay apart when merged."""

    def __init__(self, model: PieceModel):
        self._model = model

    def __missing__(self, pair: int) -> bool:
        names = self._model.names
        left, right = divmod(pair, len(names))
        known = self[pair] = self._model.stay_apart(names[left], names[right])
        return known


@lru_cache(maxsize=2)
def _worker_state(model: bytes) -> tuple[PieceModel, dict[str, bytes]]:
    """The model and the words encoded so far, which the tasks of a Python worker share."""
    return PieceModel(model), {}


def read_model(path: str) -> bytes:
    """The bytes of a model file, which are checked to be one."""
    with open(path, "rb") as f:
        model = f.read()
    sentencepiece.SentencePieceProcessor(model_proto=model)
    return model


def _encoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    pieces, known = _worker_state(model)

    def ids_of(texts: pa.Array) -> pa.Array:
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts.to_pylist()]
        if len(known) > REMEMBERED:
            known.clear()
        known.update(pieces.encode_words({w for t in split for w in t}.difference(known)))
        encoded = [b"".join(map(known.__getitem__, t)) for t in split]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32) // 4
        flat = np.frombuffer(b"".join(encoded), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=texts.is_null())

    return ids_of


def _decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    pieces = pa.array(_worker_state(model)[0].bytes, pa.binary())

    def texts_of(ids: pa.Array) -> pa.Array:
        parts = pieces.take(ids.flatten())
        starts = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        _, offsets, data = parts.buffers()
        at = np.frombuffer(offsets, dtype=np.int32)[starts]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at), data or pa.py_buffer(b"")])
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)

    return texts_of


def _appended(df: DataFrame, column: str, new: dict[str, T.DataType], start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``df`` with the ``new`` columns, which the function that ``start`` returns derives from ``column``."""
    kept = [c for c in df.columns if c not in new]
    source = df.select(*[df[c] for c in kept], df[column].alias("__in"))
    schema = T.StructType([source.schema[c] for c in kept] + [T.StructField(name, kind) for name, kind in new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = start()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = [part.column(i) for i in range(len(kept))] + derive(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new])

    return source.mapInArrow(run, schema)


def encode(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", restored: str | None = None) -> DataFrame:
    """``df`` with the ids of its whole texts as an array column.

    An empty text has no ids, a NULL one has NULL. Characters outside the
    vocabulary become their UTF-8 bytes. With ``restored`` the ids are decoded
    at once, and the column of that name tells whether they give the text
    again (NULL for a NULL text). Columns named like the results are replaced.
    """

    def start():
        encoded = _encoder(model)
        if restored is None:
            return lambda texts: [encoded(texts)]
        decoded = _decoder(model)

        def both(texts: pa.Array) -> list[pa.Array]:
            found = encoded(texts)
            return [found, pc.equal(decoded(found), texts)]

        return both

    new = {ids: T.ArrayType(T.IntegerType())} | ({restored: T.BooleanType()} if restored else {})
    return _appended(df, text, new, start)


def decode(df: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the text of each array of ids; no ids give an empty text, NULL gives NULL.

    The space that encoding puts before the first word is taken off again.
    """

    def start():
        decoded = _decoder(model)
        return lambda column: [decoded(column)]

    return _appended(df, ids, {text: T.StringType()}, start)
