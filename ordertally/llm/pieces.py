"""SentencePiece encoding and decoding of whole texts.

A text is normalised and cut into marked words: the mark for a space, or several, and the
letters up to the next one. Pieces never cross such a cut, so each distinct word is encoded
once. The words of a batch are sorted, which lays them out like a trie walked depth first:
a word shares its first letters with the one before, and the forward pass over them is
reused. Only the letters after the common prefix are new.

The forward pass keeps, for each prefix, the last piece of its best segmentation. Which
piece may come last depends on the kind of model:

* a unigram model takes the piece that gives the highest sum of scores;
* a byte-pair (BPE) model has no such sum. Its segmentation of a prefix ends in the one piece
  that its merges leave standing beside the last piece of what comes before.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ordertally.llm.frames import add_text_columns

MODEL_FILE = "piece_bpe_32k.model"
# Words whose pieces a Python worker remembers, measured in letters. A word takes memory beside
# its letters, for which it counts WORD_COST more; 10 million take about 150 MB.
CACHED_LETTERS = 10_000_000
WORD_COST = 16
# Longer words, such as passages in scripts without spaces, hardly come again and are forgotten.
LONG_WORD = 48
CACHED_PAIRS = 300_000
SLICE_PIECES = 500_000  # pieces decoded at once
MARK = "▁"  # stands for a space
NEVER = float("inf")
_UNIGRAM, _BPE = 1, 2
_NORMAL, _BYTE, _UNKNOWN = 1, 6, 2


def marked_words(text: str) -> list[str]:
    """Cut a normalised text before each run of marks; words come without their first mark."""
    if 2 * MARK in text:
        return [word[1:] for word in re.findall(f"{MARK}+[^{MARK}]*", text)]
    return text[1:].split(MARK) if text else []


class PieceCoder:
    """Encoder and decoder for a model file's bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.bpe = proto.trainer_spec.model_type == _BPE
        if not self.bpe and proto.trainer_spec.model_type != _UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        self.normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        if not proto.normalizer_spec.add_dummy_prefix:
            raise ValueError("only models that mark a text's first word are supported")
        self.coded: dict[str, tuple[int]] = {}
        self.scores, self.bytes, self.unknown = {}, {}, 0
        self.shown: list[bytes] = []
        for i, piece in enumerate(proto.pieces):
            text = piece.piece
            self.shown.append(text.replace(MARK, " ").encode() if piece.type == _NORMAL else b"")
            if piece.type == _NORMAL:
                if MARK in text.lstrip(MARK):
                    raise ValueError("pieces that go past the end of a word are not supported")
                self.coded[text], self.scores[text] = (i,), piece.score
            elif piece.type == _BYTE:
                self.bytes[int(text[3:-1], 16)] = i
                self.shown[-1] = bytes([int(text[3:-1], 16)])
            elif piece.type == _UNKNOWN:
                self.unknown, self.shown[-1] = i, " ⁇ ".encode()
            elif piece.type == 4:
                raise ValueError("user-defined pieces are not supported")
        # All ends of pieces, and whether they are pieces themselves. A letter always may be one.
        self.endings = {text[at:]: len(text) - at == 1 for text in self.coded for at in range(len(text))}
        self.endings |= dict.fromkeys(self.coded, True)
        self.shown_bytes = np.frombuffer(b"".join(self.shown), dtype=np.uint8)
        self.shown_sizes = np.array([len(text) for text in self.shown], dtype=np.int64)
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes
        self.unknown_score = min(self.scores.values(), default=0.0) - 10.0
        self.words: dict[str, tuple[int, ...]] = {}
        self.held = 0  # letters of the words, with WORD_COST for each
        self.ranks = {text: -score for text, score in self.scores.items()}
        self.seams: dict[str, tuple[list, list] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def seam(self, piece: str) -> tuple[list, list] | None:
        """How a BPE model's merges build a piece from its letters, seen from both its ends.

        Lists what stands at the left end over time, from the first letter to the whole piece,
        and at the right end, each with the time (rank of the merge) at which it appears. None
        if merging the piece's own letters does not give the piece.
        """
        if piece in self.seams:
            return self.seams[piece]
        parts, halves = list(piece), None
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            first = min(ranks)
            if first == NEVER:
                break
            at = ranks.index(first)
            halves = parts[at:at + 2]
            parts[at:at + 2] = [halves[0] + halves[1]]
        found = None
        if len(parts) == 1 and halves:
            left, right = self.seam(halves[0])[0], self.seam(halves[1])[1]
            time = max(self.ranks[piece], left[-1][1], right[-1][1])
            found = [*left, (piece, time)], [*right, (piece, time)]
        elif len(parts) == 1:
            found = [(piece, 0.0)], [(piece, 0.0)]
        self.seams[piece] = found
        return found

    def stand_together(self, left: str, right: str) -> bool:
        """Whether a BPE model's merges leave these two pieces side by side.

        They do unless, at some time, what stands at both sides of the cut between them would
        merge before either side grows further. Of equal merges the leftmost comes first.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        sides = self.seam(left) if left else ([], []), self.seam(right)
        known = sides[0] is not None and sides[1] is not None
        if known and left:
            here, there, i, j = sides[0][1], sides[1][0], 0, 0
            while known:
                grows = here[i + 1][1] if i + 1 < len(here) else NEVER
                grows_right = there[j + 1][1] if j + 1 < len(there) else NEVER
                joined = self.ranks.get(here[i][0] + there[j][0], NEVER)
                known = not (joined < grows and joined <= grows_right)
                if grows == grows_right == NEVER:
                    break
                i, j = (i + 1, j) if grows <= grows_right else (i, j + 1)
        self.pairs[left, right] = known
        return known

    def learn_words(self, words: Iterable[str]) -> None:
        """Encode distinct marked words, given without their first mark, in sorted order. Each
        goes on from the prefix that it shares with the one before."""
        known, endings, pairs, scores = self.coded, self.endings, self.pairs, self.scores
        before, pieces, totals = "", [""], [0.0]
        for name in sorted(words):
            word = MARK + name
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del pieces[shared + 1:], totals[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, total = word[end - 1], -NEVER
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    whole = endings.get(piece)
                    if whole is None and start < end - 1:
                        break  # no longer piece can end here either
                    if whole is False:
                        continue
                    if self.bpe:  # only one piece can
                        stands = pairs.get((pieces[start], piece))
                        if self.stand_together(pieces[start], piece) if stands is None else stands:
                            best = piece
                            break
                    else:
                        score = totals[start] + scores.get(piece, self.unknown_score)
                        if score > total:
                            best, total = piece, score
                pieces.append(best)
                totals.append(total)
            found, end = [], len(word)
            while end:
                piece = pieces[end]
                found.append(known.get(piece) or self.piece_ids(piece))
                end -= len(piece)
            self.words[name] = tuple(chain.from_iterable(reversed(found)))
            before = word

    def piece_ids(self, letter: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, if the model has them."""
        return [self.bytes[b] for b in letter.encode()] if self.bytes else [self.unknown]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after the other, and the offsets of each text's ids."""
        words = [marked_words(self.normalize(text)) if text else [] for text in texts]
        seen = set().union(*words)
        new = seen.difference(self.words)
        short = [word for word in new if len(word) <= LONG_WORD]
        self.held += sum(map(len, short)) + WORD_COST * len(short)
        if self.held > CACHED_LETTERS:
            self.words.clear()
            new = seen
            short = [word for word in new if len(word) <= LONG_WORD]
            self.held = sum(map(len, short)) + WORD_COST * len(short)
        self.learn_words(new)
        parts = [np.fromiter(chain.from_iterable(map(self.words.__getitem__, w)), dtype=np.int32) for w in words]
        if len(short) < len(new):
            for word in new.difference(short):
                del self.words[word]
        offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.int32), offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that pieces stand for, without the space that encoding puts first."""
        sizes = self.shown_sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        source = np.arange(ends[-1]) + np.repeat(self.shown_starts[ids] - ends[:-1], sizes)
        data, bounds = self.shown_bytes[source], ends[offsets]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        return pa.array([text.decode("utf-8", "replace").removeprefix(" ") for text in texts.to_pylist()],
                        type=pa.string())


_coders: dict[bytes, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """The coder of a model, built once in each Python worker."""
    if model not in _coders:
        _coders[model] = PieceCoder(model)
    return _coders[model]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k BPE model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``pieces``, the piece ids of each whole text. Null and empty texts have none.
    A column of ``docs`` with this name is replaced."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        gc.disable()  # millions of words, none in a cycle; looking for cycles doubles the time
        try:
            ids, offsets = coder(model).encode(texts.to_pylist())
        finally:
            gc.enable()
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))]

    return add_text_columns(docs, "pieces array<int>", compute, text)


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that each row's piece ids stand for; null ids give null.
    A column of ``docs`` with this name is replaced."""
    rest = docs.drop("decoded")
    names = [*rest.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(pieces)), 0).to_numpy()
            part_of = np.cumsum(sizes) // SLICE_PIECES
            cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                part = batch.slice(first, last - first)
                column = part.column(pieces)
                offsets = np.concatenate(([0], np.cumsum(sizes[first:last])))
                texts = coder(model).decode(column.flatten().to_numpy(zero_copy_only=False), offsets)
                texts = pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=names)

    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField("decoded", T.StringType())]))
