"""SentencePiece encoding and decoding with a vocabulary that exists already.

An Aho-Corasick automaton reports every piece that ends at each position, and one pass finds the last piece of the
text up to there. With a unigram vocabulary it is the one with the highest total score. With a BPE vocabulary it is the
one that merging leaves beside the last piece of what stands before it; there is only one.

No piece has a space behind another character, so a best sequence never crosses the start of a word and words can
be encoded one by one; a task remembers the frequent ones.

Characters that no piece covers are spelled in UTF-8 bytes. Decoding gives back the exact text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.session import read_table

SPACE = "▁"  # stands for a space in the pieces
MODEL = "piece_bpe_32k.model"
WORD = re.compile(" ( *[^ ]+| *)")
REMEMBERED = 700_000  # words per task
REMEMBERED_PAIRS = 1 << 19  # pairs of pieces per task
NO_SPACE = "\0"  # before remembered words that follow a line end instead of a space
UNCOVERED = 10.0  # below the lowest score, per byte


def stay_apart(merges: dict[str, tuple[float, str, str]], left: str, right: str) -> bool:
    """Whether merging the characters of ``left`` and ``right``, two pieces, leaves them side by side.

    Their merges are undone, the last one first, to see if one across the border would have come before it. Higher
    scores come first, and of equal ones the left one.
    """
    limit, level = -math.inf, False
    a, b = merges.get(left), merges.get(right)
    while True:
        across = merges.get(left + right)
        if across and (across[0] > limit or (level and across[0] == limit)):
            return False
        if b and (not a or b[0] <= a[0]):
            limit, level, right = b[0], True, b[1]
            b = merges.get(right)
        elif a:
            limit, level, left = a[0], False, a[2]
            a = merges.get(left)
        else:
            return True


def merges_of(vocabulary: list[tuple[str, float] | None]) -> dict[str, tuple[float, str, str]]:
    """(score, left, right) for every piece of a BPE vocabulary: the two pieces that it is merged from.

    Pieces that no merge leads to are left out, as they are never used.
    """
    merges: dict[str, tuple[float, str, str]] = {}
    for piece, score in sorted(filter(None, vocabulary), key=lambda e: (-e[1], len(e[0]))):
        piece = piece.replace(SPACE, " ")
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            known = (cut == 1 or left in merges) and (len(right) == 1 or right in merges)
            if known and stay_apart(merges, left, right):
                merges[piece] = score, left, right
                break
    return merges


class Borders(dict):
    """Remembers ``stay_apart`` for pairs of pieces."""

    def __init__(self, merges: dict[str, tuple[float, str, str]]):
        super().__init__()
        self._merges = merges

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = found = stay_apart(self._merges, *pair)
        return found


class PieceCodec(dict):
    """Encoder and decoder for a vocabulary of (piece, score) in id order and the ids of the 256 byte pieces.

    ``merges`` is that of ``merges_of`` for a BPE vocabulary and None for a unigram vocabulary.

    The mapping itself numbers the words met before, without the space in front of them; their ids lie in one array. If
    no piece has a line end behind another character, a line end starts a word too.
    """

    def __init__(self, vocabulary: list[tuple[str, float] | None], byte_ids: list[int], merges: dict | None = None):
        super().__init__()
        self.vocabulary, self.byte_ids, self.merges = vocabulary, byte_ids, merges
        self._borders = Borders(merges or {})
        self._numbers: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        self._singles: dict[str, tuple[float, tuple[int, ...]]] = {}
        self._ids, self._ends = array("i"), array("q", [0])
        self._lines_apart = not any("\n" in e[0][1:] for e in vocabulary if e)
        texts = {i: bytes([b]) for b, i in enumerate(byte_ids)}
        for number, entry in enumerate(vocabulary):
            if entry and entry[0]:
                piece = entry[0].replace(SPACE, " ")
                if " " in piece.lstrip(" "):
                    raise ValueError(f"piece {number} has a space behind another character")
                self._numbers[piece] = number
                if len(piece) > 1:
                    if merges is None:
                        self._automaton.add_word(piece, (len(piece), entry[1], (number,)))
                    elif piece in merges:
                        self._automaton.add_word(piece, piece)
                else:
                    self._singles[piece] = entry[1], (number,)
                texts[number] = piece.encode()
        self._automaton.make_automaton()
        spelled = [texts.get(i, b"") for i in range(max(len(vocabulary), *byte_ids) + 1)]
        self._texts = pa.array(spelled + [t[1:] for t in spelled], pa.binary())  # in a text, and at its start
        self._lowest = min((e[1] for e in vocabulary if e), default=0.0) - UNCOVERED

    def __reduce__(self):
        return PieceCodec, (self.vocabulary, self.byte_ids, self.merges)

    def __missing__(self, word: str) -> int:
        self._ids.extend(self.best_pieces(word[1:] if word[:1] == NO_SPACE else " " + word))
        self._ends.append(len(self._ids))
        self[word] = number = len(self._ends) - 2
        return number

    def _single(self, character: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of one character: its own piece or else its bytes."""
        found = self._singles.get(character)
        if found is None:
            data = character.encode("utf-8", "surrogatepass")
            found = self._singles[character] = self._lowest * len(data), tuple(self.byte_ids[b] for b in data)
        return found

    def best_pieces(self, word: str) -> list[int]:
        """The ids of the best pieces. Only characters without a piece of their own may be spelled in bytes."""
        if self.merges is not None:
            return self._merged(word)
        try:
            singles = list(map(self._singles.__getitem__, word))
        except KeyError:  # a new character without a piece
            singles = list(map(self._single, word))
        best = [0.0] * (len(word) + 1)  # score up to each character; the last entry also stands before the first
        last: list[tuple | None] = [None] * len(word)
        filled = 0
        for at, piece in self._automaton.iter(word):
            while filled <= at:
                best[filled] = best[filled - 1] + singles[filled][0]
                filled += 1
            total = best[at - piece[0]] + piece[1]
            if total > best[at]:
                best[at], last[at] = total, piece
        parts = []
        at = len(word) - 1
        while at >= 0:
            piece = last[at]
            parts.append(singles[at][1] if piece is None else piece[2])
            at -= 1 if piece is None else piece[0]
        return list(chain.from_iterable(reversed(parts)))

    def _merged(self, word: str) -> list[int]:
        """The ids of the pieces that merging leaves."""
        last = list(word)  # the piece that ends at each character when the word is merged up to there
        borders, numbers, done = self._borders, self._numbers, -1
        for at, piece in self._automaton.iter(word):
            if at != done:
                before = at - len(piece)
                if before < 0 or borders[last[before], piece]:
                    last[at], done = piece, at
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at - 1]
            number = numbers.get(piece)
            if number is None:
                ids += reversed(self._single(piece)[1])
            else:
                ids.append(number)
            at -= len(piece)
        ids.reverse()
        return ids

    def _words(self, text: str) -> list[str]:
        """The words of a text as the mapping has them; a space is put before the first one."""
        if text[0] in " \n" or text[-1] == " " or "  " in text or " \n" in text or NO_SPACE in text:
            return [f"{NO_SPACE} {w}" if w[:1] == NO_SPACE else w for w in WORD.findall(" " + text)]
        return (text.replace("\n", f" {NO_SPACE}\n") if self._lines_apart else text).split(" ")

    def encode_all(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in one array, and where each text begins and ends; null and empty ones have none."""
        if len(self) >= REMEMBERED:
            self.clear()
            self._ids, self._ends = array("i"), array("q", [0])
        words, counts = array("q"), [0]
        for text in texts:
            if text:
                words.extend(map(self.__getitem__, self._words(text)))
            counts.append(len(words))
        words, ends = np.array(words), np.array(self._ends)
        begins = ends[words]
        sizes = ends[words + 1] - begins
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begins - after[:-1], sizes)
        places += np.arange(len(places))
        return np.array(self._ids)[places], after[counts]

    def encode(self, text: str | None) -> list[int]:
        """The piece ids of one text."""
        return self.encode_all([text])[0].tolist()

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The texts that were turned into lists of ids; null gives the empty text."""
        offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy().copy()
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._texts) // 2
        spelled = pa.ListArray.from_arrays(lists.offsets, self._texts.take(pa.array(ids)))
        return pc.binary_join(spelled, b"").cast(pa.string())

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` turned into ``ids``."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@cache
def load_codec(model_path: str | None = None) -> PieceCodec:
    """The codec of a SentencePiece model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entries: list[tuple[str, float] | None] = []
    byte_ids = [0] * 256
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        plain = not (model.is_byte(number) or model.is_control(number) or model.is_unknown(number) or model.is_unused(number))
        entries.append((piece, model.get_score(number)) if plain else None)
        if model.is_byte(number):
            byte_ids[int(piece[3:5], 16)] = number
    kind = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
    return PieceCodec(entries, byte_ids, merges_of(entries) if kind.model_type == kind.BPE else None)


def encode_column(text: Column, codec: PieceCodec) -> Column:
    """array<int> of piece ids; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, ends = codec.encode_all(t.as_py() for t in texts)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return encoded(text)


def decode_column(ids: Column, codec: PieceCodec) -> Column:
    """The text of a column of piece ids; null gives the empty text."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return codec.decode_all(lists)

    return decoded(ids)


def encode_documents(docs: DataFrame, model_path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, n_pieces, restored) for every row of ``docs``; ``restored`` says that decoding gives the text back.

    Null texts count as empty. Repeated keys stay separate rows; other columns are ignored; an empty table gives an
    empty result.
    """
    codec = load_codec(model_path)
    encoded = docs.select(key, F.col(text).alias("_text"), encode_column(F.col(text), codec).alias("ids"))
    restored = decode_column(F.col("ids"), codec) == F.coalesce("_text", F.lit(""))
    return encoded.select(key, "ids", F.size("ids").cast("bigint").alias("n_pieces"), restored.alias("restored"))


def run_piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all ``documents`` and check that decoding restores them."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
