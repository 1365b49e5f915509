"""SentencePiece encoding and decoding on the tokenizers library.

A SentencePiece model file is parsed and rebuilt: its normaliser, the marker that
stands for spaces, its scores (as merge order for BPE models, as they are for
unigram models) and the fallback to bytes. The rebuilt tokenizer encodes batches
on several threads, and everything it encodes is compared with SentencePiece's own
result. Where no piece reaches over a word's end, each different word is encoded and
compared once, and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from shopflow.llm.common import Numbers, read

SPACE = "▁"  # SentencePiece's marker
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # kinds of pieces
UNIGRAM, BPE = 1, 2  # kinds of models
WORDS = f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
SPACED = re.compile(b" +[^ ]*")
BATCH_CHARS = 1 << 19  # encoded at once, or one longer text
MOST_WORDS, MOST_IDS = 1 << 20, 1 << 23  # remembered by one worker


def _merges(scores: dict[str, float], ids: dict[str, int]) -> list[tuple[str, str]]:
    """All ways to join two pieces to a third, the best-scored piece first."""
    pairs = [
        (-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:])
        for piece, score in scores.items()
        for i in range(1, len(piece))
        if piece[:i] in scores and piece[i:] in scores
    ]
    return [(left, right) for *_, left, right in sorted(pairs)]


@lru_cache(maxsize=4)
def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer that a SentencePiece model file's bytes describe."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    kind, rules = proto.trainer_spec.model_type, proto.normalizer_spec
    if any(p.type == USER_DEFINED for p in proto.pieces) or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models with user-defined pieces or space markers behind words are not supported")
    ids = {p.piece: i for i, p in enumerate(proto.pieces)}
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    fallback = proto.trainer_spec.byte_fallback
    if kind == BPE:
        scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        unk = proto.pieces[unknown].piece
        core = models.BPE(ids, _merges(scores, ids), unk_token=unk, fuse_unk=True, byte_fallback=fallback)
    elif kind == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, fallback)
    else:
        raise ValueError("only BPE and unigram models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
        # No piece reaches over a word's end, so words can be encoded, and
        # remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORDS), "isolated")
    return tokenizer


@lru_cache(maxsize=4)
def original(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(model: bytes, texts: list[str]) -> list[list[int]]:
    """Piece ids of each text. Where they differ from SentencePiece's own, those count."""
    found = [e.ids for e in build_tokenizer(model).encode_batch_fast(texts, add_special_tokens=False)]
    expected = original(model).encode(texts, num_threads=1)
    return found if found == expected else expected


@lru_cache(maxsize=4)
def piece_bytes(model: bytes) -> tuple[list[bytes], int]:
    """What each piece stands for, and how many leading spaces a text is given."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    table = [
        bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() for p in proto.pieces
    ]
    return table, int(proto.normalizer_spec.add_dummy_prefix)


def decode(model: bytes, ids: list[list[int]]) -> list[str]:
    """The texts of piece ids. Bytes that are no UTF-8 become U+FFFD."""
    table, prefix = piece_bytes(model)
    return [b"".join([table[i] for i in text])[prefix:].decode("utf-8", "replace") for text in ids]


def splits_into_words(model: bytes) -> bool:
    """Whether a text's pieces are those of its words: no piece reaches over a word's
    end, and texts are not normalised but for the space put before them."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules = proto.normalizer_spec
    whole = {p.piece for p in proto.pieces}
    changes = rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
    return not changes and SPACE in whole and not any(SPACE in piece.lstrip(SPACE) for piece in whole)


class TextEncoder:
    """Piece ids of texts, and whether decoding them gives the texts again."""

    def __init__(self, model: bytes):
        self.model, self.by_word = model, splits_into_words(model)
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends, self.same = Numbers(), array("i"), array("q", [0]), array("b")

    def _learn(self, words: list[bytes], together: int = 64) -> None:
        """Encode new words, many in one text: that costs less than one by one."""
        table, _ = piece_bytes(self.model)
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        # They stand behind another word, as the first of a text gets a space more.
        first, *found = encode(self.model, ["x", *("x" + b"".join(group).decode() for group in groups)])
        for group, ids in zip(groups, found, strict=True):
            pieces = [table[i] for i in ids[len(first) :]]
            same = b"".join(pieces) == b"".join(group)
            # A word of spaces alone would run into the next one.
            if len(group) > 1 and (not same or any(word.endswith(b" ") for word in group)):
                self._learn(group, together=1)
                continue
            start = len(self.ids)
            self.ids.extend(ids[len(first) :])
            self.same.extend([same] * len(group))
            if same:  # so each word ends where as many bytes are decoded
                reached = np.cumsum([len(piece) for piece in pieces])
                ends = np.searchsorted(reached, np.cumsum([len(word) for word in group])) + 1 + start
                self.ends.frombytes(ends.astype(np.int64).tobytes())
            else:
                self.ends.append(len(self.ids))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        if not self.by_word:
            found = encode(self.model, texts)
            same = [a == b for a, b in zip(texts, decode(self.model, found), strict=True)]
            return [np.array(ids, np.int32) for ids in found], same
        if len(self.known) > MOST_WORDS or len(self.ids) > MOST_IDS:
            self._forget()
        # The space marker itself counts as a space.
        words = [SPACED.findall(f" {text}".replace(SPACE, " ").encode()) if text else [] for text in texts]
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        if self.known.new:
            self._learn(self.known.take_new())
        ids, ends, same = (np.frombuffer(a, a.typecode) for a in (self.ids, self.ends, self.same))
        length = ends[places + 1] - ends[places]
        total = np.append(0, np.cumsum(length))
        found = ids[np.repeat(ends[places] - total[:-1], length) + np.arange(total[-1])]
        last = np.cumsum([len(text) for text in words])
        changed = np.append(0, np.cumsum(same[places] == 0))[np.append(0, last)]
        same = [n == 0 and SPACE not in text for n, text in zip(np.diff(changed), texts, strict=True)]
        return np.split(found, total[last[:-1]]), same


@lru_cache(maxsize=2)
def text_encoder(model: bytes) -> TextEncoder:
    return TextEncoder(model)


def with_pieces(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """``docs`` with pieces (array<int>) and round_trip, whether decoding gives
    the text again, in place of text. Null and empty texts have no pieces. Models
    that normalise texts, and the space marker itself in a text, decode to other
    text. Each Python worker encodes on ``threads`` threads."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        for batch in batches:
            batch = batch.fillna("")
            for _, part in batch.groupby(batch.str.len().cumsum() // BATCH_CHARS):
                pieces, same = text_encoder(model).encode(part.tolist())
                # Arrays take a ninth of the memory of lists of numbers.
                yield pd.DataFrame({"pieces": pd.Series(pieces, dtype=object), "round_trip": same})

    udf = F.pandas_udf(run, "pieces array<int>, round_trip boolean")
    return docs.withColumn("_p", udf("text")).select(*[c for c in docs.columns if c != "text"], "_p.pieces", "_p.round_trip")


def load_model(path: str | None = None) -> bytes:
    """A model file's bytes, by default of the 32,000-piece model in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document."""
    return with_pieces(read(spark, folder, "documents", "doc_id", "text"), load_model())
