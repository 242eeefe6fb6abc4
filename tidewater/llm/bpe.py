"""BPE encoding by forced boundaries, and decoding.

Byte pairs that never occur inside any token of the vocabulary are certain
cuts: no merge can bridge them.  White space is such a cut for tokenizers that
drop it, so texts fall into pieces that repeat often; inside a piece, each
pre-token is cut again wherever its neighbouring bytes never meet in a token.
The fragments are encoded one by one and their ids joined.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tidewater.llm.frames import documents, in_batches, packed, tokenizer_file, unpacked, widened

#: Pieces and fragments that a worker remembers at most.
REMEMBERED = 300_000
#: Pieces of a text that are looked up at a time.
LOOKED_UP = 50_000
#: Bytes of ids and decoded text in one batch that a worker returns.
BATCH_BYTES = 8 << 20


class FragmentEncoder:
    """Encodes with the tokenizer in ``path``, which must drop white space and merge bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        plain = [t.removesuffix(self.suffix) for t in model["vocab"] if t not in self.added]
        #: Neighbouring characters (one for each byte) that some token holds.
        self.joined = {t[i:i + 2] for t in plain for i in range(len(t) - 1)}
        space = self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")
        if len(space) != 2 or any(len(t) != 1 for t, _ in space):
            raise ValueError("the tokenizer keeps white space; its texts can't be cut there")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.last = self.tokenizer.model
        self.inner = models.BPE(vocab=model["vocab"], merges=merges) if self.suffix else self.last
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        #: Ids of pieces met lately, and of those met before that.
        self.pieces: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}
        #: Without a decoder, tokens are joined as they stand in the vocabulary.
        self.tokens = None
        if self.tokenizer.decoder is None:
            self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def fragment(self, text: str, last: bool) -> list[int]:
        ids = self.fragments.get((text, last))
        if ids is None:
            if len(self.fragments) >= REMEMBERED:
                self.fragments.clear()
            ids = self.fragments[text, last] = [t.id for t in (self.last if last else self.inner).tokenize(text)]
        return ids

    def pre_token(self, token: str) -> list[int]:
        if self.joined.issuperset(map(add, token, token[1:])):
            return [t.id for t in self.last.tokenize(token)]
        cuts = [i for i in range(1, len(token)) if token[i - 1:i + 1] not in self.joined]
        ids: list[int] = []
        for a, b in zip([0, *cuts], [*cuts, len(token)]):
            ids += self.fragment(token[a:b], b == len(token))
        return ids

    def pre_tokens(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def keep(self, piece: str, ids: bytes) -> bytes:
        """Remember a piece.  When there are too many, those not met lately are forgotten."""
        if len(piece) <= 64:
            if len(self.pieces) >= REMEMBERED // 2:
                self.pieces, self.earlier = {"": b""}, self.pieces
            self.pieces[piece] = ids
        return ids

    def learn(self, pieces: list[str]) -> None:
        """Encode plain pieces together, so that the tokenizer splits them in one call."""
        text = self.tokenizer.normalizer.normalize_str(" ".join(pieces))
        ends = [i for i, c in enumerate(text) if c == " "] + [len(text)]
        at, ids = 0, []
        for token, (start, _) in self.pre_tokens(text):
            while start >= ends[at]:
                self.keep(pieces[at], array("I", ids).tobytes())
                at, ids = at + 1, []
            ids += self.pre_token(token)
        for piece in pieces[at:]:
            self.keep(piece, array("I", ids).tobytes())
            ids = []

    def piece(self, text: str) -> bytes:
        """Ids of any piece without blanks and line feeds."""
        found = self.pieces.get(text)
        if found is None:
            ids: list[int] = []
            for part in self.split_added.split(text) if self.added else [text]:
                if part in self.added:
                    ids.append(self.added[part])
                elif part:
                    for token, _ in self.pre_tokens(self.tokenizer.normalizer.normalize_str(part)):
                        ids += self.pre_token(token)
            found = self.keep(text, array("I", ids).tobytes())
        return found

    def look_up(self, pieces: list[str]) -> bytes:
        """Ids of the pieces, one after another; plain new ones are learned together."""
        new = []
        for p in {*pieces}.difference(self.pieces):
            ids = self.earlier.get(p)
            if ids is not None:
                self.keep(p, ids)
            elif len(p) <= 64 and p.split() == [p] and not (self.added and self.split_added.search(p)):
                new.append(p)
        if new:
            self.learn(new)
        known, piece = self.pieces.get, self.piece
        found = [known(p) for p in pieces]
        if None in found:
            found = [piece(p) if ids is None else ids for p, ids in zip(pieces, found)]
        return b"".join(found)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers, and the text they decode to."""
        pieces = text.replace("\n", " ").split(" ")
        ids = b"".join([self.look_up(pieces[i:i + LOOKED_UP]) for i in range(0, len(pieces), LOOKED_UP)])
        numbers = memoryview(ids).cast("I")
        if self.tokens is None:
            return ids, self.tokenizer.decode(numbers.tolist(), skip_special_tokens=False)
        return ids, " ".join(map(self.tokens.__getitem__, numbers))


_ENCODERS: dict[str, FragmentEncoder] = {}


def encoder(path: str) -> FragmentEncoder:
    """The worker's encoder for ``path``, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = FragmentEncoder(path)
    return _ENCODERS[path]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (string).

    Only the columns ``keep`` are carried along, or all if it is not given.  A null or empty text gives no ids and an empty text.  Repeated rows stay.
    Columns of ``docs`` named ``ids`` or ``decoded`` are replaced.
    """
    frame = packed(docs.select(*[docs[f"`{c}`"] for c in keep]) if keep else docs)
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("row"), docs[text].alias("text"))

    def batches(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in arrived:
            at, size, ids, decoded = 0, 0, [], []
            texts = batch.column(1)
            for i, value in enumerate(texts):
                made = own.encode(value.as_py() or "")
                ids.append(made[0])
                decoded.append(made[1])
                size += len(made[0]) + len(made[1])
                if size >= BATCH_BYTES or i == len(texts) - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, i + 1 - at), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["row", "ids", "decoded"])
                    at, size, ids, decoded = i + 1, 0, [], []

    schema = widened(frame, ids="binary", decoded="string")
    return unpacked(in_batches(source, batches, schema), ids=F.col("ids"), decoded=F.col("decoded"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return digests(encode(docs, tokenizer_file("word_bpe_49k.json"), keep=["doc_id"]))


def digests(encoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of ids and decoded text."""
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
