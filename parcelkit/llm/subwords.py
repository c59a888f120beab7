"""Sample subword segmentations from a SentencePiece vocabulary, and decode them without loss.

A text's segmentations form a lattice over its pieces.  The forward pass sums the probability of
all ways to reach each position; the backward pass then draws pieces from the end.  The draws
depend only on the row's key and the position, so a row always gets the same segmentation.

No piece crosses from a word into the next space or over a line break, so the lattice falls apart
into words.  Each distinct word is filtered once for a batch, and all its occurrences are sampled
together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelkit.llm.codepoints import STEP, encode, mix, prefix_hashes, slices
from parcelkit.llm.work import read_table

GAP = 0x2581  # stands for a space in pieces
LITERAL_GAP = 0x110001  # that character itself, when a text holds it
NEWLINE = 10
CHUNK = 1_000_000
SCHEMA = "doc_id long, tokens array<int>, n_tokens long, lossless boolean"


class Pieces:
    """The vocabulary as arrays: hashes and weights for the lattice, bytes for decoding."""

    def __init__(self, model_file: str, sharpness: float):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        byte = [model.is_byte(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_id = np.zeros(256, np.int32)
        for i in np.flatnonzero(byte):
            self.byte_id[int(names[i][3:-1], 16)] = i
        ids = [i for i in range(size) if not (special[i] or byte[i] or "\n" in names[i])]
        if any("▁" in names[i].lstrip("▁") for i in ids):
            raise ValueError("a piece goes on after a space; words of this model can't be taken apart")
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():  # merge ranks, not log probabilities: take Zipf's law
            scores = -np.log(1 - scores) - np.log(np.log(len(ids)) + 0.58)
        self.longest = max(len(names[i]) for i in ids)
        codes, offsets = encode([names[i] for i in ids])
        prefix, inverse = prefix_hashes(codes)
        hashes = (prefix[offsets[1:]] - prefix[offsets[:-1]]) * inverse[offsets[:-1]]
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.weights = np.exp(sharpness * scores)[order]
        self.fallback = self.weights.min() * np.exp(-10 * sharpness)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[mix(self.hashes) >> np.uint64(44)] = True
        raw = [b"" if special[i] else bytes([int(names[i][3:-1], 16)]) if byte[i] else names[i].replace("▁", " ").encode() for i in range(size)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw], np.int64)
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that are pieces, and which ones."""
        at = np.flatnonzero(self.maybe[mix(hashes) >> np.uint64(44)])
        piece = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        right = self.hashes[piece] == hashes[at]
        return at[right], piece[right]


def sample(pieces: Pieces, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the offset of each text's tokens.

    As the vocabulary expects, a space is put before each text that isn't empty.
    """
    codes, offsets = encode([" " + t if t else "" for t in texts])
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    codes = np.where(codes == GAP, LITERAL_GAP, np.where(codes == 32, GAP, codes)).astype(np.uint64)
    gap, line = codes == GAP, codes == NEWLINE
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    first[:-1] |= line
    first[1:-1] |= line[:-1] | (gap[1:] & ~gap[:-1])
    start = np.flatnonzero(first[:-1])
    size = np.diff(np.append(start, len(codes)))
    prefix, inverse = prefix_hashes(codes)
    word, _ = pd.factorize((prefix[start + size] - prefix[start]) * inverse[start])
    example = np.zeros(word.max() + 1, np.int64)
    example[word[::-1]] = np.arange(len(word))[::-1]
    # Distinct words, longest first: the words that reach position t are then the first ones.
    order = np.argsort(-size[example], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    word, w_start, w_size = rank[word], start[example][order], size[example][order]
    choices, piece_of, base = _filter(pieces, prefix, inverse, w_start, w_size)

    token = np.full(len(codes), -1, np.int64)
    place = np.arange(len(codes), dtype=np.uint64)
    key = np.repeat(seeds - offsets[:-1].astype(np.uint64) * STEP, np.diff(offsets)) + place * STEP
    left, begin = size.copy(), start
    while len(word):
        end = begin + left
        draw = (mix(key[end - 1]) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        row = base[left - 1] + word
        length = (choices[row] <= draw[:, None]).sum(axis=1)
        token[end - 1] = piece_of[row, length]
        left = left - length - 1
        more = left > 0
        word, left, begin = word[more], left[more], begin[more]
    return _spell(pieces, codes, token, offsets)


def _filter(pieces, prefix, inverse, start, size) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward pass over distinct words, sorted by falling length.

    For each position and word: cumulated chances of the length of the piece that ends there, and
    the piece of each length.  The rows of one position lie together, from ``base[position]`` on.
    Chances are renewed at each step, so words of any length keep their precision.
    """
    reaching = np.searchsorted(-size, -np.arange(1, int(size[0]) + 1), "right")
    base = np.cumsum(reaching) - reaching
    position = np.repeat(np.arange(len(reaching)), reaching)
    word = np.arange(len(position)) - base[position]
    at, rest = start[word] + position, size[word] - position
    longest = min(pieces.longest, int(size[0]))
    weight = np.zeros((len(position), longest), np.float32)
    piece_of = np.full((len(position), longest), -2, np.int32)
    for n in range(1, longest + 1):
        inside = rest >= n
        at, rest, position, word = at[inside], rest[inside], position[inside], word[inside]
        hit, piece = pieces.look_up((prefix[at + n] - prefix[at]) * inverse[at])
        row = base[position[hit] + n - 1] + word[hit]
        weight[row, n - 1], piece_of[row, n - 1] = pieces.weights[piece], pieces.ids[piece]
    weight[piece_of[:, 0] == -2, 0] = pieces.fallback
    reach = np.zeros((len(size), longest))
    reach[:, 0] = 1
    for first, n in zip(base, reaching, strict=True):
        ways = reach[:n] * weight[first : first + n]
        np.cumsum(ways, axis=1, out=ways)
        ways_here = ways[:, -1:].copy()
        np.divide(ways, ways_here, out=weight[first : first + n], casting="same_kind")
        reach[:n, 1:] = reach[:n, :-1] / ways_here
        reach[:n, 0] = 1
    weight[:, -1] = 2  # a draw always ends at the last length
    return weight, piece_of, base


def _spell(pieces, codes, token, offsets) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in order, characters without a piece spelt as the bytes of their UTF-8 form."""
    at = np.flatnonzero(token != -1)
    token = token[at]
    ends = np.searchsorted(at, offsets)
    odd = token == -2
    char = np.where(codes[at] == LITERAL_GAP, GAP, codes[at]).astype(np.int64)
    count = np.where(odd, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
    out = np.repeat(token, count)
    total = np.concatenate([[0], np.cumsum(count)])
    for n in range(1, 5):
        rows = np.flatnonzero(odd & (count == n))
        for k in range(n):
            bits = char[rows] >> (6 * (n - 1 - k))
            byte = bits if n == 1 else (0xF00 >> n & 0xFF) | bits if k == 0 else 0x80 | (bits & 0x3F)
            out[total[rows] + k] = pieces.byte_id[byte]
    return out.astype(np.int32), total[ends]


def decode(pieces: Pieces, tokens: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of tokens, without the space that encoding put first."""
    size = pieces.raw_size[tokens]
    ends = np.concatenate([[0], np.cumsum(size)])
    raw = pieces.raw[np.repeat(pieces.raw_start[tokens] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
    at = ends[offsets]
    return [raw[a + 1 : b] for a, b in zip(at[:-1], at[1:], strict=True)]


@cache
def _pieces(model_file: str, sharpness: float) -> Pieces:
    return Pieces(model_file, sharpness)


def encode_documents(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """Sampled ``tokens`` of each document, and whether they decode to exactly its text.

    ``sharpness`` multiplies the log probabilities: above 1 likely segmentations win more often, at
    0 all are equal.  Null and empty texts have no tokens.  ``model_file`` is read on the driver's
    machine and sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(SparkFiles.get(name), sharpness)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for part in slices(texts, CHUNK):
                tokens, offsets = sample(pieces, texts[part], seeds[part])
                same = [a == b.encode() for a, b in zip(decode(pieces, tokens, offsets), texts[part], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part],
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens)),
                        pa.array(np.diff(offsets)),
                        pa.array(same),
                    ],
                    names=["doc_id", "tokens", "n_tokens", "lossless"],
                )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", F.lit(seed)).alias("seed"),
    )
    return rows.mapInArrow(run, SCHEMA)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled tokens of every document."""
    return encode_documents(read_table(spark, source_dir, "documents"), default_model())
