"""Pack tokenised documents into sequences of fixed length by best fit over a length histogram.

Best-fit packing only needs to know how many pieces there are of each length.
The plan is made on those counts, longest first, for all pieces of one length
and all sequences with the same room at once; it is a short list of runs such as
"pieces 0 to 999 of length 300 go two each into sequences 40 to 539". Pieces are
then numbered within their length, and their number finds their run and slot.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

#: Split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 1_000_000
#: Pieces of one length are numbered in so many groups, so that a common length spreads over tasks.
_GROUPS = 512


class TextEncoder:
    """Token ids of texts as little-endian 32-bit integers, by a byte-level BPE tokenizer file.

    Tokens never span a space that follows a word, so each space-separated
    word is encoded once and remembered. Texts with other white space next to
    spaces, or with a special token's opening, are encoded whole.
    """

    def __init__(self, tokenizer_dir: str, name: str = "byte_bpe_50k"):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(os.path.join(tokenizer_dir, f"{name}.json"))
        with open(os.path.join(tokenizer_dir, f"{name}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.words = tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if "<|" in text or any(not w or w[0].isspace() for w in words):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        parts = [array("I", self.words.encode_ordinary(first)).tobytes()]
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = array("I", self.words.encode_ordinary(" " + word)).tobytes()
            parts.append(ids)
        return b"".join(parts)


def token_pieces(
    docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]): each document's tokens and an end token, cut to ``capacity``.

    Only documents longer than that are cut; their first piece takes what is left over.
    """
    end = array("I", [end_id]).tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_dir)
        for frame in frames:
            rows = []
            for doc, text in zip(frame[id_col], frame["text"]):
                ids = encoder.encode(text) + end
                length = len(ids) // 4
                stops = range(length % capacity or min(capacity, length), length + 1, capacity)
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), part)[: 6 if keep_ids else 5])
            yield pd.DataFrame(rows, columns=names)

    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first, end, per_sequence, sequence, offset) that place ``counts[length]`` pieces of each length.

    Pieces ``first`` to ``end`` of a length go ``per_sequence`` each into the
    sequences from ``sequence`` on, side by side from ``offset``. Longest
    pieces go first, each into the sequence with the least room that takes it.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, number)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        while placed < count:
            free = next((r for r in range(length, capacity + 1) if room.get(r)), None)
            if free is None:
                free, needed = capacity, -(-(count - placed) // (capacity // length))
                room[free].append((opened, needed))
                opened += needed
            first, number = room[free].pop()
            each = min(free // length, count - placed)
            filled = min(number, (count - placed) // each)
            runs.append((length, placed, placed + filled * each, each, first, capacity - free))
            placed += filled * each
            room[free - each * length].append((first, filled))
            if number > filled:
                room[free].append((first + filled, number - filled))
    return runs


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Every document's pieces with their place: (id, piece, start, length, ids_crc32, sequence_id, offset[, ids]).

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR and must be
    readable on all executors. Null and empty texts are a single end token.
    ``keep_ids`` adds the token ids as little-endian 32-bit integers; the pieces
    of one sequence, in order of offset, are its content without gaps. Rows
    that repeat an id are packed as separate documents.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, folder, capacity, end_id, id_col, text_col, keep_ids).withColumn(
        "_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(_GROUPS)).cast("int")
    )
    pieces = staged(pieces, "token-pieces")
    # At most capacity x _GROUPS counts, whatever the number of documents.
    sizes = sorted(tuple(r) for r in pieces.groupBy("length", "_group").count().collect())
    counts: dict[int, int] = defaultdict(int)
    starts = []
    for length, group, count in sizes:
        starts.append((length, group, counts[length]))
        counts[length] += count
    spark = docs.sparkSession
    ahead = spark.createDataFrame(starts, "length bigint, _group int, _ahead bigint")
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity), "_length bigint, _first bigint, _end bigint, _each bigint, _sequence bigint, _offset bigint"
    )
    order = Window.partitionBy("length", "_group").orderBy(id_col, "piece", "ids_crc32")
    rank = F.col("_ahead") + F.row_number().over(order) - 1
    placed = F.expr("length = _length and _rank >= _first and _rank < _end")
    nth = F.col("_rank") - F.col("_first")
    return (
        pieces.join(F.broadcast(ahead), ["length", "_group"])
        .withColumn("_rank", rank)
        .join(F.broadcast(plan), placed)
        .select(
            id_col, "piece", "start", "length", "ids_crc32",
            (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
            *["ids"] * keep_ids,
        )
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))
