"""Pack tokenised documents so that every sequence holds the sources in the proportions of the whole corpus.

The documents of a source form a queue. Sequences are filled by deficit round
robin: with each sequence a source is owed its share of the room, and takes turns
with the others to spend what it is owed on the document at the head of its queue.
Small amounts are not worth cutting a document for; they stay owed and are carried
to the next sequence.

The sequences are filled by many tasks at once. How far every queue has come when
a task takes over follows from the shares alone, so each task starts with its
section of every queue and with the fractions of a token still owed there. Tokens
are counted through over all tasks: a sequence may begin in one task and end in the
next, and nothing is padded in between.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

_REMEMBERED = 1_000_000
#: Latin and Cyrillic letters, which have one lower-case form each, and perhaps a mark.
_SIMPLE = re.compile("([a-zA-ZÀ-ÖØ-öø-ÿЀ-џ]+)([.,;:!?]?)")
_TOKENS = "source string, task int, ahead bigint, doc_tokens bigint, ids binary"


class WordTokens(dict):
    """Token ids of words as packed integers, by a lower-case tokenizer whose tokens never span white space.

    Words are what stands between plain spaces and line feeds. Each is encoded
    once and remembered, up to a fixed number. Of simple words only the
    lower-case letters are encoded, as one mark after a letter is a token of its
    own. Strings that spell a special token are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: str) -> bytes:
        simple = _SIMPLE.fullmatch(word)
        if simple and (simple[2] or simple[1] != simple[1].lower()):
            ids = self[simple[1].lower()] + (self[simple[2]] if simple[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()
        if len(self) < _REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer file's ``WordTokens``, shared by all tasks that one process runs."""
    return WordTokens(path)


def queued_tokens(docs: DataFrame, path: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document's tokens with ``ahead``, the tokens of its source before it in its task."""
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, task, queued = word_tokens(path), TaskContext.get().partitionId(), {}
        end = np.array([end_id], words.kind).tobytes()
        for frame in frames:
            ids = [words.encode(text) + end for text in frame["text"]]
            lengths = [len(x) // words.kind.itemsize for x in ids]
            ahead = []
            for source, length in zip(frame["source"], lengths):
                ahead.append(queued.get(source, 0))
                queued[source] = ahead[-1] + length
            yield pd.DataFrame({"id": frame["id"], "source": frame["source"], "task": task, "ahead": ahead, "doc_tokens": lengths, "ids": ids})

    texts = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    return texts.mapInPandas(encode, f"id {kind}, {_TOKENS}")


def sequence_ends(first: int, last: int, capacity: int, total: int) -> Iterator[tuple[int, int, int]]:
    """(number, start, end) of the sequences that hold the tokens ``first`` to ``last`` of all ``total``.

    What is left after the last full sequence goes into sequences whose lengths
    are powers of two, which need no padding either.
    """
    number = first // capacity
    start = number * capacity
    while start < last:
        size = min(capacity, 1 << (total - start).bit_length() - 1) if total - start < capacity else capacity
        if start + size > first:
            yield number, start, start + size
        number, start = number + 1, start + size


def fill_sequences(
    queues: list[list[int]], shares: list[float], owed: list[float], rooms: list[int], least: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """(room, queue, document, start, length) of the pieces that fill ``rooms`` one after the other.

    ``queues`` has the lengths of each queue's documents, ``owed`` the tokens
    that each queue is owed from before. A queue gets its turn when it is owed
    ``least`` tokens, and stops when it has had them. It goes on if fewer than
    ``least`` tokens of its document or of the room would be left. If nobody is
    owed as much, the one owed most fills the room.
    """
    heads, starts, owed = [0] * len(queues), [0] * len(queues), list(owed)
    waiting, turn = [q for q, documents in enumerate(queues) if documents], 0
    for number, room in enumerate(rooms):
        for q in waiting:
            owed[q] += shares[q] * room
        while room and waiting:
            ready = [q for q in waiting if owed[q] >= least]
            forced = not ready
            ready = [max(waiting, key=owed.__getitem__)] if forced else ready
            turn = (turn + 1) % len(ready)
            for q in ready[turn:] + ready[:turn]:
                while room and (forced or owed[q] >= least):
                    left = queues[q][heads[q]] - starts[q]
                    taken = room if forced else min(room, int(owed[q]))
                    if left - taken < least or room - taken < least:
                        taken = min(left, room)
                    yield number, q, heads[q], starts[q], taken
                    owed[q], room, starts[q], forced = owed[q] - taken, room - taken, starts[q] + taken, False
                    if taken == left:
                        heads[q], starts[q] = heads[q] + 1, 0
                        if heads[q] == len(queues[q]):
                            waiting.remove(q)
                            break
                if not room:
                    break


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    least_piece: int = 64,
    sequences_each: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep_ids: bool = False,
) -> DataFrame:
    """Every document's pieces: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset, source[, ids]).

    A document is its tokens and ``end_id``; it is cut wherever the mixture asks
    for it, mostly into pieces of ``least_piece`` tokens or more. ``capacity`` is
    a power of two. Sequences are full, but for the last few, whose lengths are
    powers of two. Each source's share of a sequence is its share of all tokens,
    give or take what is carried over, so to train on other proportions, mix the
    sources first. ``tokenizer_path`` is a tokenizer file that all executors can
    read, by default the lower-case word vocabulary in the environment's
    TOKENIZER_DIR.

    Null and empty texts are a single end token. Documents without a source form
    a queue of their own. Rows that repeat an id are packed as separate documents.
    ``keep_ids`` adds the tokens as little-endian 32-bit integers.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = word_tokens(path).kind
    tokens = staged(queued_tokens(docs, path, end_id, id_col, text_col, source_col), "queued-tokens")
    before = Window.partitionBy("source").orderBy("task")
    sections = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    sections = sections.select(
        F.col("source").alias("of"), F.col("task").alias("by"), (F.sum("n").over(before) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("source")).alias("queue_tokens"),
    )
    sections = staged(sections, "queue-sections")  # as written, its size decides how it is joined
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    each = capacity * sequences_each

    placed = tokens.join(sections, F.expr("source <=> of and task = by")).withColumn("at", F.col("before") + F.col("ahead"))
    task_of = f"cast(({{}}) as decimal(19,0)) * {total} div (cast(queue_tokens as decimal(19,0)) * {each})"
    bound = f"(cast(({{}}) as decimal(19,0)) * {each} * queue_tokens + {max(0, total - 1)}) div {max(1, total)}"
    placed = placed.withColumn("part", F.explode(F.expr(f"sequence({task_of.format('at')}, {task_of.format('at + doc_tokens - 1')})")))
    placed = placed.withColumn("low", F.greatest("at", F.expr(bound.format("part")))).withColumn(
        "high", F.least(F.expr("at + doc_tokens"), F.expr(bound.format("part + 1")))
    ).filter("low < high")
    size = kind.itemsize
    pieces = placed.select(
        "part", "id", "source", "queue_tokens", "doc_tokens", "low", (F.col("low") - F.col("at")).alias("start"), (F.col("high") - F.col("low")).alias("length"),
        F.expr(f"substring(ids, cast((low - at) * {size} + 1 as int), cast((high - low) * {size} as int))").alias("ids"),
    )
    # One row per task, of several million tokens each.
    counts = pieces.groupBy("part").agg(F.sum("length").alias("n"))
    starts = counts.select(F.col("part").alias("part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"), "n")
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", *["ids"] * keep_ids]

    def fill(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        part, first, n = (int(start[c].iloc[0]) for c in ("part", "first", "n"))
        rows = rows.assign(queue=pd.factorize(rows["source"], use_na_sentinel=False)[0]).sort_values(["queue", "low"], ignore_index=True)
        heads = rows.groupby("queue").agg(at=("low", "min"), of=("queue_tokens", "min"))
        lengths = [list(x) for _, x in rows.groupby("queue")["length"]]
        begins = np.cumsum([0, *map(len, lengths)])
        owed = [(part * each * of - at * total) / total for at, of in heads.astype(object).itertuples(index=False)]
        windows = list(sequence_ends(first, first + n, capacity, total))
        rooms = [min(end, first + n) - max(begin, first) for _, begin, end in windows]
        ids = [np.frombuffer(x, kind).astype("<u4").tobytes() for x in rows["ids"]]
        found, offset, current = [], 0, -1
        known = list(rows[["id", "start", "doc_tokens", "source"]].itertuples(index=False, name=None))
        for room, queue, document, begin, length in fill_sequences(lengths, [of / total for of in heads["of"]], owed, rooms, least_piece):
            if room != current:
                offset, current = max(0, first - windows[room][1]), room
            row = begins[queue] + document
            name, ahead, doc_tokens, source = known[row]
            part_ids = ids[row][4 * begin : 4 * (begin + length)]
            found.append((name, ahead + begin, length, zlib.crc32(part_ids), doc_tokens, windows[room][0], offset, source, part_ids)[: len(columns)])
            offset += length
        return pd.DataFrame(found, columns=columns)

    id_kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, source string"
    packed = pieces.groupBy("part").cogroup(starts.groupBy("part")).applyInPandas(fill, schema + ", ids binary" * keep_ids)
    return packed.withColumnsRenamed({"id": id_col, "source": source_col})


def mixed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 2048 tokens that each hold the sources in the corpus's proportions."""
    return pack_mixture(read_table(spark, tables, "documents"))
