"""Every token in one place, full sequences, and each sequence in the proportions of the corpus."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.mixture_packing import fill_sequences, pack_mixture, sequence_ends


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def check_layout(packed: list, texts: list, tokenizer, capacity: int) -> dict[int, list]:
    """Sequences by number, after comparing every document's tokens with those of its pieces."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length > 0 and r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append(r)
        documents[r.doc_id].append(r)
    expected = defaultdict(list)
    for doc, text in texts:
        expected[doc].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    for doc, wanted in expected.items():
        ids = Counter((r.start + i, int(x)) for r in documents.pop(doc) for i, x in enumerate(np.frombuffer(r.ids, "<u4")))
        assert ids == Counter(x for tokens in wanted for x in enumerate(tokens))
    assert not documents
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in rows)])
        assert [r.offset for r in rows] == ends[:-1].tolist() and (ends[-1] == capacity or ends[-1].bit_count() == 1)
    return sequences


def test_odd_rows_keep_every_token(odd_docs, odd_rows, no_docs, tokenizer):
    packed = pack_mixture(odd_docs, capacity=64, sequences_each=8, least_piece=8, keep_ids=True).collect()
    sequences = check_layout(packed, [r[:2] for r in odd_rows], tokenizer, 64)
    short = [s for s, rows in sequences.items() if sum(r.length for r in rows) < 64]
    assert sorted(sequences) == list(range(len(sequences))) and len(short) <= 6
    assert pack_mixture(no_docs).collect() == []


def test_special_strings_and_white_space_are_text(spark, tokenizer):
    texts = [(1, "a <|endoftext|> b"), (2, "It's\t\x1ca　 É́ \n\n x’s 12"), (3, "  "), (4, "ΟΔΟΣ don't stop")]
    docs = spark.createDataFrame([(*t, "s") for t in texts], "doc_id bigint, text string, source string")
    check_layout(pack_mixture(docs, capacity=16, keep_ids=True).collect(), texts, tokenizer, 16)


def test_sequences_have_the_mixture_of_the_corpus(spark):
    lengths = {"large": [900] * 40, "middle": [150] * 100, "small": [30] * 100}
    rows = [(s, n, "word " * (n - 1)) for s, many in lengths.items() for n in many]
    docs = spark.createDataFrame([(i, t, s) for i, (s, _, t) in enumerate(rows)], "doc_id bigint, text string, source string").repartition(3)
    share, total = {s: sum(many) for s, many in lengths.items()}, sum(n for _, n, _ in rows)
    found = defaultdict(Counter)
    for r in pack_mixture(docs, capacity=1024, sequences_each=10, least_piece=16).collect():
        found[r.sequence_id][r.source] += r.length
    carried = Counter()
    for number in sorted(found):
        size = found[number].total()
        for source, tokens in share.items():
            carried[source] += tokens * size / total - found[number][source]
            assert abs(carried[source]) <= 3 * 16 + 3


def test_small_debts_wait():
    pieces = list(fill_sequences([[100, 100], [9, 9]], [0.9, 0.1], [0.0, 0.0], [50, 50, 50, 50, 18], 8))
    assert sum(p[-1] for p in pieces) == 218 and [p[1:] for p in pieces if p[1] == 1] == [(1, 0, 0, 9), (1, 1, 0, 9)]


def test_leftover_sequences_are_powers_of_two():
    assert list(sequence_ends(8, 27, 8, 27)) == [(1, 8, 16), (2, 16, 24), (3, 24, 26), (4, 26, 27)]
    assert list(sequence_ends(25, 27, 8, 27)) == [(3, 24, 26), (4, 26, 27)]
