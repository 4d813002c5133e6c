"""Packed sequences against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from tessera.llm.packing import best_fit_plan, pack_documents


def test_pieces_hold_all_tokens(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text, *_ in odd_rows}
    packed = pack_documents(odd_docs, capacity=128, keep_ids=True).collect()
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].add((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    for doc, ids in expected.items():
        parts = sorted(pieces[doc])
        assert b"".join(p[2] for p in parts) == array("I", ids).tobytes()
        assert [p[0] for p in parts] == list(range(-(-len(ids) // 128)))
        assert [p[1] for p in parts] == [sum(len(q[2]) // 4 for q in parts[:i]) for i in range(len(parts))]
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 128
    total = sum(r.length for r in packed)
    assert len(sequences) <= total / 128 * 1.1 + 1


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    counts = {rng.randint(1, 64): rng.randint(1, 500) for _ in range(40)}
    room, placed = defaultdict(list), defaultdict(int)
    for length, first, end, each, sequence, offset in best_fit_plan(counts, 64):
        assert first == placed[length]
        placed[length] = end
        for i in range(end - first):
            room[sequence + i // each].append((offset + i % each * length, length))
    assert dict(placed) == counts
    for held in room.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and held[0][0] == 0 and sum(held[-1]) <= 64


def test_empty_table(no_docs):
    assert pack_documents(no_docs).collect() == []
