"""Sharding and packing: stable places, exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpusforge.llm import packing, sharding


def one_by_one(key: int, shards: int) -> int:
    shard, to = -1, 0
    while to < shards:
        shard = to
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        to = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_hash_moves_keys_only_to_the_new_shard():
    keys = np.arange(-2000, 2000, dtype=np.int64) * 7919
    for shards in (1, 2, 8, 100):
        now, grown = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        assert [one_by_one(int(k) % (1 << 64), shards) for k in keys] == now.tolist()
        assert set(grown[grown != now]) == {shards}
        assert abs((grown != now).mean() - 1 / (shards + 1)) < 0.05


def test_slots_are_gapless(docs, no_docs, texts):
    slots = defaultdict(list)
    for r in sharding.shard_documents(docs.union(docs.filter("doc_id = 20")), 4).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data)) and r.grown_shard in (r.shard, 4)
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(texts) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_docs, 4).count() == 0


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]
    assert bins.place(2) == (2, 8)


def test_packing_round_trip(docs, no_docs, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file, capacity = os.path.join(folder, "word_bpe_49k.json"), 256
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file, capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[k : k + capacity] for k in range(0, len(ids), capacity)]
        assert sorted(pieces[i]) == [(k, k * capacity, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1
    assert packing.pack_documents(no_docs, file).count() == 0


def test_ids_are_those_of_the_whole_text():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file = os.path.join(folder, "word_bpe_49k.json")
    # Made up for the test: signs, marks and special tokens beside letters.
    texts = ["It's he'll, don't! x's. ''s 'tis'", "a.b,c-d (e) f's'", " \t lead\r\n\x0btail \x1c x\x85y ", None, "", "É. İ. ΑΣ. क़. é. e.́ ≠ a≠",
             "x<|endoftext|>. <|startoftext|>, end|> [a]", "12.5% 3,000 ½. ²,", "no-break\xa0space. wide", "same, same. same; " * 50, "w" * 90 + "."]
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        found = list(packing.encode_texts(definition.read(), pa.array(texts)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_a_word_is_one_string_whatever_sign_follows():
    strings, first = packing.cut_strings(pa.array(["so, so. so", None, "so!"]))
    assert strings.to_pylist() == ["so", ",", " so", ".", " so", "so", "!"] and first.tolist() == [0, 5, 5, 7]
    assert packing.cut_strings(pa.array(["<|im_start|>"]))[0].to_pylist() == ["<|im_start|>"]
