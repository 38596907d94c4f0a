"""Byte-level BPE against the tiktoken library and exact round trips."""

import hashlib
import random
import struct

import tiktoken

from cardwatch.llm.byte_bpe import PATTERN, ByteEncoder, PerfectHash, default_ranks, encode_and_decode, read_ranks, \
    with_digests


def _library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


def test_same_ids_as_the_library_for_every_kind_of_character():
    own, library = ByteEncoder(read_ranks(default_ranks())), _library()
    rng = random.Random(1)
    points = [c for c in range(0x3000) if not 0xD800 <= c < 0xE000] + [0x1F600, 0x10FFFF, 0xFEFF, 0x20000]
    texts = [f"a{chr(c)} {chr(c)}{chr(c)}1 b" for c in points]
    texts += ["".join(chr(rng.choice(points)) for _ in range(40)) for _ in range(300)]
    texts += ["", " ", "\n\n  x", "it's we'll I'D <|endoftext|>", "ab" * 3000, "é" * 501, "0123456789" * 50, "  \t\r\n "]
    for text in texts:
        ids = struct.unpack(f"<{len(own.encode(text)) // 4}I", own.encode(text))
        assert list(ids) == library.encode_ordinary(text), repr(text)
        assert own.decode(own.encode(text)) == text.encode()


def test_new_words_are_merged_together_with_the_ids_of_the_library():
    own, library, rng = ByteEncoder(read_ranks(default_ranks())), _library(), random.Random(2)
    alone, merge = [], own.merge
    own.merge = lambda raw: alone.append(raw) or merge(raw)
    # Made-up words, most of them unlike any token, and two too long to be merged with others.
    words = ["".join(rng.choices("aeinrstößçé", k=rng.randint(1, 14))) for _ in range(5000)]
    texts = [" ".join(words[i:i + 50]) for i in range(0, 5000, 50)] + ["", "ab" * 40, "é" * 40]
    assert [list(struct.unpack(f"<{len(ids) // 4}I", ids)) for ids in own.encode_all(texts)] == \
        [library.encode_ordinary(text) for text in texts]
    assert alone == [b"ab" * 40, "é".encode() * 40]


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = {str(i).encode(): i for i in range(2000)}
    table = PerfectHash(keys)
    assert sorted(v for _, v in table.slots) == list(range(2000))
    assert all(table.get(k) == v for k, v in keys.items())
    assert table.get(b"stranger") is None and PerfectHash({}).get(b"") is None


def test_documents_keep_their_columns_and_round_trip(spark):
    rows = [(1, "Some text, größer.", 5), (2, None, None), (2, None, None), (None, "", 0), (4, "x " * 20000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = with_digests(encode_and_decode(docs)).collect()
    assert len(got) == 5
    for r in got:
        text = r["text"] or ""
        ids = _library().encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert encode_and_decode(docs.limit(0)).count() == 0
