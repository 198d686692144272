"""Tokenizing, packing and chat formatting against the tokenizer libraries and exact round trips."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from candlekit.llm import chat_format, packing, piece_lattice, queries, token_counts
from candlekit.llm.queries import vocabulary

ODD = ["", " ", "  a", "a ", "a  b", "▁ a▁b", "<s> <0x0A> <|endoftext|> x", "\n\n a\t b ", "é漢𝕏" * 50, "the " * 3000, "x" * 5000, "don't  's", "\x00a\x85 b"]


def odd_texts(n=400, seed=6):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choice(" \n\tabcthe's.,!▁é漢0123") for _ in range(rng.randint(1, 60))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([*enumerate(texts), (7000, None), (7001, "same"), (7001, "same")], "doc_id long, text string")


@pytest.mark.parametrize("segment", [11, 1 << 20])
def test_counts_equal_the_library(spark, monkeypatch, segment):
    monkeypatch.setattr(token_counts, "SEGMENT", segment)
    path = vocabulary("piece_bpe_32k.model")
    library, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.MergeCounter(path)
    texts = odd_texts()
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]
    assert counter.count_column(pa.array(texts)).tolist() == [len(library.encode(t)) for t in texts]


def test_count_query_columns(spark):
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, ["é b", "a " * 5000]), vocabulary("piece_bpe_32k.model")).collect()}
    assert (found[0].n_bytes, found[0].over_limit, found[1].over_limit) == (4, False, True)
    assert (found[7000].n_bytes, found[7000].n_tokens) == (0, 0)


def test_packing_holds_every_token_once(spark):
    texts, path = odd_texts(), vocabulary("byte_bpe_50k.json")
    docs, library = documents(spark, texts), Tokenizer.from_file(path)
    cut = packing.cut(docs, path, with_ids=True)
    packed = packing.pack(cut, docs.count())
    rows = packed.collect()
    own = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) <= 2048 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.doc_id < 7000:
            assert r.start == len(own.setdefault(r.doc_id, []))
            own[r.doc_id] += r.ids
    assert [own[i] for i in range(len(texts))] == [[*library.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert [r.ids for r in rows if r.doc_id == 7000] == [[0]] and sum(r.doc_id == 7001 for r in rows) == 2
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 + 2
    assert {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()} == ends
    assert packing.pack(packing.cut(docs.limit(0), path), 0).count() == 0


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    rooms, expected = [], []
    for i in sorted(range(300), key=lambda i: -lengths[i]):  # plain search through all open sequences
        fits = [r for r in rooms if r >= lengths[i]]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 50) - lengths[i])
        expected.append(rooms[-1])
    places = packing.place(lengths, 50)
    assert len(rooms) == 1 + max(s for s, _ in places)
    assert sorted(expected) == sorted(50 - offset - lengths[i] for i, (_, offset) in enumerate(places))


def test_chat_round_trip(spark):
    path = vocabulary("byte_bpe_50k.json")
    # Chat turns are made up for this test; some contain marks of the format itself.
    said = ["", "plain", r"<|end|> <\|end|> <\\|text|>", "é漢𝕏 <|endoftext|>", " spaces \n", "<", "\\", "long " * 20_000]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, None, "x"), (2, None, "assistant", None), (2, 1, "assistant", "last")]
    frame = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, input_ids string")
    found = {r.conv_id: r for r in chat_format.format_conversations(frame, path).collect()}
    assert chat_format.read_turns(found[1].text) == [(r, t) for _, _, r, t in turns[:8]]
    assert chat_format.read_turns(found[2].text) == [("assistant", ""), ("", "x"), ("assistant", "last")]
    tokenizer = chat_format.marked_tokenizer(path)
    assert chat_format.learned_texts(found[1].input_ids, found[1].loss_mask, tokenizer) == said[1::2]
    assert chat_format.learned_texts(found[2].input_ids, found[2].loss_mask, tokenizer) == ["last"]
    assert chat_format.format_conversations(frame.limit(0), path).count() == 0


def test_piece_lattice_equals_the_library_and_decodes(spark):
    path = vocabulary("piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), piece_lattice.piece_table(spark, path)
    rng = random.Random(3)
    runs = ["".join(rng.choice(letters) for _ in range(20_000)) for letters in ("abcdefghijklmnopqrstuvwxyz0123456789+/", "的一是不了人我在有他这", "=", "aé𝄞 ")]
    texts = [*odd_texts(60), *runs, "a▁b ▁", "x" * 41 + " y"]
    docs = documents(spark, texts)
    encoded = piece_lattice.encode(docs, pieces)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert [found[i] for i in range(len(texts))] == [library.encode(t) for t in texts]
    assert found[7000] == [] and encoded.where("doc_id = 7001").count() == 2
    decoded = {r.doc_id: r.text for r in piece_lattice.decode(encoded, pieces).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t.replace("▁", " ") for t in texts]


def test_texts_are_encoded_where_they_are(spark):
    path = vocabulary("piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), piece_lattice.piece_table(spark, path)
    # characters without a piece inside words, and words as long as a lattice can be and one longer
    texts = ["one\ntwo 𝄞x𝄞\n\n end", "thethethe " + "ab" * 19 + "c " + "ab" * 20, "  two  spaces ", "\n"]
    encoded = piece_lattice.encode(documents(spark, texts), pieces)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert [found[i] for i in range(len(texts))] == [library.encode(t) for t in texts]
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan


def test_encoded_documents_decode_to_their_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = sorted((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect())
    assert sorted((r.doc_id, r.text_sha256) for r in queries.encoded_pieces(spark, sf0001).collect()) == expected


def test_unigram_lattice_takes_the_best_path(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.5, "▁a": -4.0, "ba": -3.0, "bab": -6.0}
    pieces = spark.createDataFrame([(p, None, i, s) for i, (p, s) in enumerate(scores.items())], "piece string, byte int, id int, score double")

    def best(word):  # every way to cut the word
        ways = [(scores[word[:k]] + s, [word[:k], *rest]) for k in range(1, len(word) + 1) if word[:k] in scores for s, rest in (best(word[k:]) if k < len(word) else [(0, [])])]
        return [max(ways)] if ways else []

    words = ["▁ab", "▁abab", "▁bbaab", "▁a"]
    found = piece_lattice.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces, piece_lattice.UNIGRAM)
    names = list(scores)
    expected = {w: best(w)[0][1] for w in words}
    assert {r.word: [names[i] for i in r.ids] for r in found.collect()} == expected
    cutter = piece_lattice.LongWords(pieces, piece_lattice.UNIGRAM)
    assert {w: [names[i] for i in cutter.ids(w)] for w in words} == expected
