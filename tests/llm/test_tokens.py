"""Byte-pair encoding and token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meridian.llm import bpe, token_files
from meridian.session import new_workspace

ODD = ["", "a<|endoftext|>b <|endoftext|>", "  a  b \n\n c\t d", "don't  'S x's 'tis", "x" * 3000 + " " * 50 + "ab" * 2000,
       "\x1c a\x85b\xa0c x​z", "한국어 \U0001f600 ١٢٣ ² é", "can't've\r\n"]


def random_texts(count):
    pick = random.Random(5)
    signs = " \n\t\x1f\x85\xa0ab'sTé1٣!.,-<|>　​\U0001f600́Σ€"
    return ["".join(pick.choice(signs) for _ in range(pick.randint(1, 40))) for _ in range(count)]


def test_ids_and_decoded_text_equal_the_library():
    pairs, library = bpe.BytePairs(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path())
    texts = ODD + random_texts(3000)
    for text, ids in zip(texts, pairs.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert pairs.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_long_words_merge_like_short_ones():
    pairs = bpe.BytePairs(bpe.vocabulary_path())
    for word in (b"international", b"aaaaaaab", b"x"):
        parts = pairs.byte_ids[np.frombuffer(word, np.uint8)]
        assert pairs.merge_long(parts.tolist()) == pairs.merge(parts, np.array([len(word)]))[0].tolist()


def test_encode_and_decode_columns(spark):
    rows = spark.createDataFrame([(1, "one two", "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, ids string")
    out = bpe.encode(rows, bpe.vocabulary_path())
    assert out.columns == ["doc_id", "text", "ids"]
    back = out.select("doc_id", bpe.decode(out["ids"], bpe.vocabulary_path()).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in back] == ["one two", "", ""]
    assert bpe.encode(rows.limit(0), bpe.vocabulary_path(), decode=True).count() == 0


def test_distinct_words_are_encoded_like_whole_texts():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD + random_texts(3000)
    for text, ids in zip(texts, token_files.encode_slices(pa.array(texts), library, {})):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_are_read_back_in_file_and_in_random_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(5, "b c", 1), (None, None, 2), (1, "a", 3), (1, "a", 3)], "doc_id long, text string, ids int")
    folder = new_workspace(spark, "test")
    token_files.write_token_files(rows, folder, path, end_id=1)
    library = Tokenizer.from_file(path)
    expected = [(None, [1]), *[(1, [*library.encode("a").ids, 1])] * 2, (5, [*library.encode("b c").ids, 1])]
    plain = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, folder).collect()]
    assert plain == expected
    mixed = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, folder, seed=4).collect()]
    assert sorted(map(str, mixed)) == sorted(map(str, expected))


def test_long_texts_are_encoded_a_few_at_a_time(spark, monkeypatch):
    encode = token_files.encode_slices

    def few(column, tokenizer, known):
        assert len(column) <= 1000
        return encode(column, tokenizer, known)

    monkeypatch.setattr(token_files, "encode_slices", few)
    folder = new_workspace(spark, "test")
    rows = spark.range(3000).selectExpr("id as doc_id", "concat('word ', id) as text")
    token_files.write_token_files(rows, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, folder).count() == 3000


def test_damage_is_noticed():
    record = token_files.frame(7, np.array([1, 2, 70000], np.uint32))
    assert [token_files.unpack(p)[1].tolist() for _, _, p in token_files.frames(record * 2)] == [[1, 2, 70000]] * 2
    for at in (0, 20, len(record) - 2):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            list(token_files.frames(bytes(broken)))
    assert token_files.masked_crc(b"a") != zlib.crc32(b"a")
