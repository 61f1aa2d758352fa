"""BPE encoding and token files against the tokenizers library."""

import random
from zlib import crc32

import numpy as np
import pytest
from corpus import SCHEMA, documents

from meterline.llm.bpe import BytePairCodec, encode_and_decode
from meterline.llm.queries import tokenizer_json
from meterline.llm.token_files import LibraryEncoder, read_token_files, write_token_files
from meterline.session import fresh_dir

CHARACTERS = [*"ab 'sStrelL\n\t\u00a0\u3000\x1c\x85 é中1٣!?%_-\r\x0b\x00😀", "<|endoftext|>", "  ", " \n", "'ve"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json())


def test_ids_and_texts_equal_the_librarys(library):
    rng = random.Random(8)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [text or "" for _, text, *_ in documents()] + ["a" * 3000, "thequick" * 200]
    codec = BytePairCodec(tokenizer_json())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        encoded = codec.encode(text)
        assert np.frombuffer(encoded, "<u4").tolist() == ids
        assert codec.decode(encoded) == library.decode(ids, skip_special_tokens=False)


def test_encoding_a_table(spark):
    rows = documents()
    got = encode_and_decode(spark.createDataFrame(rows, SCHEMA), tokenizer_json()).collect()
    order = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, r.decoded) for r in got), key=order) == sorted(((r[0], r[1] or "") for r in rows), key=order)
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in got)


def test_token_files_hold_the_corpus_in_order(spark, library):
    rows = [row for row in documents() if row[0] != 7] + [(500, "x <|endoftext|> y", None, None, None)]
    folder = fresh_dir(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(6), tokenizer_json(), folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((row[0] for row in rows), key=lambda at: (at is not None, at or 0))
    start = 0
    by_id = {row[0]: row[1] for row in rows if row[0] is not None}
    for r in got:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id is not None:
            ids = np.array([*library.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
            assert crc32(r.token_ids) == crc32(ids.tobytes())


class CountedLookups(dict):
    """A dictionary that counts how often a value is taken from it."""

    taken = 0

    def __getitem__(self, key):
        self.taken += 1
        return super().__getitem__(key)


def test_repeated_words_are_looked_up_once(library):
    encoder = LibraryEncoder(tokenizer_json())
    encoder.spaced = CountedLookups()
    texts = ["one two two two", "", " two", "\ntwo one", "two  one ", "<|endoftext|> two", "\u00e9 two,\ntwo one"] * 20
    got = encoder.encode_all(texts)
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in got] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.spaced.taken == len(encoder.spaced) == 3
    assert encoder.encode_all([]) == [] and encoder.encode_all(["a  b"]) == [encoder.encode_once(["a  b"])[0].tobytes()]


def test_token_files_of_an_empty_table_and_a_remote_folder(spark):
    folder = fresh_dir(spark, "tokens")
    write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_json(), folder)
    assert read_token_files(spark, folder).count() == 0
    with pytest.raises(ValueError, match="mounted"):
        write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_json(), "s3://bucket/tokens")
