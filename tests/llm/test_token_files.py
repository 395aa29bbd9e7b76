"""Files of token ids: exact round trips, random access and damage, on small rows made up here."""

import io
import os
import struct
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tidepool.llm import queries
from tidepool.llm.token_files import (FILE_END, DamagedFile, FileBuilder, TextEncoder, TokenFile,
                                      read_token_files, with_starts, write_token_files)
from tidepool.session import new_run_dir


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = ["two  spaces \n\n  and\tmore ", "it's a test. Été 42 , x", "a<|endoftext|> b", "zero\0 byte in it",
             "今天 天气 很好", "mark ᠎ and \x85 next \x1c line", None, "", " ", "word " * 30_000]


@pytest.fixture(scope="module")
def written(spark):
    rows = [(7 * i % 31 - 3, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (4, "it's a test.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    path = new_run_dir(spark, "token-files-test")
    write_token_files(docs, path, file_bytes=200)
    return rows, path


def test_round_trip(spark, written):
    rows, path = written
    exact = Tokenizer.from_file(vocabulary())
    got = with_starts(read_token_files(spark, path)).orderBy("start").collect()
    assert len({(r["part"], r["number"]) for r in got}) > 3
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    want = sorted((str(i), [*exact.encode(text or "", add_special_tokens=False).ids, 2]) for i, text, _ in rows)
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == want
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]) // 4)
        start += r["n_tokens"]


def test_wanted_documents_only(spark, written):
    rows, path = written
    got = read_token_files(spark, path, wanted=[4, 11, 999]).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows if r[0] in (4, 11))


class Counting(io.BytesIO):
    fetched = 0

    def read(self, size=-1):
        data = super().read(size)
        self.fetched += len(data)
        return data


def made_up_file():
    built = FileBuilder(2, 5)
    documents = [np.random.default_rng(i).integers(0, 50_000, 5_000).astype("<u4").tobytes() for i in range(20)]
    for i, ids in enumerate(documents):
        built.add(i or None, ids)
    return built.content() + FILE_END, documents


def test_one_document_is_fetched_without_the_others():
    content, documents = made_up_file()
    file = Counting(content)
    tokens = TokenFile(file)
    assert tokens.read(13) == documents[13] and tokens.doc_ids == [None, *range(1, 20)]
    assert tokens.header == (2, 5, 1, 100_000) and file.fetched < len(content) / 10


def test_any_zstandard_reader_gets_the_ids():
    content, documents = made_up_file()
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True)
    assert reader.read() == b"".join(documents)


def test_damage_is_found():
    content, _ = made_up_file()
    middle = len(content) // 2
    broken = content[:middle] + bytes([content[middle] ^ 1]) + content[middle + 1:]
    with pytest.raises(DamagedFile):
        tokens = TokenFile(io.BytesIO(broken))
        [tokens.read(i) for i in range(20)]
    for wrong in (content[:-3], content[:-17] + struct.pack("<Q", 0) + content[-9:]):
        with pytest.raises(DamagedFile):
            TokenFile(io.BytesIO(wrong))


def test_forgotten_stretches_change_nothing(monkeypatch):
    with open(vocabulary(), "rb") as file:
        encoder = TextEncoder(file.read())
    texts = [t or "" for t in ODD_TEXTS]
    first = encoder.encode(texts)
    monkeypatch.setattr(encoder, "REMEMBERED", 0)
    assert encoder.encode(texts) == first


def test_pieces_of_any_text_give_its_ids():
    exact = Tokenizer.from_file(vocabulary())
    with open(vocabulary(), "rb") as file:
        encoder = TextEncoder(file.read())
    bits = [" ", "\n", "\t", "\r\n", "\0", "\x1c", "\x85", "\xa0", "\u180e", "\u2003", "\u2028", "\u3000", "a", "word",
            "à", "É", "×", "Привет", "今天", "。", "…", "e\u0301", "'s", "'", "n't", ".", "...", "###", "<|endoftext|>", "|>", "12", "😀"]
    texts = [a + b + c for a in bits for b in bits for c in bits]
    want = exact.encode_batch_fast(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(found.ids, "<u4").tobytes() for found in want]


def test_new_words_skip_the_slow_splitting_of_whole_texts(monkeypatch):
    with open(vocabulary(), "rb") as file:
        encoder = TextEncoder(file.read())
    split = []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            split.extend(pieces)
            return tokenizer.encode_batch_fast(pieces, **options)

    tokenizer = encoder._tokenizer
    monkeypatch.setattr(encoder, "_tokenizer", Watched())
    text = "Made up words, été.\nAnd a mark: 7"
    assert encoder.encode([text]) == [np.array(tokenizer.encode(text).ids, "<u4").tobytes()]
    assert sorted(split) == ["\n", " 7", " été.", ",", ":"]


def test_empty_table(spark):
    path = new_run_dir(spark, "token-files-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert with_starts(read_token_files(spark, path)).count() == 0


def test_every_document_of_the_corpus(spark, small_dir):
    exact = Tokenizer.from_file(vocabulary())
    texts = {r["doc_id"]: r["text"] or "" for r in
             spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    got, start = queries.token_files(spark, small_dir).orderBy("doc_id").collect(), 0
    assert [r["doc_id"] for r in got] == sorted(texts)
    for r in got:
        ids = np.array([*exact.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
