"""Token files, counts and piece encoding against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import piece_encoding, token_counts, token_files
from marketlake.llm.piece_model import read_model
from marketlake.llm.text_batches import pack_by, unpacked

ODD = [None, "", " ", "  two  spaces  ", "İstanbul ΑΣ don't I'LL", "x\u0301y \u0301z a\x1cb", "漢字kana ½² ﬁ 👍\n\t\r", "<|endoftext|> </s>",
       "▁marked▁", " " * 37, "a" + " " * 13 + "b", "word " * 3000, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]


def texts():
    rng = random.Random(1)
    letters = [*"abcdeinst  '.,-19é漢ß\n²👍", "the", "ing", "tion"]
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(300)]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark, with_odd_columns):
    return with_odd_columns(spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(5))


def test_elias_fano_lists_keep_their_numbers():
    for values in ([], [0], [0, 0, 0], [5, 5, 9, 1000, 10**12], sorted(random.Random(2).choices(range(10**6), k=3000))):
        coded = token_files.EliasFano.encode(np.array(values, np.int64))
        back, rest = token_files.EliasFano.read(memoryview(bytes(coded)), coded.count, coded.largest, coded.low_bits)
        assert back.decode().tolist() == values and len(rest) == 0
        assert [back[i] for i in range(0, len(values), 97)] == values[::97]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_the_library_ids(spark, docs, folder, tmp_path, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(docs, str(tmp_path / "t"), os.path.join(folder, name), end_id=2, file_tokens=5000)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect())
    ids = [np.array([*e.ids, 2], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts()], add_special_tokens=False)]
    starts = np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [tuple(r) for r in found] == [(i, s, len(x), zlib.crc32(x.tobytes())) for i, (s, x) in enumerate(zip(starts, ids))]


def test_counts_and_pieces_are_the_library_ones(docs, folder):
    import sentencepiece

    file = os.path.join(folder, "piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=file).encode([t or "" for t in texts()])
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, file).collect()}
    assert counted == {i: len(e) for i, e in enumerate(expected)}
    encoded = piece_encoding.encode(docs, file, blocks=3)
    assert encoded.columns == [*docs.columns, "pieces"]
    rows = encoded.select("doc_id", "pieces", piece_encoding.decoded(encoded.pieces, read_model(file)).alias("back")).collect()
    assert {r.doc_id: r.pieces for r in rows} == dict(enumerate(expected))
    assert {r.doc_id: r.back for r in rows} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts())}
    assert piece_encoding.encode(docs.where("false"), file).count() == 0


def test_a_task_takes_a_bounded_number_of_words(spark, folder, monkeypatch):
    monkeypatch.setattr(piece_encoding, "_WORDS_IN_TASK", 20)
    words = spark.range(600).select(F.concat(F.lit("▁w"), "id").alias("word"))
    encoded = piece_encoding.encode_words(words, read_model(os.path.join(folder, "piece_bpe_32k.model")))
    in_tasks = [r["count"] for r in encoded.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == 600 and max(in_tasks) <= 50


def test_packed_rows_come_back_and_are_small():
    rng = random.Random(3)
    rows = pa.table({"block": pa.array([rng.randrange(4) for _ in range(2000)], pa.int32()),
                     "text": [None if i % 50 == 0 else " ".join(rng.choices(["the", "river", "runs", "été", "\n"], k=60)) for i in range(2000)]})
    packed = list(pack_by("block", bytes_held=100_000)(iter(rows.to_batches(max_chunksize=150))))
    back = [(block, text) for part in packed for block, value in zip(part["block"].to_pylist(), part["packed"])
            for text in unpacked(value)["text"].to_pylist()]
    assert len(packed) > 4 and sorted(back, key=repr) == sorted(zip(*rows.to_pydict().values()), key=repr)
    assert sum(part.nbytes for part in packed) < rows.nbytes / 2
