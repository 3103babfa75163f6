import os
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dropline.llm.queries import tokenizer_file
from dropline.llm import token_records
from dropline.llm.token_records import Encoder, read_records, write_records

# Made-up texts with unusual white space, contractions, markers and very long words.
TEXTS = ["", None, "Hello  world, it 's  fine\n  x", " lead", "trail  ", "a\t b\x1c c\xa0 d　 e \n\n f", "héé 日本 🎉",
         "x <|endoftext|> y", "w" * 5000, "many words " * 3000, "a  \n  b", "it's we'll 12,345 ''quoted''"]


def test_words_encoded_alone_equal_whole_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for text, packed in zip(TEXTS, Encoder(path).encode(TEXTS)):
        assert list(struct.unpack(f"<{len(packed) // 2}H", packed)) == whole.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written(spark, tmp_path):
    rows = [(3 * i % 37 - 5, t, "extra") for i, t in enumerate(TEXTS * 2)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = str(tmp_path / "records")
    write_records(docs, folder, tokenizer_file("byte_bpe_50k.json"), 2)
    return rows, folder


def test_round_trip_in_id_order(spark, written):
    rows, folder = written
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in read_records(spark, folder).collect()}
    at = 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[key].start, got[key].n_tokens) == (at, len(ids))
        assert bytes(got[key].ids) == struct.pack(f"<{len(ids)}I", *ids)
        at += len(ids)
    assert len(got) == len(rows)


def test_shuffled_read_returns_the_same_records(spark, written):
    same = sorted(map(str, read_records(spark, written[1]).collect()))
    assert sorted(map(str, read_records(spark, written[1], shuffle_seed=4).collect())) == same


def test_damage_is_found(spark, written):
    folder = written[1]
    file = next(f for f in sorted(os.listdir(folder)) if f.endswith(".records"))
    with open(os.path.join(folder, file), "r+b") as f:
        f.seek(22)
        byte = f.read(1)
        f.seek(22)
        f.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception, match="damaged"):
        read_records(spark, folder).collect()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_records(docs, str(tmp_path / "none"), tokenizer_file("byte_bpe_50k.json"), 2)
    assert read_records(spark, str(tmp_path / "none")).count() == 0


def test_checksum_expression_matches_the_library(spark):
    data = struct.pack("<2I", 5, 70000)
    assert spark.range(1).select(F.crc32(F.lit(data))).first()[0] == zlib.crc32(data)


def test_addresses_of_object_stores():
    names = ["s3a://bucket/a", "s3n://bucket/a", "hdfs://host/a", "/s3a/a"]
    assert [token_records._address(x) for x in names] == ["s3://bucket/a", "s3://bucket/a", "hdfs://host/a", "/s3a/a"]
