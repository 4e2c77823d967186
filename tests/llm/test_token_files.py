"""Token files: exact round trips against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowcheck.llm import token_files
from rowcheck.llm.token_files import BlockCoder, TextEncoder, read_token_files, scaled_frequencies, write_token_files

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "\n\n", "Don't  stop\tNOW's", "a\x00b \x00 c", "<|endoftext|> and<|startoftext|>x", "ΟΔΟΣ Σ ς İstanbul ǅ", "é ́a ﬁ Å", "日本語の文 です。", "x y z\u0085w",
    "👩‍👩‍👧 1234567 3.14%", "\x1c a\x1db ​", "word " * 3000, "q" * 3000, "Tab\r\nbreak\x0bv\x0cf",
]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_encoder_gives_the_ids_of_the_library(path):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aB é'sΣ́ \n\t.,!1ñ日<|>") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    ids, sizes = TextEncoder(path).encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, expected))
    assert ids.tolist() == [i for own in expected for i in own]


def test_blocks_decode_to_what_was_coded():
    rng = np.random.default_rng(2)
    for n in (1, 2, 127, 128, 5000, 200_000):
        ids = np.minimum(rng.zipf(1.3, n), 49_000).astype(np.uint32)
        coder = BlockCoder(scaled_frequencies(np.bincount(ids)))
        data = coder.encode(ids)
        assert (coder.decode(data, n) == ids).all()
    share = np.bincount(ids) / n
    entropy = -sum(p * np.log2(p) for p in share[share > 0])
    assert len(data) * 8 / n < entropy * 1.02 + 0.5


def test_frequencies_keep_rare_ids():
    counts = np.zeros(49_408, np.int64)
    counts[:40_000] = 1
    counts[7] = 10**12
    scaled = scaled_frequencies(counts)
    assert scaled.sum() == token_files.SLOTS and (scaled[:40_000] > 0).all() and not scaled[40_000:].any()


def test_files_give_back_all_ids_in_order(spark, scratch):
    texts = [None, *ODD, *[f"text number {i} of all, again and again " * (i % 7) for i in range(300)], *["the same"] * 50]
    rows = [(None if i == 9 else 5 if i % 40 == 3 else 1000 - i, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(5)
    write_token_files(df, f"{scratch}/files", WORD_BPE, 1)
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = [(doc, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for doc, t, *_ in rows]
    order = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=order) == sorted(expected, key=order)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda d: (d is not None, d or 0))
    assert [r.start for r in got] == [0, *accumulate(len(r.ids) // 4 for r in got)][:-1]


def test_empty_table_and_damaged_block(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, f"{scratch}/empty", WORD_BPE, 1)
    assert read_token_files(spark, f"{scratch}/empty").collect() == []
    write_token_files(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), f"{scratch}/one", WORD_BPE, 1)
    damaged = spark.read.parquet(f"{scratch}/one/blocks").withColumn("crc32", F.col("crc32") + 1)
    damaged.write.parquet(f"{scratch}/two/blocks")
    spark.read.parquet(f"{scratch}/one/frequencies").write.parquet(f"{scratch}/two/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, f"{scratch}/two").collect()
