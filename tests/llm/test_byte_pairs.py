"""Byte-level encoding against the library that defines the ids, and decoding of cut characters."""

import hashlib
import random

import pytest
import tiktoken

from feedstar.llm import jobs
from feedstar.llm.byte_pairs import SPLIT_PATTERN, byte_codec, decode_bytes, encode_bytes, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


def test_ids_agree_on_random_text(ranks, library):
    rng = random.Random(4)
    pool = "aaabbest're's   \n\t\x1c\x85  .,-=!é中文字ж😀12٣½՘<|endoftext|>"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += [c * n for c in "a- =\n中" for n in (2, 3, 7, 50, 2001)]
    codec = byte_codec(ranks, SPLIT_PATTERN)
    found = [ids.tolist() for ids in codec.encode(texts)]
    assert found == [library.encode_ordinary(t) for t in texts]
    assert [codec.decode(ids).decode() for ids in found] == texts


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_digests_of_whole_documents(spark, data_root, library, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    coded = [(r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs]
    expected = [(i, len(ids), sha(",".join(map(str, ids)).encode()), sha(data)) for i, ids, data in coded]
    assert sorted(map(tuple, jobs.byte_round_trip(spark, f"{data_root}/{table}").collect())) == sorted(expected)


def test_starts_and_cut_characters(spark, ranks, library):
    # The extra columns have names that the operator uses or adds.
    rows = [(1, "a 😀 b", "x", "y"), (2, None, "x", None), (2, "", None, "y"), (2, "", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, content string, source string")
    coded = encode_bytes(docs, ranks, starts="starts")
    assert coded.columns == ["doc_id", "text", "content", "source", "ids", "starts"]
    first = coded.where("doc_id = 1").first()
    # The emoji takes two tokens, the first of which begins with the space.
    assert first.ids == library.encode_ordinary("a 😀 b") and first.starts == [0, 1, 2, 3]
    parts = coded.selectExpr("doc_id", "content", "source", "slice(ids, 1, 2) as ids")
    back = decode_bytes(parts, ranks, text="text").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in back] == [(1, "a �"), (2, ""), (2, ""), (2, "")]
    assert sorted(r.source or "" for r in back) == ["", "y", "y", "y"]
    empty = coded.limit(0)
    assert decode_bytes(encode_bytes(empty, ranks), ranks).count() == 0
    assert decode_bytes(spark.createDataFrame([(None,)], "ids array<int>"), ranks).first().data == b""
