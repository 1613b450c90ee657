import hashlib
import os

import numpy as np
import pytest
import tiktoken

from weft.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


@pytest.mark.parametrize("text", ["ab  cd\n\n  ef 12 34x  ", "x" * 50 + " " * 30 + "y", "it's ten o'clock  now  ", "é" * 40, "a b " * 30])
def test_pieces_encode_as_the_whole(encoding, text):
    for size in (1, 3, 10):
        cut = list(byte_bpe.pieces(text, size))
        assert "".join(cut) == text
        assert [i for piece in cut for i in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("end", ["", "word", "!", "\n"])
def test_long_blank_runs(encoding, end):
    for blank in (" " * 12_000, "\n \t" * 5000):
        text = "ab" + blank + end + " cd" * (end != "")
        assert byte_bpe.encode(encoding, text) == encoding.encode_ordinary(text)
    long = "x" + " " * 2_000_000 + end
    assert encoding.decode(byte_bpe.encode(encoding, long)) == long


def test_round_trip(spark, encoding):
    texts = [None, "", "Hello  world", "<|endoftext|>", "word " * 40_000, "naïve Σ 🙂\r\n"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").drop("n_tokens")
    rows = {r["doc_id"]: r for r in byte_bpe.with_tokens(docs, "text", RANKS).collect()}
    for i, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert rows[i]["ids"] == ids and rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.with_tokens(docs.limit(0), "text", RANKS).count() == 0
