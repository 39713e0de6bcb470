"""Token files against direct encoding, and the grammar's exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratecraft.llm.token_store import Encoder, _tally, compress, expand, pack, read_tokens, stored_token_checksums, unpack, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "Plain words, and  two   spaces. ", " lead", "", None, "\n\n x\n y \n", "a  b　 c  \u0085 d", "é è ü 漢 字 😀 x",
    "\x1c a\x1f b", "tab\t next\r\n line", "<|endoftext|> is text", "it's we'll I'd 123 45a", "word " * 3000, " ", "  q   r", "é", " ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_pieces_encode_like_whole_texts(tokenizer):
    texts = [t and t.encode() for t in TEXTS]
    encoder = Encoder(PATH)
    for _ in range(2):
        ids, n = encoder.encode(texts)
        for text, part in zip(TEXTS, np.split(ids, np.cumsum(n)[:-1])):
            assert part.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_many_pieces_are_encoded_in_one_call(tokenizer):
    class Counting:
        """The tokenizer, which notes how many texts it is given."""

        texts, normalizer = 0, None

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder = Encoder(PATH)
    encoder.tokenizer = Counting()
    text = "".join(f"Word{i} x{i}é, <|endoftext|>{i}\nline{i}" for i in range(1000))
    ids, _ = encoder.encode([text.encode()])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.tokenizer.texts < 50


@pytest.mark.parametrize("top", [9, 1 << 17, (1 << 31) - 1])
def test_pairs_are_tallied_at_any_size(top):
    left, right = np.random.default_rng(4).integers(top - 9, top, (2, 500), np.int32, endpoint=True)
    expected = np.unique((left.astype(np.int64) << 32) | right, return_inverse=True, return_counts=True)
    assert all(np.array_equal(a, b) for a, b in zip(_tally(left, right), expected, strict=True))


@pytest.mark.parametrize("ids", [[], [5], [1] * 1001, [1, 2] * 500 + [3], list(np.random.default_rng(1).integers(0, 9, 20_000))])
def test_grammar_round_trip(ids):
    ids = np.array(ids, np.uint32)
    g = compress(ids, base=50_257, min_count=3)
    assert expand(g).tolist() == ids.tolist()
    assert len(ids) < 1000 or len(g.symbols) < len(ids) / 2
    for a, b in [(0, 1), (7, 8), (13, 977), (len(ids) - 1, len(ids)), (5, 5)]:
        assert expand(g, a, b).tolist() == ids[max(a, 0) : b].tolist()


def test_long_passages_shared_by_few_become_single_symbols():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 50_000, 3000)
    ids = np.concatenate([x for _ in range(6) for x in (passage, rng.integers(0, 50_000, 50))])
    g = compress(ids, base=50_257)
    assert expand(g).tolist() == ids.tolist()
    assert len(g.symbols) < 6 * 60 and g.lengths.max() > 1000


def test_rules_may_pass_16_bits():
    rng = np.random.default_rng(3)
    ids = np.tile(rng.integers(0, 50_000, 40_000), 5)
    g = compress(ids, base=50_257)
    assert g.base + len(g.pairs) > 1 << 16 and expand(g).tolist() == ids.tolist()
    for bits in (8, 16, 17, 23):
        values = rng.integers(0, 1 << bits, 1001)
        assert unpack(pack(values, bits), bits).tolist() == values.tolist()


def test_files_hold_every_document_in_order(spark, tokenizer):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start int").repartition(5)
    found = sorted(stored_token_checksums(docs, PATH).collect())
    at = 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_ids_read_back(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "tokens"), PATH)
    found = {r["doc_id"]: r["ids"] for r in read_tokens(spark, str(tmp_path / "tokens")).collect()}
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}


def test_empty_table(spark):
    assert stored_token_checksums(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
