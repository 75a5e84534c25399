"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from fleetvitals.llm import bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose, write_corpus
from tests.support import collect_tuples

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, tmp_path, library):
    rng = Random(1)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0'sStTaé1٣½_-.😀漢\u0301",
        "'re",
        "  ",
        "the",
        "aaa",
    ]
    texts = [
        text for text in EDGE_CASE_TEXTS if not text or " " in text or len(text) < 100
    ] + ["ab" * 5000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [prose(rng, 300, lang) for lang in ("en", "de", "ru")]
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert (
        collect_tuples(
            queries.bpe_round_trip(
                spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
            )
        )
        == expected
    )


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    # Each merge joins a neighbour to the code point's first or last byte, so token IDs reveal the exact split boundaries.
    merges = {
        pair
        for neighbour in b"a1"
        for byte in range(256)
        for pair in (bytes([neighbour, byte]), bytes([byte, neighbour]))
    }
    ranks = BYTE_VOCAB | {
        pair: rank for rank, pair in enumerate(sorted(merges), start=256)
    }
    reference = tiktoken.Encoding(
        "sweep", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = bpe._Codec(bpe.Tokenizer(ranks))
    for start in range(0, 0x110000, 0x4000):
        text = "".join(
            f"a{chr(code)}1"
            for code in range(start, start + 0x4000)
            if not 0xD800 <= code < 0xE000
        )
        assert codec.encode(
            pa.array([text])
        ).flatten().to_numpy().tolist() == reference.encode_ordinary(text), hex(start)


def test_sentencepiece_model_merges_in_rank_order():
    model = bpe.Tokenizer({**BYTE_VOCAB, b"bc": 256, b"ab": 257, b"aa": 258}).model
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert processor.encode(["abc", "aaa"]) == [[ord("a"), 256], [258, ord("a")]]
    assert processor.get_score(257) == -257


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark):
    encoded_df = bpe.encode(
        make_df(spark, "documents", [(1, "xyz"), (2, "xyzw")]),
        bpe.Tokenizer({**BYTE_VOCAB, b"xyz": 256}),
    )
    assert collect_tuples(encoded_df, "doc_id", "ids") == [
        (1, [256]),
        (2, list(b"xyzw")),
    ]


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    tokenizer = queries.load_multilingual_tokenizer()
    decoded_df = bpe.decode(
        bpe.encode(make_df(spark, "documents", rows, "ids decoded"), tokenizer),
        tokenizer,
    )
    assert sorted(row.decoded for row in decoded_df.collect()) == sorted(
        (text or "").encode() for _, text in rows
    )


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [], [104, None], [256], [-1], [255]]
    decoded_df = bpe.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "no int, ids array<int>"),
        bpe.Tokenizer(BYTE_VOCAB),
    )
    assert [text for _, text in collect_tuples(decoded_df, "no", "decoded")] == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, {**BYTE_VOCAB, b"ab": 300}], ids=["missing bytes", "gap"]
)
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError, match="ranks"):
        bpe.Tokenizer(ranks)
