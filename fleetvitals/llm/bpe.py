"""Byte-level BPE using a SentencePiece model serialised directly from a token-to-rank vocabulary.

Each byte maps to one character, each token becomes a piece scored by its negative rank, and normalisation is the
identity. SentencePiece then merges the lowest-ranked pair first, leftmost on ties, as byte-level BPE requires.
Encoding and decoding are row-wise maps with no shuffle, and the model size depends only on the vocabulary.
"""

from __future__ import annotations

import base64
import codecs
import struct
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleetvitals.llm.batches import (
    bounded_slices,
    flatten_text_bytes,
    lengths_to_offsets,
    map_text_batches,
    struct_array,
    with_struct_fields,
)

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned since Unicode 16, which are missing from tiktoken's tables.
_RECENT_CODE_POINTS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)
_NONCHARACTER = "\ufdd0"

# Visible ASCII maps to itself; all other bytes map to letters that have no special meaning in SentencePiece.
_BYTE_CHARACTERS = "".join(
    chr(byte if 0x20 < byte < 0x7F else 0x100 + byte) for byte in range(256)
)
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"
_PRE_TOKEN_CACHE_SIZE = 300_000


class Tokenizer:
    """A serialised SentencePiece ``model`` and the regex ``pattern`` that splits text into pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "The ranks must count from 0 without gaps and include every single byte."
            )
        self.model = _serialize_model(sorted(ranks, key=ranks.get))
        self.pattern = pattern

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full text and, if ``round_trip`` is set, the bytes ``decoded`` from those ids.

    Null and empty texts produce no ids. Strings that look like special tokens are treated as ordinary text. Every row
    is encoded, including duplicates, empty input gives empty output, and existing output columns are overwritten.
    """
    codec = _Codec(tokenizer)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return (
            struct_array(ids=ids, decoded=codec.decode(ids))
            if round_trip
            else struct_array(ids=ids)
        )

    return with_struct_fields(
        docs,
        map_text_batches(
            encode_batch,
            text_col,
            "ids array<int>" + (", decoded binary" if round_trip else ""),
        ),
    )


def decode(rows: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column, overwriting any column of that name.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    codec = _Codec(tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in bounded_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), 2**20
            ):
                yield codec.decode(id_lists[row_slice])

    return rows.withColumn("decoded", arrow_udf(decode_batches, "binary")(ids_col))


class _Codec:
    """Per-task encoder and decoder that loads the model lazily and caches pre-token encodings."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._packed_ids: dict[str, bytes] = {}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._tokenizer.model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        ids = list(range(self._processor.unk_id()))
        return dict(zip(self._processor.id_to_piece(ids), ids))

    @cached_property
    def _token_bytes(self) -> pa.Array:
        char_to_byte = codecs.charmap_build(_BYTE_CHARACTERS)
        return pa.array(
            [
                codecs.charmap_encode(piece, "strict", char_to_byte)[0]
                for piece in self._piece_ids
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pattern = regex.compile(self._tokenizer.pattern)
        has_recent_chars = pc.match_substring_regex(texts, _RECENT_CHAR_CLASS)
        pre_tokens = [
            (
                _split_with_legacy_unicode(pattern, text)
                if needs_legacy_split
                else pattern.findall(text, concurrent=False)
            )
            for text, needs_legacy_split in zip(
                texts.to_pylist(), has_recent_chars.to_pylist()
            )
        ]
        if len(self._packed_ids) > _PRE_TOKEN_CACHE_SIZE:
            self._packed_ids.clear()
        self._learn(
            list(set(chain.from_iterable(pre_tokens)).difference(self._packed_ids))
        )
        packed_rows = [
            b"".join(map(self._packed_ids.__getitem__, row)) for row in pre_tokens
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed_rows]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_rows), np.int32)
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_bytes_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, merged_ids in zip(
            pre_tokens, pieces, self._processor.encode(pieces, num_threads=1)
        ):
            # An in-vocabulary pre-token encodes as a single token, even if no merge sequence produces it.
            token_id = self._piece_ids.get(piece)
            self._packed_ids[pre_token] = array(
                "i", merged_ids if token_id is None else [token_id]
            ).tobytes()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._token_bytes))
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, token_offsets = flatten_text_bytes(
            self._token_bytes.take(np.where(in_vocab, ids, 0))
        )
        rows = [
            row.tobytes() for row in np.split(data, token_offsets[row_offsets[1:-1]])
        ]
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False) | (
            np.diff(lengths_to_offsets(~in_vocab)[row_offsets]) > 0
        )
        return pa.array(rows, pa.binary(), mask=is_invalid)


def _split_with_legacy_unicode(pattern: regex.Pattern, text: str) -> list[str]:
    """Split text into pre-tokens, treating recently assigned Unicode letters and digits as unassigned."""
    return [
        text[slice(*match.span())]
        for match in pattern.finditer(
            regex.sub(_RECENT_CHAR_CLASS, _NONCHARACTER, text)
        )
    ]


def _bytes_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _serialize_model(tokens: list[bytes]) -> bytes:
    """Serialise a ``ModelProto`` in protobuf wire format, using each token's rank as its piece id."""
    # Field numbers from sentencepiece_model.proto. Piece: 1 text, 2 score, 3 type (2 is UNKNOWN).
    pieces = [
        _encode_varint_field(1, _bytes_to_piece(token).encode())
        + _encode_varint_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_varint_field(1, _UNKNOWN_PIECE.encode()) + _encode_varint_field(3, 2)
    )
    # Trainer: 3 model type (2 is BPE), 4 vocabulary size, 40 id of the unknown piece.
    trainer_spec = (
        _encode_varint_field(3, 2)
        + _encode_varint_field(4, len(pieces))
        + _encode_varint_field(40, len(tokens))
    )
    # Normalizer: 1 name, 3 add a dummy prefix, 4 remove extra whitespace, 5 escape whitespace.
    normalizer_spec = (
        _encode_varint_field(1, b"identity")
        + _encode_varint_field(3, 0)
        + _encode_varint_field(4, 0)
        + _encode_varint_field(5, 0)
    )
    return (
        b"".join(_encode_varint_field(1, piece) for piece in pieces)
        + _encode_varint_field(2, trainer_spec)
        + _encode_varint_field(3, normalizer_spec)
    )


def _encode_varint_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
