"""Byte-level BPE encoding and decoding, using tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from tenantferry.llm.arrays import slices_by_weight, to_lists
from tenantferry.llm.words import CHUNK_BYTES, iter_text_chunks

# The GPT-2 pre-tokenization pattern. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of context: before whitespace that follows non-whitespace
# and, for texts without whitespace, before punctuation that follows an ASCII letter or digit or a Han character.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z0-9一-龥])[!-/:-@、。，]")

# A whitespace match long enough to risk a stack overflow in tiktoken's regex engine.
_LONG_RUN_CHARS = 1 << 17
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<![{_SPACES}])([{_SPACES}]{{{_LONG_RUN_CHARS},}})(?![^{_SPACES}])"
)


def read_ranks(rank_file: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``piece_chars`` characters, preserving tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], piece_chars: int):
        self._piece_chars = piece_chars
        self._splitting_by = cache(
            lambda pattern: tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        )

    def _ids(self, text: str) -> Iterator[np.ndarray]:
        for chunk in split_at_safe_boundaries(text, self._piece_chars):
            segments = (
                _LONG_WHITESPACE_RUN.split(chunk)
                if len(chunk) >= _LONG_RUN_CHARS
                else [chunk]
            )
            for segment, pattern in zip(segments, cycle([SPLIT_PATTERN, "(?s).+"])):
                yield self._splitting_by(pattern).encode_to_numpy(segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.concatenate([*self._ids(text)]) for text in texts.to_pylist()]
        return to_lists(
            np.concatenate(ids).astype(np.int32), np.array([*map(len, ids)])
        )


def _build_vocabulary(ranks: dict[bytes, int]) -> pa.Array:
    """Build an array mapping each token id to its bytes, with null for unused ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _decode_ids(vocabulary: pa.Array, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary) - 1
    tokens = vocabulary.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    return pc.binary_join(
        to_lists(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
    )


class ByteBpe:
    """A tokenizer for DataFrames. Its ranks are read once and broadcast, so executors do not need the file.

    Special token strings are encoded as ordinary text. Rows are processed independently, so duplicates are
    preserved. Other columns pass through, and any that share a name with an output column are overwritten.
    """

    def __init__(self, spark: SparkSession, rank_file: str | os.PathLike | None = None):
        self._ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def encode(
        self, docs_df: DataFrame, piece_chars: int = 1 << 16, round_trip: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` for the full ``text``. A null or empty text has no tokens.

        Long texts are passed to tiktoken in chunks of about ``piece_chars`` characters, which does not affect the ids.
        Invalid UTF-8 is replaced with U+FFFD. With ``round_trip``, the same task also adds ``decoded``, as
        :meth:`decode` would. Duplicate rows are preserved, and empty input returns an empty DataFrame.
        """
        if piece_chars < 1:
            raise ValueError("piece_chars must be positive")
        ranks = self._ranks

        @arrow_udf("ids array<int>, decoded binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(ranks.value, piece_chars)
            vocabulary = _build_vocabulary(ranks.value)
            for texts in iter_text_chunks(batches):
                ids = encoder.encode(texts)
                decoded = (
                    _decode_ids(vocabulary, ids)
                    if round_trip
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        result = encode(make_valid_utf8("text"))
        columns = {
            "token_ids": result["ids"],
            "n_tokens": size(result["ids"]).cast("long"),
        }
        return docs_df.withColumns(
            columns | {"decoded": result["decoded"]} if round_trip else columns
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the raw bytes of ``token_ids``. These may be invalid UTF-8, as ids can end mid-character.

        A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
        """
        ranks = self._ranks

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _build_vocabulary(ranks.value)
            for ids in batches:
                for chunk in slices_by_weight(
                    ids.value_lengths().fill_null(0).to_numpy() + 1, CHUNK_BYTES
                ):
                    yield _decode_ids(vocabulary, ids[chunk])

        return df.withColumn("decoded", decode("token_ids"))
