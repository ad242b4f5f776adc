"""Byte-level BPE encoding and decoding with a local rank file.

Long texts are cut at boundaries where the split pattern always ends a match, so
each cut piece encodes as it would inside the whole text and no single call gets
an unbounded text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from parbook.llm.texts import keyed_texts, map_texts, read_local_file
from parbook.session import ship_package

# The pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 100_000

# No match of the pattern runs from a visible character into a following space or
# line break, and only white space looks ahead, so a cut between them changes nothing.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# White space as the pattern means it. Longer runs than this are too much for its matcher.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{10000,}}")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the text of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def cut_safely(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text into pieces of about ``size`` characters that encode independently.

    A piece grows beyond ``size`` until the next safe boundary; a text without one stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


class ByteBpe:
    """Encodes texts to token ids and decodes ids to raw bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(
            "local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        if len(text) <= 10_000:
            return self.encoding.encode_ordinary(text)
        tokens, start = [], 0
        for run in _LONG_RUN.finditer(text):
            tokens += self._encode_pieces(text[start : run.start()])
            # The last space before a visible character belongs to what follows; the others are one match.
            start = run.end() - (run.end() < len(text))
            tokens += self.encoding._encode_single_piece(text[run.start() : start])
        return tokens + self._encode_pieces(text[start:])

    def _encode_pieces(self, text: str) -> list[int]:
        return [token for piece in cut_safely(text) for token in self.encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes: a token may end inside a character, so text is never decoded piecewise."""
        return self.encoding.decode_bytes(ids)


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, rank_file: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids array<int>``.

    A null or empty text has no ids. Special tokens are never produced: their strings in a
    text are ordinary text. Repeated rows are encoded each on their own.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_local_file(tokenizer_dir, rank_file))

    def make():
        bpe = ByteBpe(parse_ranks(ranks.value))

        def encode(texts: list[bytes]) -> dict[str, object]:
            ids = [bpe.encode(text.decode()) for text in texts]
            return {"n_tokens": list(map(len, ids)), "ids": pa.array(ids, pa.list_(pa.int32()))}

        return encode

    return map_texts(keyed_texts(documents), make, "n_tokens bigint, ids array<int>")


def decode_documents(
    encoded: DataFrame, tokenizer_dir: str | None = None, rank_file: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """The raw bytes of every row of ids: ``doc_id, decoded binary``; null or no ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_local_file(tokenizer_dir, rank_file))
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(parse_ranks(ranks.value))
        for batch in batches:
            decoded = [bpe.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.binary())], names=["doc_id", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, decoded binary")


def token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None, rank_file: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Token count of every whole text, with digests of its ids and of the decoded bytes.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; ``ids_sha256`` is over the
    decimal ids joined by commas. The digests are taken where the ids are made, so
    neither ids nor texts leave the task.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_local_file(tokenizer_dir, rank_file))

    def make():
        bpe = ByteBpe(parse_ranks(ranks.value))
        decimal = [str(token) for token in range(max(bpe.encoding.max_token_value + 1, 1))]

        def digest(texts: list[bytes]) -> dict[str, object]:
            counts, id_hashes, text_hashes = [], [], []
            for text in texts:
                ids = bpe.encode(text.decode())
                counts.append(len(ids))
                id_hashes.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_hashes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            return {"n_tokens": counts, "ids_sha256": id_hashes, "decoded_sha256": text_hashes}

        return digest

    return map_texts(keyed_texts(documents), make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")

