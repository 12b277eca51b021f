"""Tokenize documents into chunks of token ids using a Hugging Face `tokenizers` file."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from deedmill.llm.arrays import sizes_to_offsets, concat_ranges, top_bits
from deedmill.llm.documents import Columns, scan_texts
from deedmill.llm.words import Words

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256


def tokenize_in_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_size: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document and return `doc_id`, `piece`, `start`, `length` and `ids` per chunk.

    The full text is encoded and `eos_id` is appended, so an empty text yields one token. Tokens
    are split into chunks of up to `chunk_size` and packed into `ids` as little-endian uint32.
    `by_word` encodes each distinct word once, which is much faster; use it only with a tokenizer
    that discards whitespace and never merges across it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if "encoder" not in (worker_state := broadcast_state.value):
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            worker_state["encoder"] = (
                WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)
            )
        for batch in batches:
            ids, text_offsets = worker_state["encoder"].encode(batch["text"])
            ids = np.insert(ids, text_offsets[1:], eos_id)
            token_counts = np.diff(text_offsets) + 1
            chunk_counts = -(-token_counts // chunk_size)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(token_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * chunk_size, chunk_size
            )
            byte_offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices,
                "start": chunk_indices * chunk_size,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }

    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    texts = docs.select("doc_id", "text")
    return scan_texts(
        texts, tokenize_batches, StructType([texts.schema["doc_id"], *chunk_schema])
    )


class TextEncoder:
    """Encoder that passes full texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encodings = self._tokenizer.encode_batch_fast(
            _decode_utf8(texts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            list(map(len, ids))
        )


class WordEncoder:
    """Encoder with a fixed-size cache keyed by word hash. Only cache misses are tokenized."""

    def __init__(
        self, tokenizer: Tokenizer, slot_bits: int = 22, pool_size: int = 1 << 24
    ):
        self._tokenizer = tokenizer
        self._slot_bits = slot_bits
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._pool = np.empty(pool_size, ID_TYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._used > len(self._pool) * 3 // 4:
            self._slots.fill(0)
            self._used = 0
        words = Words(texts)
        entries = self._slots.take(top_bits(words.hashes, self._slot_bits))
        if len(misses := np.flatnonzero(entries["hash"] != words.hashes)):
            hashes, first_indices, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            entries[misses] = self._learn(
                hashes, _decode_utf8(words.strings(misses[first_indices]))
            )[inverse]
        ids = self._pool[concat_ranges(entries["start"], entries["size"])]
        return ids, sizes_to_offsets(entries["size"])[words.borders]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        ids, token_counts = [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        entries = np.empty(len(words), self._slots.dtype)
        entries["hash"], entries["size"] = hashes, np.concatenate(token_counts)
        entries["start"] = self._used + sizes_to_offsets(entries["size"])[:-1]
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        self._slots[top_bits(hashes, self._slot_bits)] = entries
        return entries


def _decode_utf8(texts: pa.Array) -> list[str]:
    """Decode to Python strings, using the replacement character for invalid UTF-8."""
    raw = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]
