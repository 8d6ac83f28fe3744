"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import AddedToken, Tokenizer

from tillwatch.functions.basic import ColumnOrName
from tillwatch.llm.arrays import make_list_array
from tillwatch.llm.texts import (
    NON_SPACE_MASK,
    Spans,
    TextBlock,
    build_byte_mask,
    map_texts,
)

ID_BYTES = 4

# Each task caches token ids by word and clears the cache once it exceeds this size.
_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 256

_LETTER_MASK = build_byte_mask(rb"[A-Za-z]")
_PUNCTUATION_MASK = build_byte_mask(rb"[!-&(-/:;?@]")


def token_ids(text: ColumnOrName, tokenizer_path: str, eos_id: int) -> Column:
    """Return the text's token ids followed by ``eos_id``, packed as little-endian 32-bit integers.

    No special tokens are added, and null text is treated as empty. The tokenizer file is read on
    the driver, so executors do not need a copy.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = _WordEncoder if _supports_word_encoding(definition) else _TextEncoder
    return map_texts(text, encoder_cls(definition, eos_id), "binary", block_bytes=2**21)


def _supports_word_encoding(definition: str) -> bool:
    """Check that the tokenizer marks word ends, ignores spacing and case, and splits punctuation."""
    config = json.loads(definition)
    if (
        not config["model"].get("end_of_word_suffix")
        or "\n" in config["model"]["vocab"]
    ):
        return False
    fragments = [
        *string.printable,
        *(token["content"] for token in config["added_tokens"]),
    ]
    probe = TextBlock.of(
        pa.array([f" Ab{fragment}Cd{fragment} {fragment}e" for fragment in fragments])
    )
    return _WordEncoder(definition, 0)(probe).equals(_TextEncoder(definition, 0)(probe))


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    # Each task has one core, so the library's own threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )


class _TextEncoder:
    """Encodes each text in a single tokenizer call."""

    def __init__(self, definition: str, eos_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = eos_id.to_bytes(ID_BYTES, "little")

    def __call__(self, block: TextBlock) -> pa.Array:
        texts = (
            block.data[start:][:size]
            for start, size in zip(block.offsets, block.lengths)
        )
        encoded = (
            _encode_text(self.tokenizer, text.tobytes().decode()) for text in texts
        )
        return pa.array([ids.tobytes() + self.end for ids in encoded], pa.binary())


class _WordEncoder(_TextEncoder):
    """Encodes each distinct word once and caches it, giving the same ids several times faster."""

    def __init__(self, definition: str, eos_id: int):
        super().__init__(definition, eos_id)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.separator = self.tokenizer.token_to_id("\n")
        self.remembered: dict[bytes, bytes] = {}

    def __call__(self, block: TextBlock) -> pa.Array:
        words, data = _pre_tokenize(block)
        dict_encoded = words.cut(data).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.remembered) > _MAX_CACHED_WORDS:
            self.remembered.clear()
        uncached_words = [
            word for word in distinct_words if word not in self.remembered
        ]
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            self._remember(uncached_words[start : start + _WORDS_PER_CALL])
        ids_per_word = pa.array(
            [self.remembered[word] for word in distinct_words], pa.binary()
        )
        ids_per_text = pc.binary_join(
            make_list_array(ids_per_word.take(dict_encoded.indices), words.offsets), b""
        )
        return pc.binary_join_element_wise(ids_per_text, self.end, b"")

    def _remember(self, words: list[bytes]) -> None:
        ids = _encode_text(self.tokenizer, b"\n".join([*words, b""]).decode())
        packed, start = ids.tobytes(), 0
        ends = np.flatnonzero(ids == self.separator) * ID_BYTES
        for word, end in zip(words, ends.tolist(), strict=True):
            self.remembered[word], start = packed[start:end], end + ID_BYTES


def _pre_tokenize(block: TextBlock) -> tuple[Spans, np.ndarray]:
    """Split into words, lowercasing initials and detaching trailing punctuation for cache reuse."""
    words = block.words(NON_SPACE_MASK)
    data = block.data.copy()
    # Skip letters followed by a non-ASCII character: whether the two combine can depend on case.
    initials = words.starts[data[words.starts + 1] < 0x80]
    data[initials] = block.lowered()[initials]
    splits = np.flatnonzero(_PUNCTUATION_MASK.take(data))
    splits = splits[_LETTER_MASK[data[splits - 1]]]
    idx = np.searchsorted(words.starts, splits)
    starts = np.insert(words.starts, idx, splits)
    ends = np.insert(words.ends, idx - 1, splits)
    return Spans(starts, ends, np.searchsorted(starts, block.offsets)), data
