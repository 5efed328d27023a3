"""A byte-level BPE tokenizer, applied word by word.

Byte-level BPE pre-tokenizes text with a fixed pattern and never merges across the resulting
boundaries. Text can therefore be split at any guaranteed boundary, and the resulting *words* encode
to the same ids in isolation as in context. Two kinds of boundary are guaranteed: the start of a
whitespace run, and between a letter and a period or comma.
"""

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from siftmill.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# Matches a word with its leading whitespace. The first alternative stops before a period or comma.
WORD_PATTERN = r"(?U) ?\p{L}++(?=[ .,])|\s*+\S++|\s++"

_SPACE_BYTES = [0x20, *range(0x09, 0x0E)]
_IS_SPACE = np.isin(np.arange(256), _SPACE_BYTES)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

_WORDS_PER_CALL = 32


def default_tokenizer_file() -> str:
    """Return the path to the default byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class WordTokenizer:
    """Loads a ``tokenizers`` JSON file once and is serialized to executors with the JSON text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        _validate_tokenizer_config(config, path)
        self.pieces = _decode_vocabulary(config)
        self.id_type = np.dtype("<u2" if max(self.pieces) < 2**16 - 1 else "<u4")
        self.unused_id = np.array(np.iinfo(self.id_type).max, self.id_type)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as the bytes of an ``id_type`` array.

        The library's per-call overhead exceeds the cost of encoding a word. Adjacent words that
        cannot merge are therefore concatenated, and their ids are split again by token byte length.
        """
        data, offsets = flatten_bytes(words)
        is_group_start = ~_is_whitespace_start(data, offsets[:-1])
        is_group_start[::_WORDS_PER_CALL] = True
        texts = to_binary_array(
            data, np.append(offsets[:-1][is_group_start], len(data))
        ).cast(pa.string())
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._piece_sizes[ids]), offsets)
        return to_binary_array(ids, id_offsets * ids.itemsize)

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _piece_sizes(self) -> np.ndarray:
        return np.array(
            [
                len(self.pieces.get(token_id, b""))
                for token_id in range(max(self.pieces) + 1)
            ]
        )


class TextEncoder:
    """Encodes whole texts, caching the token ids of the first ``capacity`` short words seen."""

    def __init__(self, tokenizer: WordTokenizer, capacity: int = 2**20):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = to_binary_array(data, split_points).dictionary_encode()
        encoded, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids = encoded.view(self._tokenizer.id_type)
        return (
            ids,
            word_offsets[np.searchsorted(split_points, text_offsets)] // ids.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        keys = words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        encoded = self._tokenizer.encode_words(words.filter(is_miss))
        if len(self._known) < self._capacity:
            new_entries = zip(keys[is_miss], encoded.to_numpy(zero_copy_only=False))
            self._known.update(entry for entry in new_entries if len(entry[0]) <= 32)
        indices = np.where(
            is_miss, len(words) + np.cumsum(is_miss) - 1, np.arange(len(words))
        )
        return pa.concat_arrays([cached, encoded]).take(indices)


def _is_whitespace_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions where ASCII whitespace follows a character known not to be whitespace."""
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    may_follow_space = _IS_SPACE[prev_byte] | (
        (prev_byte >= 0x80) & _MAY_BE_MULTIBYTE_SPACE[second_prev_byte]
    )
    return _IS_SPACE[data[positions]] & ~may_follow_space


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_split_point = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data <= 0x20)
    is_split_point[space_positions] = _is_whitespace_start(data, space_positions)
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split_point[punct_positions] = _IS_LETTER[data[punct_positions - 1]]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _validate_tokenizer_config(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE, so words need their context"
        )


def _decode_vocabulary(config: dict) -> dict[int, bytes]:
    """Map token ids to bytes. The file stores non-printable bytes as characters from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    entries = config["model"]["vocab"].items()
    pieces = {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in entries
    }
    return pieces | {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
