"""Exact byte-level BPE tokenization for batches of texts."""

import json
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barograph.llm.batches import (
    to_list_array,
    counts_to_offsets,
    to_utf8_buffers,
    from_utf8_buffers,
)
from barograph.llm.vocabularies import BYTE_LEVEL_BPE, resolve_vocabulary_path

_SPACE = ord(" ")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 128


class ByteLevelTokenizer:
    """Tokenizer matching ``tokenizers`` with ``add_special_tokens=False``, several times faster.

    Byte-level BPE always starts a new token at a space followed by a visible character, at the end
    of a run of letters, and at a newline after a visible character. Texts are split wherever two
    adjacent bytes identify such a boundary, and each distinct word in a batch is encoded only once.
    """

    def __init__(self, path: str | None = None) -> None:
        self._definition = resolve_vocabulary_path(path, BYTE_LEVEL_BPE).read_text(
            encoding="utf-8"
        )
        config = json.loads(self._definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "only byte-level BPE that leaves the text as it is can be used"
            )
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._opens_word = np.arange(256) > _SPACE
        self._opens_word[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(text[0] for text in self._added.values())]
        ] = False
        self._ends_word = _build_token_boundary_table()
        for byte_pair in chain.from_iterable(map(pairwise, self._added.values())):
            self._ends_word[byte_pair] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per text. Texts must be non-null."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(from_utf8_buffers(data, word_offsets))
        token_ids = self._encode_words(words.dictionary).take(words.indices)
        text_starts = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return token_ids.flatten().to_numpy(), np.diff(text_starts).astype(np.int64)

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. A text's tokens sum to its byte length."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {token_id: len(text) for token_id, text in self._added.items()}
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where a token is guaranteed to start."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == _SPACE) & self._opens_word[data[1:]]
        is_start[offsets - 1] = False
        is_start[1:-1] |= self._ends_word[data[:-1], data[1:]]
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks to reduce call overhead, then split the IDs by byte offset."""
        data, offsets = to_utf8_buffers(words)
        is_chunk_boundary = ~self._word_starts(data, offsets)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = from_utf8_buffers(data, offsets[is_chunk_boundary]).to_pylist()
        encoded = (
            self._tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return to_list_array(
            token_ids,
            np.diff(
                np.searchsorted(counts_to_offsets(self.token_bytes[token_ids]), offsets)
            ),
        )


def _build_token_boundary_table() -> np.ndarray:
    """Build a lookup table of the ASCII byte pairs that always have a token boundary between them."""
    is_letter = np.array([chr(code).isalpha() for code in range(128)])
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:128, :128] = np.outer(is_letter, ~is_letter)
    is_boundary[_SPACE + 1 : 128, ord("\n")] = True
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
