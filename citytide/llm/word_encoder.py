"""Encode a corpus with the ``tokenizers`` library, caching token ids per distinct word."""

from __future__ import annotations

import re
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from citytide.llm.tasks import WordCache, map_parts

TOKEN_ID_DTYPE = np.dtype("<u4")

_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_MARKS = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_MARKS}]?)")
_WHITESPACE_PROBE = " One  two's,\tthree\n4 5.\r\n\x0b\x0cé \u0301x ".encode()
_PLAIN_WORD_PROBES = [
    f"{word}{mark}".encode()
    for word in (_LETTERS, _LETTERS[::-1], "The", "a")
    for mark in ("", *_MARKS)
]


class WordEncoder:
    """Encodes each UTF-8 text as packed token ids terminated by ``end_id``.

    Two fast paths are enabled if probe inputs show that they do not change the tokenizer's output. If the
    tokenizer discards whitespace, each distinct word is encoded once and cached. If a run of Latin-1 letters is
    normalized character by character and pre-tokenized as one unit, it is passed directly to the model, which
    avoids most of the library's overhead.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        tokenizer = self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._end = _pack_ids([end_id])
        self._by_word = self._encode(_WHITESPACE_PROBE) == b"".join(
            map(self._encode, _WHITESPACE_PROBE.split())
        )
        self._spelling = [
            self._respelled(chr(code)) for code in range(ord(_LETTERS[-1]) + 1)
        ]
        self._memo = WordCache(self._encode_word)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_added_token_conflict = any(
            not token.strip(_LETTERS + _MARKS) for token in added_tokens
        )
        if has_added_token_conflict or any(
            self._memo[word] != self._encode(word) for word in _PLAIN_WORD_PROBES
        ):
            self._memo = WordCache(self._encode)

    def __call__(self, texts: pa.BinaryArray) -> list[bytes]:
        if not self._by_word:
            return [self._encode(text) + self._end for text in texts.to_pylist()]
        words = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        ids, offsets = map_parts(words, self._memo)
        return [
            ids[start:end].to_pybytes() + self._end for start, end in pairwise(offsets)
        ]

    def _encode(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_word(self, word: bytes) -> bytes:
        word_match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not word_match:
            return self._encode(word)
        if word_match[2]:
            return self._memo[word[:-1]] + self._memo[word[-1:]]
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(
                    word_match[1].translate(self._spelling)
                )
            ]
        )

    def _respelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
