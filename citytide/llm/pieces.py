"""SentencePiece encoding with a streaming Viterbi search, and decoding.

The search reads one character at a time and stores a backpointer at each boundary: the last piece of the best
path ending there. Only boundaries where an incomplete piece could start affect later steps, and they lie in a
window no longer than the longest piece. Once all their paths converge on one boundary, the pieces before it are
final, so they are emitted and dropped from the buffer.

Both model types use this search and produce the same ids as the ``sentencepiece`` library:

- A unigram model scores a path by the sum of its pieces' log probabilities.
- A BPE model's scores are merge ranks, which must not be summed. Its path is the only one in which every
  adjacent pair, tokenized in isolation, yields those same two pieces (Berglund and van der Merwe,
  "Formalizing BPE Tokenization", 2023). Such transitions have zero cost and all others are invalid.
"""

from __future__ import annotations

import math
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citytide.llm.documents import unique_column_name, text_or_empty
from citytide.llm.tasks import WordCache, make_batch_udf, map_parts

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE, _UNKNOWN_PENALTY = "▁", 10.0

# Cache and batch size limits that bound worker memory; intermediate arrays are many times larger than the text.
_MEMO_ENTRIES, _TEXTS_AT_ONCE = 340_000, 256

# A delimiter byte that never occurs in UTF-8, and patterns for the punctuation that most often follows a word.
_SPLIT_MARKER = b"\xff"
_PUNCTUATION_PATTERNS = {
    punct: re.compile(re.escape(punct) + b"(?<=[a-z].)") for punct in (b".", b",")
}


def get_normal_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each piece to its id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id): piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the last boundary shared by the best paths to the newest boundary and the ``window_size`` before it."""
    boundaries = set(range(len(backpointers) - window_size - 1, len(backpointers)))
    while len(boundaries) > 1:
        rightmost = max(boundaries)
        boundaries.remove(rightmost)
        boundaries.add(rightmost - len(backpointers[rightmost]))
    return boundaries.pop()


def _backtrack_pieces(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model. User-defined symbols get no priority over other pieces."""

    def __init__(self, model_path: str):
        model = self._model = SentencePieceProcessor(model_file=model_path)
        self._ids = get_normal_piece_ids(model)
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._open = {
            piece[:length] for piece in self._ids for length in range(1, len(piece))
        }
        self._longest = max(map(len, self._ids))
        self._merges = _is_bpe(model)
        self._byte_ids = {
            int(model.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in range(len(model))
            if model.is_byte(piece_id)
        }
        self._surfaces = self._surface_table()
        self._added_prefix = b" " if model.normalize("a").startswith(SPACE) else b""
        self._between_words = not _any_piece_matches(
            self._ids, f"[^{SPACE}]{SPACE}|.\n|\n."
        )
        self._before_stops = not _any_piece_matches(self._ids, "[a-z][.,]")
        methods_to_cache = (
            self._encode_segment,
            self._encode_piece,
            self._step,
            self._stay_apart,
        )
        self._segment_ids, self._piece_ids, self._steps, self._fits = (
            WordCache(method, _MEMO_ENTRIES) for method in methods_to_cache
        )

    def search(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, flushing finalized pieces once per window."""
        transitions = self._steps
        is_valid_pair = self._fits
        is_bpe = self._merges
        window = ""
        backpointers = [""]
        path_scores = deque([0.0], self._longest)
        flush_threshold = self._longest
        for character in characters:
            window, multichar_pieces = transitions[window + character]
            if is_bpe:
                # Exactly one piece is valid, so the single-character fallback needs no check.
                for piece in multichar_pieces:
                    if is_valid_pair[backpointers[-len(piece)], piece]:
                        break
                else:
                    piece = character
            else:
                candidate_scores = {
                    p: path_scores[-len(p)] + self._scores.get(p, self._unknown_score)
                    for p in (*multichar_pieces, character)
                }
                piece = max(candidate_scores, key=candidate_scores.get)
                path_scores.append(candidate_scores[piece])
            backpointers.append(piece)
            if len(backpointers) > flush_threshold:
                boundary = _find_convergence_point(backpointers, len(window))
                yield from _backtrack_pieces(backpointers, boundary)
                del backpointers[:boundary]
                flush_threshold = len(backpointers) + max(
                    self._longest, len(backpointers)
                )
        yield from _backtrack_pieces(backpointers, len(backpointers) - 1)

    def _step(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a proper prefix of a piece, and all suffixes that are multi-character pieces."""
        suffixes = [text[start:] for start in range(len(text))]
        window = next((suffix for suffix in suffixes if suffix in self._open), "")
        return window, tuple(
            sys.intern(suffix) for suffix in suffixes[:-1] if suffix in self._ids
        )

    def _stay_apart(self, piece_pair: tuple[str, str]) -> bool:
        """Check whether BPE tokenizes the concatenated pair into the same pieces. The first is empty at the start of a text."""
        symbols = list("".join(piece_pair))
        while merge_scores := [
            self._scores.get(pair, -math.inf) for pair in map(add, symbols, symbols[1:])
        ]:
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == list(filter(None, piece_pair))

    def _encode_segment(self, segment: bytes) -> bytes:
        return b"".join(map(self._piece_ids.__getitem__, self.search(segment.decode())))

    def _encode_piece(self, piece: str) -> bytes:
        fallback_ids = (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )
        return np.array(
            [self._ids[piece]] if piece in self._ids else fallback_ids, np.int32
        ).tobytes()

    def _cut(self, text: bytes) -> bytes:
        """Insert split markers at boundaries no piece can span. All paths converge there, so ids can be cached per segment."""
        if self._between_words:
            space = SPACE.encode()
            text = (
                text.replace(space, _SPLIT_MARKER + space)
                .replace(space + _SPLIT_MARKER, space)
                .replace(b"\n", _SPLIT_MARKER + b"\n" + _SPLIT_MARKER)
            )
        for punct, pattern in (
            _PUNCTUATION_PATTERNS.items() if self._before_stops else ()
        ):
            text = pattern.sub(_SPLIT_MARKER + punct, text)
        return text

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        delimited = pa.array(
            [self._cut(self._model.normalize(text)) for text in texts],
            pa.large_binary(),
        )
        id_buffer, offsets = map_parts(
            pc.split_pattern(delimited, _SPLIT_MARKER), self._segment_ids
        )
        ids = np.frombuffer(id_buffer, np.int32)
        offsets = offsets // 4
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            is_unknown = ids == self._model.unk_id()
            drop_indices = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, drop_indices)
            offsets = offsets - np.searchsorted(drop_indices, offsets)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Out-of-vocabulary ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        surfaces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids)
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in joined
        ]

    def encode_checked(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Return each text's ``ids`` and a ``round_trip`` flag for whether they decode to the original text."""
        batch_starts = range(0, max(len(texts), 1), _TEXTS_AT_ONCE)
        return pa.concat_arrays(
            [
                self._checked(texts.slice(start, _TEXTS_AT_ONCE).to_pylist())
                for start in batch_starts
            ]
        )

    def _checked(self, texts: list[bytes]) -> pa.StructArray:
        ids = self.encode(texts)
        round_trip_flags = [
            decoded.encode() == text for decoded, text in zip(self.decode(ids), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(round_trip_flags, pa.bool_())], ["ids", "round_trip"]
        )

    def _surface_table(self) -> pa.Array:
        surfaces = [b""] * len(self._model)
        surfaces[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE, " ").encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The library does not expose the model type, but only unigram models support n-best encoding."""
    try:
        return not model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


def _any_piece_matches(pieces: Iterable[str], pattern: str) -> bool:
    return any(map(re.compile(pattern, re.DOTALL).search, pieces))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text``, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the same text).

    The round trip fails if the model's normaliser changes the text, as it does for a literal whitespace marker.
    Null and empty texts produce no ids, and there is no text length limit. Rows are encoded independently, so
    there is no shuffle, null or duplicate document ids have no effect, and empty input produces empty output.
    Score ties are broken in favour of the longer last piece. Other columns pass through, unless an output column
    of the same name overwrites them.
    """
    codec = PieceCodec(model_path)
    result_col = unique_column_name()
    encode_udf = make_batch_udf(
        docs.sparkSession, codec.encode_checked, "ids array<int>, round_trip boolean"
    )
    ids = F.col(result_col)["ids"]
    round_trip = F.col(result_col)["round_trip"]
    encoded = docs.withColumn(result_col, encode_udf(text_or_empty().cast("binary")))
    return encoded.withColumns(
        {"ids": ids, "n_tokens": F.size(ids).cast("long"), "round_trip": round_trip}
    ).drop(result_col)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, passing the other columns through.

    Null and empty lists produce empty text. Control ids are skipped, null and out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_udf = make_batch_udf(
        df.sparkSession, PieceCodec(model_path).decode, "string"
    )
    return df.withColumn("text", decode_udf(F.col("ids")))
