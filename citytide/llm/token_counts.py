"""Count greedy WordPiece tokens in a single pass over each word.

Based on Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece Tokenization" (EMNLP 2021). When the vocabulary
trie has no edge for the next character, a failure link gives the node at which matching resumes, and a
precomputed count gives the number of tokens completed. There is no backtracking and no token is materialized.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citytide.llm.documents import unique_column_name, text_or_empty
from citytide.llm.pieces import SPACE, get_normal_piece_ids
from citytide.llm.tasks import WordCache, make_scalar_udf

CONTINUATION_PREFIX = "##"
_WORD_START, _INSIDE_WORD = 0, 1


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file with one per line, or from a SentencePiece ``.model``.

    In a SentencePiece model, pieces prefixed with the space marker are word-initial and the rest are
    continuations. A single character can be both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    pieces = get_normal_piece_ids(SentencePieceProcessor(model_file=path))
    initial_pieces = {
        piece.removeprefix(SPACE)
        for piece in pieces
        if piece.startswith(SPACE) or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith(SPACE)
    }
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and SPACE not in piece
    )


class LongestMatchAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_nodes)
        self._memo = WordCache(self.count_word)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build the failure links breadth-first, because each depends on the links of shallower nodes."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._failure[node], n_popped = self._step(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + n_popped
                queue.append(node)

    def _step(self, node: int | None, character: str) -> tuple[int | None, int]:
        """Consume ``character`` and return the next node (None if matching fails) and the completed token count."""
        n_popped = 0
        while node is not None and character not in self._edges[node]:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
        return (None if node is None else self._edges[node][character]), n_popped

    def count_word(self, word: bytes) -> int:
        """Return the number of tokens in a UTF-8 word under greedy matching, or 0 if matching fails."""
        node, n_tokens = _WORD_START, 0
        for character in word.decode(errors="replace"):
            node, n_popped = self._step(node, character)
            n_tokens += n_popped
        while node not in (None, _INSIDE_WORD):
            node, n_tokens = self._failure[node], n_tokens + self._popped[node]
        return 0 if node is None else n_tokens

    def count_text(self, text: bytes) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts."""
        token_counts = list(map(self._memo.__getitem__, text.split()))
        n_unknown = token_counts.count(0)
        return len(token_counts), sum(token_counts) + n_unknown, n_unknown


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each ``text``, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one
    unknown token. Null and empty texts count as 0. Rows are processed independently, so null or duplicate ids
    have no effect and empty input gives empty output. Other columns pass through, except that those sharing a
    name with an output column are overwritten.
    """
    output_columns = ("n_words", "n_tokens", "n_unknown")
    counts_column = unique_column_name()
    schema_ddl = ", ".join(f"{name} long" for name in output_columns)
    count_udf = make_scalar_udf(
        docs.sparkSession, LongestMatchAutomaton(vocabulary).count_text, schema_ddl
    )
    with_counts = docs.withColumn(
        counts_column, count_udf(text_or_empty().cast("binary"))
    )
    return with_counts.withColumns(
        {name: F.col(counts_column)[name] for name in output_columns}
    ).drop(counts_column)
