"""Test the longest-match automaton against a naive greedy tokenizer and the tokenizers library."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from citytide.llm.jobs import PIECE_MODEL
from citytide.llm.tasks import WordCache, resolve_tokenizer_path
from citytide.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    add_conflicting_columns,
)


def greedy_tokenize(word: str, vocabulary: set[str]) -> list[str]:
    pieces = []
    while word:
        prefix = "##" if pieces else ""
        matches = [
            word[:length]
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in vocabulary
        ]
        if not matches:
            return []
        pieces.append(matches[-1])
        word = word.removeprefix(matches[-1])
    return pieces


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.text("abc", min_size=1, max_size=4)),
    st.sets(st.text("abc", min_size=1, max_size=4)),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_greedy_tokenizer(
    initial_pieces, continuation_pieces, words
):
    vocabulary = (
        initial_pieces
        | {f"##{piece}" for piece in continuation_pieces}
        | {"a", "##a", "##b"}
    )
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count_word(word.encode()) for word in words] == [
        len(greedy_tokenize(w, vocabulary)) for w in words
    ]


def test_failure_transition_emits_multiple_pieces_and_dead_ends_count_as_unknown():
    automaton = LongestMatchAutomaton(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "##yq"]
    )
    assert automaton.count_text(b"abcdz abcdx") == (2, 5, 0)
    assert automaton.count_text(b"abcd abcdyq") == (2, 2, 2)


def test_counts_match_tokenizers_library_on_edge_cases(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL))
    token_ids = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    model = WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    rows = [
        (doc_id, text and text.replace("a" * 3000, "a" * 200))
        for doc_id, text in EDGE_CASE_ROWS
    ]

    def get_expected_counts(text: str | None) -> tuple[int, int, int]:
        words = (text or "").encode().split()
        tokens = [
            token.value for word in words for token in model.tokenize(word.decode())
        ]
        return len(words), len(tokens), tokens.count("[UNK]")

    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    actual = counts_df.collect()
    counts = [(row.doc_id, row.n_words, row.n_tokens, row.n_unknown) for row in actual]
    assert_same_rows(
        counts, [(doc_id, *get_expected_counts(text)) for doc_id, text in rows]
    )
    assert_conflicting_columns_preserved(actual)
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("ArrowEvalPython") == 1
    )


def test_million_character_word_is_not_truncated():
    assert (
        LongestMatchAutomaton(["a", "##aa", "##a", "##aaab"]).count_word(
            b"a" * 1_000_000
        )
        == 500_001
    )


def test_empty_input_returns_no_rows_with_text_file_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    assert (
        vocabulary == ["un", "##able"]
        and count_tokens(documents(spark, []), vocabulary).collect() == []
    )


def test_word_cache_is_bounded_and_retains_earliest_words():
    cache = WordCache(str.upper, most_words=8)
    words = ["x" * 100, *(f"w{i}" for i in range(50))]
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert len(cache) <= 8 and "w0" in cache and words[0] not in cache
