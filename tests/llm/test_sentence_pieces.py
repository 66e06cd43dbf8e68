"""Tests that the Viterbi encoder matches the SentencePiece library and round-trips exactly."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from modelyard.llm import jobs
from modelyard.llm.piece_model import NORMAL, PieceModel
from modelyard.llm.sentence_pieces import SentencePieceTokenizer, default_model_path
from tests.llm.support import DOCUMENT_SCHEMA, create_df

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    " " * 45 + "indented\n\tline\r\n",
    "<s> <unk> <0x41> </s>",
    "日本語のテキスト 😀 \0 \U0010ffff ﬁ e\u0301",
    "a" * 3001,
    "=" * 70 + "-" * 33 + "1234567890",
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def piece_soup() -> list[str]:
    """Concatenate random vocabulary pieces to produce texts with many competing merges."""
    model = PieceModel.read(default_model_path())
    rng = random.Random(0)
    pieces = [
        piece
        for piece, piece_type in zip(model.pieces, model.types)
        if piece_type == NORMAL
    ]
    return [
        "".join(rng.choices(pieces[: rng.choice([300, 32000])], k=40))
        for _ in range(800)
    ]


def test_job_token_ids_match_sentencepiece(spark, small_dir, library):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = (
        jobs.tokenize_documents(spark, small_dir).join(documents, "doc_id").toArrow()
    )
    assert len(result) == documents.count() and all(result["round_trip"].to_pylist())
    assert result["token_ids"].to_pylist() == library.encode(result["text"].to_pylist())


def test_edge_cases_and_long_texts_match_sentencepiece(spark, library, piece_soup):
    texts = [*EDGE_CASE_TEXTS, *piece_soup, " ".join(piece_soup * 5)]
    result = (
        jobs.tokenize(create_df(spark, enumerate(texts), DOCUMENT_SCHEMA))
        .toArrow()
        .sort_by("doc_id")
    )
    expected = library.encode(texts)
    assert result["token_ids"].to_pylist() == expected
    assert result["n_tokens"].to_pylist() == [len(ids) for ids in expected]
    assert all(result["round_trip"].to_pylist())


def test_handles_nulls_duplicates_column_collisions_and_word_boundary_marker(
    spark, library
):
    rows = [(None, None, 1), (1, "a▁b ▁", 1), (1, "a▁b ▁", 1)]
    result = jobs.tokenize(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, token_ids int")
    ).collect()
    assert tuple(result[0]) == (None, None, 0, True)
    assert result[1] == result[2] and result[1].round_trip
    assert library.decode(result[1].token_ids) == "a▁b ▁"


def test_decode_handles_special_and_invalid_token_ids(spark, library):
    word_ids = library.encode("word")
    ids = [
        [1, *word_ids, 2],
        [*word_ids, 0],
        [*word_ids, None, -1, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded = create_df(spark, zip(ids), "ids array<int>").select(
        SentencePieceTokenizer().decode("ids")
    )
    assert [row[0] for row in decoded.collect()] == [
        "word",
        "word ⁇ ",
        "word" + " ⁇ " * 3,
        "\ufffd",
    ]


def test_unigram_model_finds_highest_scoring_segmentation(spark, tmp_path, piece_soup):
    # Reuse the vocabulary, appending a trainer spec entry that sets the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(default_model_path()).read_bytes() + b"\x12\x02\x18\x01")
    model = PieceModel.read(str(path))
    scores = {
        p: s
        for p, s, piece_type in zip(model.pieces, model.scores, model.types)
        if piece_type == NORMAL
    }
    texts_df = create_df(spark, zip(piece_soup[:100]), "text string")
    for text, ids in (
        SentencePieceTokenizer(str(path))
        .encode(texts_df)
        .select("text", "token_ids")
        .collect()
    ):
        prefixed_text, best_scores = f" {text}", [0.0]
        for end in range(1, len(prefixed_text) + 1):
            starts = (
                n
                for n in range(max(end - 16, 0), end)
                if prefixed_text[n:end] in scores
            )
            best_scores.append(
                max(best_scores[n] + scores[prefixed_text[n:end]] for n in starts)
            )
        assert "".join(model.pieces[n] for n in ids) == prefixed_text
        assert sum(model.scores[n] for n in ids) == best_scores[-1]
