"""What each stage of the corpus pipeline does to a few made-up documents whose other columns have awkward names."""

import os

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from tidings.llm.bpe import PATTERN, RANK_FILE

BLOCK = "a block of text that both documents hold\nover two lines of some length"
ENGLISH = "the house by the river is old and the people who live there know each other well "
GERMAN = "das alte haus steht an einem fluss und die leute dort kennen sich alle schon lange "
NAMES = ["doc_id", "text", "lang", "source", "n_chars", "a.b", "my col", "gone", "__gone", "row", "of", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(ENGLISH * 5, "en"), (GERMAN * 5, "de"), (f"first\n{BLOCK}\nend", "en"), (f"{BLOCK}\nother", "en"), (ENGLISH * 5 + "once more", "en"), (None, None), ("12 34", None)]
    rows = [(i, t, lang, f"s{i % 2}", -1, *("x" * (i + 1) for _ in NAMES[5:])) for i, (t, lang) in enumerate(texts)]
    kinds = ["bigint", "string", "string", "string", "bigint", *["string"] * (len(NAMES) - 5)]
    return spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(NAMES, kinds)))


def staged(spark, docs, stage):
    """The stage's rows, with the columns that no stage may touch checked."""
    found = stage(spark, docs, "")
    assert found.columns == NAMES
    rows = found.collect()
    assert all(value == "x" * (r[0] + 1) for r in rows for value in r[5:])
    return rows


def test_language_stage_drops_texts_without_letters(spark, docs):
    assert sorted(r.doc_id for r in staged(spark, docs, corpus_pipeline.known_language)) == [0, 1, 2, 3, 4]


def test_line_stage_deletes_what_an_earlier_document_holds(spark, docs):
    rows = {r.doc_id: r for r in staged(spark, docs, corpus_pipeline.distinct_lines)}
    assert rows[2].text == f"first\n{BLOCK}\nend" and (rows[3].text, rows[3].n_chars) == ("other", 5)
    assert len(rows) == 7 and rows[5].text is None


def test_near_duplicate_stage_keeps_the_first_copy(spark, docs):
    assert sorted(r.doc_id for r in staged(spark, docs, corpus_pipeline.distinct_documents)) == [0, 1, 2, 3, 5, 6]


def test_mix_stage_draws_whole_documents(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = staged(spark, docs, corpus_pipeline.mixed_sources)
    assert rows and all(r.n_chars == len(r.text) and texts[r.doc_id].startswith(r.text[:20]) for r in rows if r.text)


def test_token_stage_encodes_like_the_public_library(spark, docs):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = corpus_pipeline.token_ids(spark, docs, "").collect()
    assert {r.doc_id: (r.ids, r.n_tokens, r.text) for r in rows} == {i: (plain.encode_ordinary(t), len(plain.encode_ordinary(t)), t) for i, t in texts.items()}
