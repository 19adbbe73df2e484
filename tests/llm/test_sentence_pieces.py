"""Pieces, byte spans and decoded text equal those of the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from viewpulse.llm import sentence_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    """Made-up texts: runs of spaces, marks that look like pieces, other scripts, unknown characters, a long word."""
    rng = random.Random(1)
    fixed = ["", " ", "  a \n", "<s> ab</s><0x0A>", "▁a ▁▁ b", "\0x\0", "日本語テキスト😀é", "a" * 3000, " " * 77 + "x", "the house " * 3000]
    return fixed + ["".join(rng.choices("ab cdeé日😀\n\t▁<s>/0x", k=rng.randint(1, 60))) for _ in range(400)]


def test_documents_are_encoded_like_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [*_texts(), None]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    rows = sentence_pieces.encode_documents(docs, model_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        pieces = library.encode(text, return_type="proto").pieces
        assert (row.ids, list(zip(row.starts, row.ends))) == ([p.id for p in pieces], [(p.begin, p.end) for p in pieces])
        assert row.decoded == library.decode(row.ids) == text.replace("▁", " ")
    assert sentence_pieces.encode_documents(docs.limit(0), model_file).count() == 0


def test_one_python_step_encodes_and_decodes(spark, model_file):
    docs = spark.createDataFrame([(1, "the house")], "doc_id long, text string")
    encoded = sentence_pieces.encode_documents(docs, model_file)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    again = encoded.select(sentence_pieces.decode_ids(F.col("ids"), sentence_pieces.read_model(model_file)), "decoded")
    assert [tuple(row) for row in again.collect()] == [("the house", "the house")]


def test_any_ids_decode_like_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    own = sentence_pieces._loaded(sentence_pieces.read_model(model_file))
    rng = random.Random(4)
    for _ in range(500):  # many byte pieces, so that some form no character
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(9)]
        assert own.decode(np.array(ids)) == library.decode(ids)


@pytest.mark.parametrize("options", [{}, {"add_dummy_prefix": False}, {"remove_extra_whitespaces": False}, {"escape_whitespaces": False}])
def test_normalised_text_knows_its_source(options):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", **options)
    own = sentence_pieces.Normaliser(dict(sentence_pieces._fields(library.serialized_model_proto()))[3])
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices("a ｱﾞ㎏ é \t　①½ﬁ가가\n​日¨", k=rng.randint(0, 12)))
        chars, places = library.normalize(text, with_offsets=True)
        at = np.append(0, np.cumsum([len(c.encode()) for c in text]))
        normal, origin = own(text)
        assert (normal, origin.tolist()) == (chars, at[places].tolist())


def test_other_kinds_of_models_are_refused():
    with pytest.raises(sentence_pieces.ModelError):
        sentence_pieces.PieceModel(b"")
