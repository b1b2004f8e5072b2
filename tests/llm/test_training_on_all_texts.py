"""Attention weights learn from every text, whichever task holds it."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece

from shiftlens.llm import attention_model, language_model


def test_weights_as_rows_and_back():
    w = attention_model.start_weights(600, 32)
    back = attention_model.from_rows(attention_model.to_rows(w), w)
    assert back.keys() == w.keys() and all((back[k] == w[k]).all() for k in w)


def test_only_touched_inputs_move():
    w = attention_model.start_weights(600, 32)
    trainer = attention_model.Trainer(w)
    trainer.step(np.full((4, 32), 7), np.arange(64), np.zeros(64, int), 0.01)
    assert np.flatnonzero((trainer.w["embed"] != w["embed"]).any(1)).tolist() == [7]
    places, steps, numbers = trainer.rows()
    assert places[0] == 7 and (places[1:] >= 600).all() and (steps == 1).all()
    assert (numbers[0] == trainer.w["embed"][7]).all()


def test_pieces_of_every_text_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 2)
    monkeypatch.setattr(language_model, "SAMPLE_DOCUMENTS", 1)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(5)
    ids = rng.sample(range(1000, 30000), 60)
    texts = [" ".join([pieces.decode([i]).strip() or "x"] * 12) for i in ids]  # each text repeats one piece
    docs = spark.createDataFrame(list(enumerate([*texts, "", None])), "doc_id long, text string").repartition(4)
    counts = np.ones(pieces.vocab_size())
    model = language_model.TextModel(pieces.serialized_model_proto(), counts, len(texts))
    before = model.weights["embed"].copy()
    language_model.fit(language_model.only_texts(docs), model)
    moved = (model.weights["embed"] != before).any(1)
    for text in texts:
        assert moved[model.rank[pieces.encode(text.lower().split()[0])]].any()


def test_words_that_came_before_have_the_same_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = language_model.Pieces(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto())
    for texts in (["alpha beta gamma"], [""], ["beta delta beta", "zeta alphabetical"], ["zeta", "", "x beta"], []):
        bounds = np.cumsum([0, *map(len, texts)])
        words = language_model._words(np.frombuffer("".join(texts).encode(), np.uint8), bounds)
        for found, wanted in zip(pieces.of_next(words), pieces.of(words.texts())):
            assert found.tolist() == wanted.tolist()


def test_every_window_of_a_long_text_is_learned_from():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    proto = sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto()
    pieces = language_model.Pieces(proto)
    model = language_model.TextModel(proto, np.ones(pieces.model.vocab_size()), 1)
    text = ("alpha beta gamma delta " * 100).encode()
    data, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    size = len(language_model._text_pieces(pieces, language_model._words(data, bounds))[0])
    rows = language_model._training_windows(data, bounds, model, pieces, None)
    assert (rows[:, attention_model.WINDOW :] >= 0).sum() == size
