"""Languages of held-out texts, and what has none."""

import random

import numpy as np
import pytest

from flowmetry.llm import language_id

from .samples import documents, odd_documents

#: Syllables of three invented languages.
LANGUAGES = {"aa": "ba ke lo mi nu ra".split(), "bb": "sch ung ver ich ein ßt".split(), "cc": "été eau oux çon ñar ión".split()}


def speech(lang, seed, words):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(LANGUAGES[lang], k=pick.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark):
    docs = [documents(spark, [speech(lang, i, 60) for i in range(60)], lang) for lang in LANGUAGES]
    unlabelled = documents(spark, ["x y z"] * 3, None)
    return language_id.learn(docs[0].union(docs[1]).union(docs[2]).union(unlabelled).union(odd_documents(spark).where("lang is null")))


def test_held_out_texts(spark, network):
    texts = [(lang, speech(lang, seed, words)) for lang in LANGUAGES for seed in range(100, 130) for words in (8, 80, 3000)]
    rows = language_id.identify(spark, documents(spark, [text for _, text in texts]), network).orderBy("doc_id").collect()
    assert np.mean([r.language.lang == lang for r, (lang, _) in zip(rows, texts, strict=True)]) > 0.97
    assert all(0 <= r.language.score <= 1 for r in rows)


def test_whole_texts_decide(network):
    text = speech("aa", 1, 50) + " " + speech("bb", 1, 3000)
    assert language_id.languages_of([text.encode()], network)[0]["lang"] == "bb"


def test_texts_without_letters(network):
    answers = language_id.languages_of([b"", b"12 + 3 = 15 \xf0\x9f\x8e\x89", "é".encode(), "日".encode(), b"a"], network)
    assert [a["lang"] == "und" for a in answers] == [True, True, False, False, False]
    assert [a["score"] for a in answers[:2]] == [0.0, 0.0]


def test_without_examples(spark):
    docs = odd_documents(spark)
    assert language_id.learn(docs.where("lang is null")) is None
    assert {r.language.lang for r in language_id.identify(spark, docs, None).collect()} == {"und"}


def test_gradients_equal_differences():
    draw = np.random.default_rng(3)
    windows, labels = draw.integers(0, 256, (5, 40)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    network = language_id.Network.untrained(["a", "b", "c"])
    for name in ("offsets", "dense", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    network.tables = [table.astype(float) for table in network.tables]

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels), strict=True):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = weight[place], 1e-6
        weight[place] = before + step
        more = loss()
        weight[place] = before - step
        assert gradient[place] == pytest.approx((more - loss()) / (2 * step), rel=1e-3)
        weight[place] = before
