import random

import numpy as np
import pytest

from annalist.llm import toxicity, window_network
from annalist.llm.toxicity import distinct_neighbours, scored, trained, without_toxic
from annalist.llm.window_network import FEATURES, WINDOW, WindowNetwork, logistic, window_starts, word_features
from tests.llm.helpers import no_documents, odd_documents


def test_windows_cover_every_word_and_overlap():
    for n in [0, 1, 31, 32, 33, 48, 49, 1000]:
        starts = window_starts(n)
        assert starts[0] == 0 and starts[-1] + WINDOW >= n
        assert all(b - a < WINDOW for a, b in zip(starts, starts[1:]))


@pytest.mark.parametrize("length", [11, 17, 20, 21, 78])
def test_every_character_of_a_long_word_is_read(length):
    word = ("abcdefghijklmnopqrstuvwxyz" * 3)[:length]

    def groups(text):
        return word_features(distinct_neighbours(text))[:, 1:].tolist()

    assert all(groups(word[:i] + "é" + word[i + 1 :]) != groups(word) for i in range(len(word)))


@pytest.mark.parametrize("text, part", [
    ("some,words/joined/zorgu,by(marks)", "zorgu"),  # a made-up insult
    ("今天天气很好，我们去公园散步吧", "公园"),
    ("วันนี้อากาศดีมากเราไปเดินเล่น", "อากาศ"),
])
def test_a_part_of_text_without_blanks_reads_as_it_does_alone(text, part):
    whole, own = (word_features(distinct_neighbours(x)).tolist() for x in (text, part))
    assert any(whole[i : i + len(own)] == own for i in range(len(whole)))


def test_words_numbered_in_bulk_are_those_of_each_text():
    texts = ["", " ", "a\x1cb\x85c\u2003d\u200be", " 東京 is 大きい ", "x" * 50, "ab--cd,efghijklmnopqrstuvwxyz ab " * 3, "İS ΟΔΟΣ", ""]
    numbers, owner, words = window_network.numbered_words(texts)
    assert [[words[n - 1] for n in numbers[owner == i]] for i in range(len(texts))] == list(map(window_network.text_words, texts))


@pytest.mark.parametrize("name", ["input", "state", "shift", "attention", "out", "bias"])
def test_gradients_match_differences(name, monkeypatch):
    monkeypatch.setattr(window_network, "BUCKETS", 50)
    draw = np.random.default_rng(2)
    features = draw.integers(1, 50, (3, WINDOW, FEATURES)) * (np.arange(WINDOW) < 20)[None, :, None]
    labels = np.array([0, 1, 1])

    def network():
        made = WindowNetwork()
        made.vectors = draw_vectors.copy()
        made.layers = {k: v.astype(np.float64) for k, v in made.layers.items()}
        return made

    def loss(made):
        gates = np.einsum("ntw,dwg->ntdg", made.word_inputs(features), made.layers["input"]) + made.layers["shift"]
        logits = made._pool(made._run(lambda t, d: gates[:, t, d], 3), features[..., 0] > 0)[0]
        return np.mean(np.log1p(np.exp(-np.where(labels == 1, logits, -logits))))

    draw_vectors = draw.normal(0, 0.5, (50, 8))
    stepped = network()
    stepped.squares = {k: np.ones_like(v) * 1e12 for k, v in stepped.layers.items()}
    stepped.step(features, labels, rate=1e6)  # with these squares the step is the gradient itself
    place = tuple(0 for _ in stepped.layers[name].shape)
    plus, minus = network(), network()
    gradient = plus.layers[name][place] - stepped.layers[name][place]
    plus.layers[name][place] += 1e-2
    minus.layers[name][place] -= 1e-2
    assert gradient == pytest.approx((loss(plus) - loss(minus)) / 2e-2, rel=0.02, abs=2e-4)


def test_held_out_documents_are_told_apart(spark):
    draw = random.Random(5)
    parts = "ba de ki lo mu na po ri su te".split()

    def text(toxic):
        words = ["".join(draw.choices(parts, k=draw.randrange(1, 4))) for _ in range(draw.randrange(10, 200))]
        for _ in range(toxic * (1 + len(words) // 40)):  # a made-up insult with changing ends
            words[draw.randrange(len(words))] = "zorgu" + draw.choice(parts)
        return " ".join(words)

    rows = [(100 + i, text(i % 4 == 0), "en", "a", 100, None, None, None) for i in range(1200)]
    docs = odd_documents(spark, rows)
    labels = spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(1200)] + [(1, None)], "doc_id long, toxic int")
    got = scored(docs, labels, fold=1, of=3).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [(r.predicted, int(r.doc_id % 4 == 0)) for r in got if r.held_out and r.doc_id and r.doc_id >= 100]
    assert len(held) > 300 and sum(a == b for a, b in held) > 0.95 * len(held)
    kept = without_toxic(docs, labels, fold=1, of=3)
    assert kept.columns == docs.columns and kept.count() == sum(1 - r.predicted for r in got)


def test_the_curve_is_fitted_to_scores_over_all_windows(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(toxicity, "logistic_curve", lambda logits, labels: fitted.extend(logits) or (1.0, 0.0))
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(2_000)) for _ in range(80)]
    model = trained(spark.createDataFrame([(i % 2, text) for i, text in enumerate(texts)], "label int, text string"))
    scores = model.scores(texts)
    assert len(fitted) >= 8 and all(np.abs(scores - logistic(x)).min() < 1e-5 for x in fitted)


@pytest.mark.parametrize("toxic", [1, 2, 6])
def test_few_labels_still_give_a_model(spark, toxic):
    draw = random.Random(7)
    rows = [(i < toxic, " ".join(f"w{draw.randrange(40)}" for _ in range(60)) + " zorgu" * (i < toxic)) for i in range(46)]
    model = trained(spark.createDataFrame([(int(label), text) for label, text in rows], "label int, text string"))
    scores = model.scores([text for _, text in rows])
    # A feature of fewer than three documents counts as rare, so one or two toxic ones teach little.
    assert scores[:toxic].mean() > scores[toxic:].mean() + (0.1 if toxic > 2 else 0)


def test_scores_equal_a_plain_network(spark):
    """Word by word and window by window, with the textbook formulas."""
    draw, network = np.random.default_rng(4), WindowNetwork()
    network.vectors[1:] = draw.normal(0, 0.5, network.vectors[1:].shape)
    layers = {name: x.astype(float) for name, x in network.layers.items()}

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def plain_logit(words):
        inputs = []
        for features in word_features(words):
            own = network.vectors[features].astype(float)
            inputs.append(np.r_[own[0], own[1:].mean(0)])
        states = np.zeros((len(words), 2, 8))
        for d in (0, 1):
            state = np.zeros(8)
            # Backwards, the padding behind a short window is read first.
            order = list(range(len(words))) if d == 0 else [None] * (WINDOW - len(words)) + list(range(len(words)))[::-1]
            for t in order:
                x = (inputs[t] if t is not None else np.zeros(16)) @ layers["input"][d] + layers["shift"][d]
                h = state @ layers["state"][d]
                reset, update = sigmoid(x[:8] + h[:8]), sigmoid(x[8:16] + h[8:16])
                state = (1 - update) * np.tanh(x[16:] + reset * h[16:]) + update * state
                if t is not None:
                    states[t, d] = state
        flat = states.reshape(len(words), 16)
        weights = np.exp(flat @ layers["attention"])
        return (weights / weights.sum()) @ flat @ layers["out"] + layers["bias"][0]

    texts = [" ".join(f"w{draw.integers(90)}x" for _ in range(n)) for n in (1, 20, 32, 33, 150)]
    logits, windows = toxicity.ToxicityModel(network).worst_windows([*texts, ""])
    assert logits[-1] == -np.inf
    for text, logit, window in zip(texts, logits, windows):
        words = distinct_neighbours(text)
        own = [words[start : start + WINDOW] for start in window_starts(len(words))]
        want = [plain_logit(w) for w in own]
        assert logit == pytest.approx(max(want), abs=1e-4)
        worst = own[int(np.argmax(want))]
        assert np.array_equal(window[: len(worst)], word_features(worst))


def test_no_rows_and_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert scored(no_documents(spark), none, fold=1, of=3).count() == 0
    assert {r.score for r in scored(odd_documents(spark), none, fold=1, of=3).collect()} == {0.0}
