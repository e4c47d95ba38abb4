"""Ranked search, license scan and whitening against plain versions on rows made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cartwheel.llm.license_scan import TemplateAutomaton, license_report
from cartwheel.llm.license_texts import TEMPLATES
from cartwheel.llm.roots import real_roots
from cartwheel.llm.search import best_documents
from cartwheel.llm.whitening import characteristic_polynomial, whiten

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NO_ID = 1 << 63


def words_of(text):
    return WORD.findall((text or "").encode().lower().decode())


def plain_ranking(docs, items, best=10):
    counted = [(i, Counter(words_of(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counted)
    total, df = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words_of(text))
    found = []
    for item, wanted in terms.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            scores += [(-score, NO_ID if i is None else i)] if score else []
        found += [(item, k, None if i == NO_ID else i, -s) for k, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return found


def test_search_matches_a_plain_ranking(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "É", "a", "aa", "日本", "W1"]
    docs = [(i, " ,".join(rng.choice(vocabulary, rng.integers(1, 40)))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(12)] + [(7, docs[8][1]), (None, docs[3][1]), (None, None), (300, ""),
                                                          (301, "w1 " * 400_000), (302, "\x85w2\xa0 w2"), (303, "-- !")]
    items = [(1, "w1 W2 w2, é"), (2, "a 日本"), (3, None), (4, "absent"), (1, "w7"), (None, "aa É"), (5, docs[3][1]), (6, "w2")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank").repartition(5),
              spark.createDataFrame(items, "item_id long, text string"))
    expected = sorted(plain_ranking(docs, items), key=str)
    assert sorted(map(tuple, best_documents(*frames).collect()), key=str) == expected
    monkeypatch.setattr("cartwheel.llm.search.BLOCK_CHARS", 50)
    assert sorted(map(tuple, best_documents(*frames).collect()), key=str) == expected
    assert best_documents(frames[0].limit(0), frames[1]).count() == best_documents(frames[0], frames[1].limit(0)).count() == 0


def test_license_phrases_are_counted_at_every_place(spark):
    phrase = "Under the MIT-license. "
    texts = [(1, f"é {phrase * 3}cc by cc BY nc"), (2, "under the mit licenses"), (3, None), (4, ""),
             (5, "x " * 700_000 + "apache license version 2.0 " + "y " * 700_000), (5, "released under\nthe mit license")]
    found = license_report(spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS labels"))
    rows = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect())
    assert rows == [
        (1, 18, 4, 1, 15, "cc-by-nc,mit", "cc-by-nc,mit"), (2, 4, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""), (5, 5, 1, 1, 1, "mit", "mit"),
        (5, 1_400_005, 1, 700_000, 700_000, "apache-2", "apache-2")]
    assert all(0 <= r.score <= 1 for r in found.collect())
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_templates_need_their_mandatory_words_only():
    automaton = TemplateAutomaton(["the [[big [[red]]]] dog {{name|1-3}} barks", "the dog"])

    def fits(text):
        return sorted(automaton.find(text)[1])

    assert fits("The dog Rex barks") == [(0, 0, 4), (1, 0, 2)]
    assert fits("so the big red dog a b c barks!") == [(0, 1, 9)]
    assert fits("the red dog Rex barks") == fits("the big dog barks") == fits("the big dog a b c d barks") == []
    assert fits("the big dog barks barks barks") == [(0, 0, 6)]
    with pytest.raises(ValueError):
        TemplateAutomaton(["{{name|0-2}} b"])


def test_whole_licenses_match_with_any_holder():
    labels = [label for label, _ in TEMPLATES]
    automaton = TemplateAutomaton([markup for _, markup in TEMPLATES])
    text = re.sub(r"\[\[|\]\]", "", dict(TEMPLATES)["bsd-3"])
    text = text.replace("{{holder|1-20}}", "The Made Up Company").replace("{{owner|1-5}}", "its")
    assert [labels[t] for t, *_ in automaton.find(text)[1]] == ["bsd-3"]
    assert not automaton.find(text.replace("endorse", "support"))[1]


def test_roots_of_a_polynomial_with_repeated_and_close_roots():
    roots = [0, 3, 3, 3, 10 ** 12, 10 ** 12 + 1, 10 ** 15]
    coefficients = [1]
    for root in roots:
        coefficients = [a - root * b for a, b in zip([0, *coefficients], [*coefficients, 0])]
    found = real_roots(coefficients, 10)
    assert [(r.value, r.multiplicity) for r in found] == [(1e15, 1), (1e12 + 1, 1), (1e12, 1), (3.0, 3)]
    assert sum(r.multiplicity for r in real_roots(coefficients, 2)) == 2 and real_roots([5], 3) == []


def test_characteristic_polynomial_is_exact(spark):
    rows = np.random.default_rng(2).integers(-10 ** 6, 10 ** 6, (4, 6)).astype(object)
    matrix = rows.T.dot(rows)
    power, expected = np.zeros((6, 6), dtype=object), [1]
    for k in range(1, 7):  # Faddeev and LeVerrier's recurrence
        power = matrix.dot(power) + np.eye(6, dtype=int).astype(object) * expected[0]
        expected.insert(0, -int(matrix.dot(power).trace()) // k)
    assert characteristic_polynomial(spark, matrix) == expected


def test_whitening_matches_an_eigensolver(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 1, 1, 0.5])
    vectors[:40] = vectors[0]
    large = vectors * [1, 1, 1, 1, 1, 1e5]
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [1.0] * 5 + [math.nan]), (903, [1.0] * 5 + [-math.inf]), (904, [1.0]), (905, [])]
    for values in (vectors, large):
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd,
                                      "vec_id long, embedding array<double>").selectExpr("*", "1 AS component", "2 AS n")
        found = whiten(frame, components=4).toPandas()
        steps = np.floor(values * 64).astype(int).astype(object)
        centred = (steps - steps.sum(axis=0) / 300).astype(float)
        variance, axes = np.linalg.eigh(centred.T @ centred / 300)
        expected = (centred @ axes / np.sqrt(variance))[:, ::-1][:, :4]
        whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
        signs = np.sign((expected * whitened).sum(axis=0))
        assert found.component.max() == 4 and np.allclose(whitened * signs, expected, atol=1e-5)
        assert np.allclose(found.groupby("component").explained.first(), variance[::-1][:4] / variance.sum(), rtol=1e-9)
        assert found.n.eq(300).all() and found.identity_error.max() < 1e-9
        exact = ((300 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
        assert [int(d) for d in found[found.component == 1].sort_values("vec_id").deviation] == list(exact)


def test_whitening_of_few_equal_or_symmetric_vectors(spark):
    def whitened(*vectors):
        return whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).toPandas()

    assert whitened().empty and whitened([1.0, 2.0]).empty and whitened([1.0, 2.0], [1.0, 2.0]).empty
    line = whitened([0.0, 0.0], [1.0, 0.0])
    assert sorted(line.whitened) == [-1.0, 1.0] and set(line.explained) == {1.0}
    square = whitened([1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0])
    assert len(square) == 8 and set(square.explained) == {0.5} and square.identity_error.max() < 1e-12
