"""Deduplication operators against brute-force versions on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash

from cartwheel.llm import jobs
from cartwheel.llm.components import connected
from cartwheel.llm.exact_copies import exact_copies
from cartwheel.llm.golay import codeword_indices
from cartwheel.llm.line_templates import drop_recurring_lines
from cartwheel.llm.simhash import fingerprint, near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, count long, key string, first int"


def documents(spark, texts):
    """A documents table with a few columns that operators might clash with."""
    return spark.createDataFrame([(i, t, None, "s", None, 7, "k", 1) for i, t in texts], DOCS)


ODD = [(1, None), (2, ""), (3, "Ä one"), (4, "ä one"), (5, "Ä ONE"), (6, "x" * 70_000), (7, "X" * 70_000),
       (None, "Ä One"), (8, "x" * 300 + "a"), (9, "x" * 300 + "b"), (9, "x" * 300 + "b"), (10, " \t\n")]


def test_exact_copies_match_a_plain_grouping(spark):
    groups = defaultdict(list)
    for i, text in ODD:
        groups[(text or "").encode().lower()].append(i)
    expected = []
    for i, text in ODD:
        same = groups[(text or "").encode().lower()]
        keep = max((x for x in same if x is not None), default=None)
        expected.append((i, keep, len(same), i == keep, hashlib.sha256((text or "").encode().lower()).hexdigest()))
    found = [tuple(r) for r in exact_copies(documents(spark, ODD)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert exact_copies(documents(spark, [])).count() == 0


def test_exact_copies_match_their_sql(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    expected = duckdb.sql(jobs.reference_sql("exact_dedup")).fetchall()
    assert sorted(map(tuple, jobs.exact_dedup(spark, base).collect())) == sorted(expected)


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(90)) for _ in range(400)) for _ in range(6)]
    texts = list(enumerate(base, 100)) + [(i, t) for i, t in ODD if i is not None]
    for i in range(80):  # near copies: one word changed
        words = rng.choice(base).split()
        words[rng.randrange(400)] = f"new{i}"
        texts.append((i + 1000, " ".join(words)))
    prints = [(i, plain_fingerprint(t or "")) for i, t in texts]
    smallest = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in combinations(prints, 2):
            low = min(smallest[i], smallest[j])
            if bin(a ^ b).count("1") <= 2 and (smallest[i], smallest[j]) != (low, low):
                smallest[i] = smallest[j] = low
                changed = True
    found = near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == sorted((i, f"{p:016x}", smallest[i]) for i, p in prints)
    assert len({r.component_id for r in found}) < len(texts) - 40
    assert near_duplicates(documents(spark, [])).count() == 0


def test_fingerprint_of_a_long_text_is_the_same_in_parts(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    monkeypatch.setattr("cartwheel.llm.simhash.WORDS_AT_ONCE", 64)
    assert fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_words_two_bits_apart_share_a_golay_codeword():
    rng = np.random.default_rng(3)
    for word in rng.integers(0, 1 << 21, 300):
        i, j = rng.integers(0, 21, 2)
        near = codeword_indices(np.array([word, word ^ 1 << i ^ 1 << j]), 21).tolist()
        assert set(near[0]) & set(near[1])


def test_connected_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == ({i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200})


FOOTER = "Posted on {} by the desk in section {} with all rights reserved by the publisher of this daily paper"


def test_recurring_lines_stay_in_the_first_document_only(spark):
    long_line = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [(1, f"own text of the first one\n{FOOTER.format('2024-01-02', 'B2')}\nYes."),
             (2, f"another text that stands alone\n{FOOTER.format('2025-11-30', 'C15')}\nYes."),
             (3, f"{long_line}\nthird text with its own words"), (4, f"intro words of number four\n{long_line}  "),
             (5, long_line), (6, None), (7, ""), (None, long_line), (8, "again and again here\nagain and again here"),
             (9, FOOTER.format("2025-11-30", "politics"))]
    docs = documents(spark, texts)
    cleaned = drop_recurring_lines(docs)
    assert cleaned.columns == docs.columns
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found == {1: texts[0][1], 2: "another text that stands alone\nYes.", 3: texts[2][1],
                     4: "intro words of number four", 5: "", 6: None, 7: "", None: long_line, 8: texts[8][1], 9: texts[9][1]}
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_rows_of_numbers_go_only_when_equal(spark):
    texts = [(1, "10 20 30 40 50\n1  2  3  4  5"), (2, "11 21 31 41 51\n6  7  8  9  0"), (3, "10 20 30 40 50\n11 22 33 44 55")]
    found = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert found == {1: texts[0][1], 2: texts[1][1], 3: "11 22 33 44 55"}


@pytest.mark.parametrize("operator", [exact_copies, drop_recurring_lines])
def test_native_operators_run_no_python(spark, operator, capsys):
    operator(documents(spark, ODD)).explain()
    assert "Python" not in capsys.readouterr().out
