"""Corpus operators against plain versions of what they promise; all texts are made up for the tests."""

import random
import re

import pytest

from cartwheel.llm.decontaminate import benchmark_matches
from cartwheel.llm.line_templates import drop_recurring_lines
from cartwheel.llm.mixture import leaf_budgets, mix
from cartwheel.llm.secret_scan import RULES, secret_report
from pyspark.sql import functions as F


def word_runs(text, size=5):
    """Runs of words without digits inside the sentences of a text."""
    for sentence in re.split(r"\n|(?<=[.!?]) ", text or ""):
        words = sentence.split()
        yield from (tuple(words[i:i + size]) for i in range(len(words) - size + 1)
                    if not re.search("[0-9]", " ".join(words[i:i + size])))


def test_line_dedup_loses_no_run_of_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    before, after = (dict(map(tuple, d.collect())) for d in (docs, drop_recurring_lines(docs)))
    assert before.keys() == after.keys()
    assert {r for t in before.values() for r in word_runs(t)} == {r for t in after.values() for r in word_runs(t)}
    assert sum(map(len, after.values())) < 0.95 * sum(map(len, before.values()))


def plain_line_dedup(docs):
    """Whole lines only, which is all there is in texts of short lines."""
    def key(line):
        line = re.sub(" +", " ", line.replace("\t", " ").strip(" \r"))
        masked = [re.sub(r"^.*[0-9].*$", "0", w) for w in line.split(" ")]
        if len(masked) < 4 and len(line) < 40:
            return None
        return line if len(masked) - masked.count("0") < 4 else tuple(masked)

    first = {}
    for i, text in docs:
        for line in text.split("\n"):
            first[key(line)] = min(i, first.get(key(line), i))
    return sorted((i, "\n".join(line for line in text.split("\n") if key(line) is None or first[key(line)] == i)) for i, text in docs)


def test_line_dedup_matches_a_plain_version(spark):
    rng = random.Random(6)
    parts = ["a", "b", "c1", "7", " ", "é", "\t", "word"]
    docs = [(i, "\n".join(" ".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(rng.randint(1, 12)))) for i in range(300)]
    docs += [(300, "日本" * 30), (301, "x\n" + "日本" * 30 + "\n"), (302, "\n\n"), (303, "a b word a\r\na b word b"), (304, "a b word a")]
    found = drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == plain_line_dedup(docs)


def test_repeated_passages_go_from_within_longer_lines(spark):
    passage = ("The old harbour master counted every boat that came in before the storm. He wrote it down. "
               "Nobody ever asked him why he had kept those long lists for years. ")
    own = "This line begins with quite a few words that no other document has ever had. "
    docs = [(1, own + passage + "Then it goes on with other words of its own until it ends."), (2, passage.strip()),
            (3, "Another opening of a line that stands in this one text only, as it should. " + passage + "The end of it was never in any other document at all."),
            (4, "￿" + passage), (5, own.replace("few", "20") + "\nkept")]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: docs[0][1], 2: "", 4: docs[3][1], 5: docs[4][1],
                     3: "Another opening of a line that stands in this one text only, as it should. The end of it was never in any other document at all."}


def distance_to_any_part(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_benchmark_leaks_match_a_plain_search(spark):
    rng = random.Random(8)
    items = [(i, "".join(rng.choices("abcde ", k=60)).strip() + "x") for i in range(6)] + [(6, "a"), (7, "ab c")]
    docs = []
    for i in range(120):
        text = list(rng.choice(items[:6])[1])
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "é", "zz"])
        docs.append((i, "".join(rng.choices("abcde ", k=30)) + "".join(text) + "abc"))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(d, i) for d, text in docs for i, item in items[:6]
                if distance_to_any_part(item.encode(), text.encode()) <= int(len(item) * 0.05)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 20 < len(expected) < 120


def test_secrets_match_a_search_without_an_index(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.secret_scan.BLOCK_BYTES", 100)
    rng = random.Random(9)
    parts = ["token", "=", "PassWord", ": ", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "\n", "://", "a", "b:c@", "-----BEGIN ", "PRIVATE KEY-----", "ey"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(400)]
    expected = {}
    for i, text in docs:
        spans = sorted((m.start(), place, f"{rule.kind}:{m.start()}:{m.end()}") for place, rule in enumerate(RULES)
                       for m in re.finditer(rule.pattern, text, re.ASCII) if m.end(rule.group) - m.start(rule.group) >= rule.at_least)
        expected[i] = ",".join(s for *_, s in spans)
    found = secret_report(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.collect()} == expected and len(set(expected.values())) > 100


def plain_budgets(leaves, weights, total, epochs, depth=0):
    """Water-filling from the top: full nodes keep their capacity, the others share the rest again and again."""
    if depth == len(next(iter(leaves))):
        return {leaf: total for leaf in leaves}
    nodes = {}
    for leaf, tokens in leaves.items():
        nodes.setdefault(leaf[depth], {})[leaf] = tokens
    room = {n: epochs * sum(below.values()) for n, below in nodes.items()}
    share, open_nodes, rest = {}, set(nodes), min(total, sum(room.values()))
    while open_nodes:
        unit = rest / sum(weights[depth].get(n, 1.0) for n in open_nodes)
        full = {n for n in open_nodes if room[n] <= unit * weights[depth].get(n, 1.0)}
        for n in full or open_nodes:
            share[n] = room[n] if full else unit * weights[depth].get(n, 1.0)
        rest -= sum(room[n] for n in full)
        open_nodes = open_nodes - full if full else set()
    return {k: v for n, below in nodes.items() for k, v in plain_budgets(below, weights, share[n], epochs, depth + 1).items()}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_match_plain_water_filling(spark, seed):
    rng = random.Random(seed)
    leaves = {(rng.choice("ab"), rng.choice("xyz"), f"s{i}"): rng.choice([0, 5, 40, 300, 2000]) for i in range(14)}
    weights = [{"a": 3.0}, {"x": 2.0, "y": 0.0}, {"s1": 5.0, "s2": 0.0, "s3": 0.5}]
    total = rng.choice([50, 900, 6000])
    used = {k: v for k, v in leaves.items() if k[1] != "y" and k[2] != "s2"}
    frame = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "a string, b string, c string, tokens long")
    found = {(r.a, r.b, r.c): r.budget for r in leaf_budgets(frame, ["a", "b", "c"], dict(zip("abc", weights)), total, 2).collect()}
    assert found == pytest.approx(plain_budgets(used, weights, total, 2), abs=1e-6)


def test_weight_zero_gives_nothing_and_epochs_are_never_exceeded(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'never', 'always') AS source", "IF(id % 5 = 0, 0, 1) AS size")
    levels = {"source": F.col("source")}
    for seed in range(4):
        rows = mix(docs, F.col("size"), levels, {"source": {"never": 0.0}}, budget=500, max_epochs=2, seed=seed).collect()
        assert {r.source for r in rows} == {"always"} and {r.epoch for r in rows} == {1, 2}
        assert sum(r["size"] for r in rows) == 320
