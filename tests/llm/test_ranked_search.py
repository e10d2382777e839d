"""Ranked search against the scores of all pairs. All texts are made up."""

import math
import random
from collections import Counter

import pytest

from tabletale.llm import ranked_search
from tabletale.llm.common import alnum_words


def all_scores(documents, items, top):
    """Rank, id and score of each item's best documents, from every pair."""
    texts = [(i, Counter(alnum_words((t or "").encode()))) for i, t in documents]
    n = sum(bool(c) for _, c in texts)
    terms = sum(c.total() for _, c in texts)
    held = Counter(w for _, c in texts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for w, k in held.items()}
    found = []
    for item, text in items:
        scored = []
        for i, c in texts:
            m = 75 + 25 * c.total() * n // terms
            score = sum(weight[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in alnum_words((text or "").encode()) if w in c)
            if score:
                scored.append((-score, i))
        found += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("item_chars", [1 << 20, 100])
def test_rankings_equal_those_of_all_pairs(spark, documents, item_chars, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([5, 60])]) for _ in range(n))
    copy = text(30)
    rows = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(150)] + [(i, copy) for i in range(150, 200)] + [(200, None), (201, ""), (202, "?"), (203, "W1, w1! É"), (204, "é")]
    items = [(i, text(rng.choice([1, 8, 30]))) for i in range(12)] + [(20, copy), (21, None), (22, ""), (23, "unseen"), (24, "É w1 w1")]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    found = ranked_search.best_documents(documents(rows), table, top=7, item_chars=item_chars)
    assert found.columns == ["item", "rank", "doc_id", "score"]
    assert sorted((r["item"].item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == all_scores(rows, items, 7)


def test_nothing_to_rank(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.best_documents(documents([]), items).count() == 0
    assert ranked_search.best_documents(documents([(1, "a")]), items.where("false")).count() == 0
    # Repeated rows rank as rows of their own; rows without an id are not returned.
    found = ranked_search.best_documents(documents([(1, "a"), (1, "a"), (None, "a b"), (3, "c")]), items).collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 1), (2, 1)]
