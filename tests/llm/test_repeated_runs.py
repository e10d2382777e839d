"""Periodic runs against a search through all starts and periods. All texts are made up."""

import random

import pytest

from tabletale.llm import repeated_runs


def all_runs(words):
    """Every run, by trying each period from each start."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at < n - q:
            end = at
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if length >= max(6, 4 * q) and not any(all(words[at + i] == words[at + i + p] for i in range(length - p)) for p in range(1, q)):
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("kinds", [1, 2, 3, 12])
def test_runs_match_a_full_search(kinds):
    rng = random.Random(kinds)
    texts = [[], [b"a"] * 5, [b"a"] * 6]
    for _ in range(120):
        words = []
        while len(words) < rng.choice([7, 40, 120]):
            part = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
            words += (part * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.randint(1, 60)]
        texts.append(words)
    assert repeated_runs.word_runs(texts) == [all_runs(t) for t in texts]


def test_a_long_text_of_repeats_inside_repeats():
    line = [b"x"] * 8 + [b"%d" % i for i in range(5000)]
    found = repeated_runs.word_runs([line * 30])[0]
    assert found == sorted([(0, 30 * 5008, 5008), *((i * 5008, 8, 1) for i in range(30))], key=lambda r: (r[0], r[2]))


def test_repeats_are_dropped_and_other_words_stay(documents):
    rows = [(1, "so  it goes on and on " + "la di da " * 5 + "la\nend"), (2, None), (3, ""), (4, "no no no no no"), (4, "no no no no no"), (5, "é é " * 7)]
    found = [(r.row.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs.repeated_runs(documents(rows)).collect()]
    same = (4, [], "no no no no no")
    assert found == [(1, [(6, 16, 3)], "so it goes on and on la di da end"), (2, [], ""), (3, [], ""), same, same, (5, [(0, 7, 1)], "é é")]
    assert repeated_runs.repeated_runs(documents([])).count() == 0


def test_the_earliest_of_the_longest_runs_is_summarised(documents):
    found = {r.doc_id: r for r in repeated_runs.run_summaries(documents([(1, "a a a a a a a b c c c c c c c"), (2, None)])).collect()}
    assert found[1][1:6] == (2, 0, 7, 1, 7000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert found[2].runs_sha256 == found[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
