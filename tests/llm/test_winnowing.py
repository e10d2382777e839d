"""Winnowing against a plain search of each window. All texts are made up."""

import random

import numpy as np

from tabletale.llm import winnowing


def test_rolling_hashes_depend_on_their_characters_only():
    text = np.array([ord(c) for c in "abcabcabdabcab"], np.uint64)
    hashes = winnowing.gram_hashes(text, 3)
    grams = [tuple(text[i : i + 3]) for i in range(text.size - 2)]
    assert len(set(hashes.tolist())) == len(set(grams)) and len({(g, h) for g, h in zip(grams, hashes.tolist())}) == len(set(grams))
    assert winnowing.gram_hashes(text[:2], 3).size == 1 and winnowing.gram_hashes(text[:0], 3).size == 0


def test_rightmost_minimum_of_every_window():
    rng = random.Random(1)
    for n in (1, 2, 5, 30, 200):
        for window in (1, 2, 5, 7, 24):
            hashes = np.array([rng.randrange(6) for _ in range(n)], np.uint64)
            size = min(window, n)
            expected = {max(range(i, i + size), key=lambda k: (-int(hashes[k]), k)) for i in range(n - size + 1)}
            assert winnowing.window_minima(hashes, window).tolist() == sorted(expected)


def test_long_matches_are_found_at_their_places(documents):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    shared = noise(winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(1, noise(90) + shared + noise(50)), (2, f"É, {noise(20)} " + ". ".join(shared.upper()) + noise(300)), (3, None), (4, "?! "), (5, "Ab"), (5, "a-b")]
    found = [(r.row.doc_id, r.row.text, {x.hash: x.place for x in r.fingerprint}) for r in winnowing.fingerprints(documents(rows)).collect()]
    (_, first, a), (_, second, b), *rest = found
    common = set(a) & set(b)
    assert common and all(first[a[h]].upper() == second[b[h]].upper() for h in common)
    assert [len(x[2]) for x in rest] == [0, 0, 1, 1] and rest[2][2] == rest[3][2]
    assert winnowing.fingerprints(documents([])).count() == 0


def test_versions_are_nearer_than_other_texts(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))
    a, b = text(300), text(300)
    rows = [(1, a, a[: len(a) * 2 // 3] + b[: len(a) // 3], b), (2, b, b, b), (3, None, None, None), (4, "", "", "x")]
    found = {r.doc_id: r for r in winnowing.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, following string")).collect()}
    assert 0.55 < found[1].near_edited < 0.8 and found[1].near_next < 0.1
    assert (found[2].near_edited, found[2].near_next, found[2].fingerprint) == (1, 1, found[2].edited_fingerprint)
    assert (found[3].n_chars, found[3].fingerprint, found[3].near_edited, found[4].near_next) == (0, "", 1, 0)
