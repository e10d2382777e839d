"""Each text operator against a direct computation, on small rows with nulls, empty texts and repeats. All texts are made up."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabletale.llm import archive, decontamination, language_model, notices, packing, page_text, quality, simhash, toxicity
from tabletale.llm.common import map_texts
from tabletale.llm.components import connected_components

WORDS = [a + b for a in "ba de ki lo mu ne po ra su ti".split() for b in "n r s l m".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_workers_get_each_text_once(spark):
    rows = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "id long, text string")

    def start():
        return lambda texts: [pa.array([-1 if t is None else len(t) for t in texts], pa.int64())]

    fields = StructType([StructField("size", LongType())])
    for text in ("text", F.col("text")):
        sizes = map_texts(rows, text, fields, start)
        assert {tuple(r) for r in sizes.select("row.id", "row.text", "size").collect()} == {(1, "one two", 7), (2, None, -1), (3, "", 0)}
    sent = map_texts(rows, "text", fields, start)._jdf.queryExecution().analyzed().children().head().output()
    assert sent.size() == 1


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_of_close_fingerprints_match_brute_force(spark):
    rng = np.random.default_rng(3)
    values = set()
    for centre in rng.integers(0, 1 << 63, 30):
        values |= {int(centre)} | {int(centre) ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for k in (1, 2, 3, 3, 5)}
    values = sorted(values)
    links = connected_components(simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3))
    found = {r.node: r.component for r in links.collect()}
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {v: found.get(v, v) for v in values} == group


def test_near_duplicates_keep_one_of_each_group(documents):
    text = prose(1, 300)
    rows = [(5, text), (3, text), (3, text), (8, prose(2, 300)), (None, None), (9, ""), (10, None)]
    found = sorted((r.row.doc_id or 0, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect())
    assert found == [(0, 9), (3, 3), (3, 3), (5, 3), (8, 8), (9, 9), (10, 9)]
    kept = simhash.one_of_each_group(documents(rows))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8, 9]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_packing_is_gapless_and_keeps_all_tokens(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, prose(1, 900)), (2, None), (3, ""), (4, "Don't STOP, 12% <|endoftext|> é!"), (4, "Don't STOP, 12% <|endoftext|> é!"), (5, prose(5, 40))]
    pieces = packing.token_pieces(documents(rows), path, capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    tokenizer = packing.Tokenizer.from_file(path)
    texts, sequences = {}, {}
    for r in packed:
        ids = np.frombuffer(r.row.token_ids, "<u4").tolist()
        assert len(ids) == r.row.length <= 64
        texts.setdefault(r.row.row.doc_id, []).append((r.row.piece, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.row.length))
    for i, text in {i: t for i, t in rows if i != 4}.items():
        assert sum((ids for _, ids in sorted(texts[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_every_character_has_the_ids_of_the_tokenizer():
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert words.direct
    characters = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"{c} a{c}b x{c}. {c}," for c in characters[i : i + 8]) for i in range(0, len(characters), 8)]
    expected = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, expected, strict=True) if np.frombuffer(words.encode(t.encode()), "<u4").tolist() != e.ids] == []


def test_fullest_combination_leaves_the_least_room():
    assert packing.fullest_combination({7: 1, 5: 2, 2: 1, 1: 1}, 10) == {7: 1, 2: 1, 1: 1}
    assert packing.fullest_combination({6: 3}, 10) == {6: 1}


@pytest.mark.parametrize("item_chars", [1 << 20, 60])
def test_benchmark_passages(spark, documents, item_chars):
    item, short = prose(7, 25), "only four words here"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    part = " ".join(item.split()[5:17])
    rows = [(1, f"Before, {part.upper()}! after"), (2, f"x {short} y"), (3, " ".join(item.split()[:9])), (4, None), (5, "")]
    found = {r.row.doc_id: ([(s.first, s.last) for s in r.spans], r.items) for r in decontamination.find_passages(documents(rows), items, item_chars=item_chars).collect()}
    assert found == {1: ([(1, 12)], ["1"]), 2: ([(1, 4)], ["2"]), 3: ([], []), 4: ([], []), 5: ([], [])}


def test_passages_are_cut_and_other_texts_stay(spark, documents):
    item = prose(7, 12)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = "A clean text.  With  spaces\n"
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(documents([(1, f"{prose(8, 20)} {item}. End"), (2, item), (3, clean), (4, None)]), items).collect()}
    assert kept == {1: f"{prose(8, 20)}\nEnd", 3: clean, 4: None}


def test_language_model_beats_single_words_on_held_out_texts(documents):
    rng = random.Random(4)
    half = len(WORDS) // 2
    text = lambda: " ".join(rng.choice(WORDS[:half] if side else WORDS[half:]) for side in [rng.random() < 0.5] for _ in range(60))
    model, counts = language_model.train_model(documents([(i, text()) for i in range(200)]))
    scored = language_model.score_texts(documents([(i, text()) for i in range(20)] + [(98, None), (99, "unseen")]), model, counts).collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert {r.row.doc_id: (r.n_tokens, r.n_known) for r in scored if r.row.doc_id > 90} == {98: (1, 1), 99: (2, 1)}
    assert np.allclose((10.0 ** model.table.astype(float)).sum(axis=1), 1, atol=1e-3)


def test_quality_measures_and_certified_cutoffs(spark, documents):
    measured = quality.text_measures(documents([(1, "a b c d a b c\nx#\nx#\n"), (2, None), (3, "")]))
    found = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured.collect()}
    assert found == {1: (9, 11, 2, 1, 6), 2: (0, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0)}
    tail = spark.range(1).select(quality.binomial_tail(quality.F.lit(20).cast("long"), quality.F.lit(2).cast("long"), 0.1).alias("p")).first().p
    assert abs(tail - 0.6769268) < 1e-6


def test_few_good_documents_are_enough_for_cutoffs(spark):
    # Measures are made up: good documents have no symbols, and a few repeat lines.
    columns = "doc_id long, stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_capitals long, n_exclamations long, n_lines long, n_dup_lines long, n_repeat_words long"
    rows = [(i, s, True, 100, 500, 0, 10, 0, 10, 3 * (i % 10 == 0), 0) for s, n in (("a", 160), ("b", 20)) for i in range(n)]
    cutoffs = quality.certified_cutoffs(spark.createDataFrame(rows, columns))
    found = {r.stratum: r.cutoffs for r in cutoffs.collect()}
    assert set(found) == {"a"} and found["a"]["symbols"] == 0.02 and found["a"]["repeated_lines"] == 0.3
    bad = [(1, s, False, 100, 500, 50, 10, 0, 10, 0, 0) for s in "ab"]
    assert {r.stratum: r.passed for r in quality.judge(spark.createDataFrame(bad, columns), cutoffs).collect()} == {"a": False, "b": True}


def test_toxic_texts_score_higher(documents):
    rng = random.Random(5)
    # "grobix" stands for an insult.
    text = lambda toxic: " ".join("grobix" if toxic and rng.random() < 0.1 else rng.choice(WORDS) for _ in range(80))
    labelled = documents([(i, text(i % 4 == 0)) for i in range(400)]).selectExpr("doc_id", "text", "int(doc_id % 4 = 0) as label")
    scored = {r.row.doc_id: r.score for r in toxicity.score_toxicity(documents([(i, text(i % 2)) for i in range(40)] + [(99, None)]), labelled).collect()}
    assert min(v for k, v in scored.items() if k % 2 and k < 99) > max(v for k, v in scored.items() if k % 2 == 0)
    assert 0 <= scored[99] <= 0.3


def test_notices_with_errors_and_exact_phrases(documents):
    rows = [(1, "Text. Licenced under the Apache License, Version 2.0."), (2, "CC BY and\nall rights  reserved"), (3, None), (4, "Licensed under the stars")]
    found = {r.row.doc_id: ([(p.label, p.word) for p in r.phrases], {n.label for n in r.notices}) for r in notices.scan_notices(documents(rows)).collect()}
    assert found == {1: ([], {"apache-2.0"}), 2: ([("cc-by", 0), ("reserved", 3)], {"reserved"}), 3: ([], set()), 4: ([], set())}


def test_page_text(spark):
    page = (
        '<html><head><title>T</title><script>"</p>"</script></head><body><nav><a>Home</a></nav><div class="ad">Buy ten things now</div>'
        '<article><h1>Head &amp; line</h1><p>One t<i>wo</i><br>three</p><div class="ad">Buy!</div><p>four</article><footer>made up here</footer></body>'
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>plain"), (5, "<br>")], "page_id long, html string")
    assert {r.row.page_id: r.text for r in page_text.extract_text(pages).collect()} == {1: "Head & line One two three four", 2: "", 3: "", 4: "plain", 5: ""}


def test_versions_and_variants_of_licences_are_told_apart(documents):
    texts = {
        "Licenced under the Apache License, Version 1.1": {"apache-1.1"},
        "licensed under the Apache Licence, version 2.0": {"apache-2.0"},
        "licensed under the Apache License, version 3.0": {"apache"},
        "Licensed under CC BY-ND": {"cc-by-nd"},
        "Licensed under CC-BY-NC-SA 4.0": {"cc-by-nc-sa"},
        "Licensed under the Creative Comons Attribution-NonCommercial 4.0": {"cc-by-nc"},
        "Licensed under the Creative Commons Attribution 4.0": {"cc-by"},
        "licensed under the GNU Lesser General Public License": {"lgpl"},
        "licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "Copyright (c) 2021 A. Name": {"copyright"},
        "Copyright © 1999 A. Name": {"copyright"},
        "Copyright law of 2021": set(),
    }
    found = notices.scan_notices(documents(list(enumerate(texts)))).collect()
    assert {r.row.text: {n.label for n in r.notices} for r in found} == texts


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="layout with-sidebar"><article><p>One two</article></div><div class="sidebar">Links', "One two"),
        ('<section class="search-engines"><p>How engines rank pages</p></section><div class="search-box">Find', "How engines rank pages"),
        ('<div id="sidebar"><main><p>Text in an odd place</main></div>', "Text in an odd place"),
        ('<article><h1 class="article-header">Title</h1><ul><li>a<li>b</ul><p>text</p><table><tr><td>1<td>2</table></article>', "Title a b text 1 2"),
        ("<div><p>First words of it</p><ul><li>x</li><li>y</li></ul><p>last words</p></div>", "First words of it x y last words"),
        ('<main><p>Intro</p><article>Body</article><div>More to read here</div></main><article class="comment">I disagree with all of it</article>', "Body"),
        ('<div class="site-header">Shop</div><div class="post">Some text</div><div class="comment-list"><p>First!</p></div>', "Some text"),
    ],
)
def test_articles_of_several_layouts_are_whole(page, text):
    assert page_text.main_text(page, page_text.Weights()) == text


def test_archives_round_trip(spark, tmp_path):
    same = "<p>" + "é" * 1200
    rows = [(1, "http://a.example/x", same), (2, "http://b.example/", same), (3, None, None), (4, "http://a.example/x", "small"), (5, "//a.example/y z\n", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archive.write_index(archive.write_archives(pages, f"{tmp_path}/records"), f"{tmp_path}/index")
    found = {r.page: (r.payload_bytes, r.record_type, r.refers_to) for r in archive.read_archives(index, str(tmp_path)).collect()}
    assert found == {"1": (2403, "revisit", "2"), "2": (2403, "response", None), "3": (0, "response", None), "4": (5, "response", None), "5": (5, "response", None)}
    captures = archive.CaptureIndex(index, str(tmp_path))
    assert sorted(c["page"] for c in captures.find("http://A.example/x#top")) == ["1", "4"]
    assert captures.payload(captures.find("http://b.example/")[0]).decode() == same
    assert captures.find("http://none.example/") == []


def test_a_revisit_has_the_payload_of_its_original(spark, tmp_path):
    texts = ["<p>" + c * 1200 for c in "ab"]
    rows = [(1, "http://a.example/", texts[0]), (2, "http://b.example/x y\n", texts[0]), (3, "http://c.example/", texts[1]), (4, None, texts[1])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = archive.CaptureIndex(archive.write_index(archive.write_archives(pages, f"{tmp_path}/records"), f"{tmp_path}/index"), str(tmp_path))
    assert [[captures.payload(c).decode() for c in captures.find(url)] for _, url, _ in rows] == [[text] for _, _, text in rows]
