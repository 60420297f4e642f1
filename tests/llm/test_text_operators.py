"""Text-preparation operators on small tables that the tests make up,
with null, empty, repeated, very long and unusual rows."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tremorlake.llm import bpe_automaton, chat, exact_dedup, line_templates, packing, page_text, quality, simhash, spot_signatures, token_archive
from tremorlake.llm.tokens import tokenizer_file

# Invented texts: odd spaces, marks of the vocabulary itself, letters outside ASCII, one long text.
TEXTS = [
    "The cat sat on the mat, and the dog lay by the door of the house.", "The cat sat  on the mat, and the dog lay by the door of the house. ",
    None, "", " ", "a", "a  b\n c", "<|endoftext|>  x <|startoftext|>", "don't we'll É é 日本語 ***** aaaaaaa 123456", "word " * 30_000, "The cat sat on the mat.",
]
ROWS = [(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, fingerprint string, score double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([*ROWS, *ROWS[:3], (None, "no id", None, None), (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in TEXTS]


def test_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 3, 9], np.uint32)
    for n in range(len(ranks) + 1):
        assert token_archive.unpack_ranks(*token_archive.pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_archive_returns_the_tokenizers_ids(spark, docs, odd, empty, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    token_archive.write_archive(docs, f"{scratch}/a", path, 2)
    rows = token_archive.read_archive(spark, f"{scratch}/a").orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, _ids("byte_bpe_50k.json", 2), strict=True):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    for name, table in (("odd", odd), ("empty", empty)):
        token_archive.write_archive(table, f"{scratch}/{name}", path, 2)
        assert token_archive.read_archive(spark, f"{scratch}/{name}").count() == table.count()


def test_automaton_encodes_as_the_tokenizer():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = bpe_automaton.AutomatonEncoder(f.read())
    for text, ids in zip(TEXTS, _ids("byte_bpe_50k.json", 0), strict=True):
        assert encoder.encode(text or "") == ids[:-1].tolist()
        assert encoder.decode(ids[:-1].tolist()) == (text or "")


def test_automaton_accepts_what_merging_in_order_gives():
    merges = [(b"a", b"a"), (b"a", b"b"), (b"aa", b"b"), (b"b", b"aa"), (b"ab", b"ab")]
    labels = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
    automaton = bpe_automaton.MergeAutomaton(merges, {t: i for i, t in enumerate(labels)})
    for n in range(1, 9):
        for bits in range(2**n):
            word = bytes(97 + (bits >> k & 1) for k in range(n))
            parts = [bytes([b]) for b in word]
            for a, b in merges:
                k = 0
                while k < len(parts) - 1:
                    if (parts[k], parts[k + 1]) == (a, b):
                        parts[k : k + 2] = [a + b]
                    k += 1
            assert [labels[i] for i in automaton.encode_word(word)] == parts, word


def test_automaton_handles_odd_tables(odd, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    assert all((r.decoded == "") == (not r.ids) for r in bpe_automaton.encode_and_decode(odd, path).collect())
    assert bpe_automaton.encode_and_decode(empty, path).count() == 0


def test_cuckoo_index_finds_exactly_the_live_digests():
    index = exact_dedup.CuckooIndex(buckets=1)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        index.insert(d, (i,))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) for d in digests] == [None if i % 2 == 0 else (i,) for i in range(3000)]
    assert len(index) == 1500


def test_exact_copies(docs, odd, empty):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    # The longer of two equal texts stays; null, empty and blank texts are equal.
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 10]
    assert exact_dedup.drop_copies(odd).count() == 9 and exact_dedup.drop_copies(empty).count() == 0


def test_near_copies_match_brute_force(spark, odd, empty):
    base = "one two three four five six seven eight nine ten " * 40
    texts = [base, base + "eleven", base + "twelve", "something else entirely", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table, 3, 3).collect()}
    prints = [simhash.fingerprint(t, 3) % 2**64 for t in texts]
    reach = {i: {i} for i in got}
    for _ in texts:
        for i in reach:
            reach[i] |= {j for k in reach[i] for j in got if (prints[k] ^ prints[j]).bit_count() <= 3}
    assert got == {i: min(r) for i, r in reach.items()}
    assert simhash.drop_near_duplicates(table, 3, 3).count() == len(set(got.values()))
    assert simhash.drop_near_duplicates(odd, 3, 3).columns == odd.columns
    assert simhash.drop_near_duplicates(empty, 3, 3).count() == 0


def test_trie_join_with_divided_blocks(spark):
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 2**14, 400) * 0x10001)
    table = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    expected = simhash.trie_groups(values.astype(np.uint64), 0, 3)
    for limit in (5, 10**6):
        links = simhash.near_links(table, 3, max_block_rows=limit).toPandas()
        a, b = (np.searchsorted(values, links[c].to_numpy()) for c in ("src", "dst"))
        assert (simhash._join(np.arange(len(values)), a, b) == expected).all()


def test_quality_learns_and_scores_any_text(spark):
    # Made-up prose and made-up shouting.
    rng = np.random.default_rng(0)
    words = ["river", "stone", "walks", "under", "green", "light", "slowly", "again"]
    prose = [" ".join(rng.choice(words, 40)) for _ in range(400)]
    texts = [t if i % 2 else t.upper() + "!!" for i, t in enumerate(prose)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(model.score(texts[i]) >= 0.3) == i % 2 for i in held]) > 0.95
    assert all(0 <= model.score(t) <= 1 for t in TEXTS)
    assert quality.fit_quality(docs, labels.limit(0)).score("x") == 0.5


def test_plan_fills_exactly_the_orders():
    rng = np.random.default_rng(0)
    for n in (0, 1, 40, 5000):
        orders = Counter(rng.integers(1, 65, n).tolist())
        plan, filled = packing.plan_patterns(dict(orders), 64), Counter()
        for copies, times in plan:
            assert sum(w * c for w, c in copies.items()) <= 64
            for w, c in copies.items():
                filled[w] += c * times
        assert filled == orders
    assert sum(w * n for w, n in orders.items()) > 0.97 * 64 * sum(times for _, times in plan)


def test_packing_places_every_id_once(docs, odd, empty):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 1, 2048).toPandas()
    for i, ids in enumerate(_ids("word_bpe_49k.json", 1)):
        own = rows[rows.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 2048
    assert packing.pack_documents(odd, path, 1, 2048).where("start = 0").count() == odd.count()
    assert packing.pack_documents(empty, path, 1, 2048).count() == 0


def test_recurring_templates_stay_in_one_document(spark, odd, empty):
    rows = [
        (2, "Page 3 of 12 printed today\nA line that only this text has"), (1, "Own words come first here\nPage 1 of 12 printed today"),
        (3, "ok then\nThis offer ends on the last Monday of May for all\nok then"), (4, "ok then\nThis offer ends on the last Friday of May for all"), (5, None),
    ]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[1][1], 0), 2: ("A line that only this text has", 1), 3: (rows[2][1], 0), 4: ("ok then", 1), 5: (None, 0)}
    assert line_templates.drop_recurring_lines(odd).count() == odd.count() and line_templates.drop_recurring_lines(empty).count() == 0


def test_number_lines_stay_unless_equal(spark):
    # Made-up readings and prices; only the last line of each text is the same.
    rows = [(1, "12.5 33.1 9.0\n| 3 | 4 | 5 |\nTea costs 3.50\n1 2 3"), (2, "7 8 4\n| 6 | 7 | 8 |\nTea costs 4.20\n1  2 3")]
    rows += [(3, "alpha 1 beta gamma delta 2 omega and so on"), (4, "alpha 1 other words here 2 omega and so on")]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {2: rows[1][1].rsplit("\n", 1)[0]}


def test_edited_texts_use_the_next_document(spark, docs, odd, empty):
    expected = {}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        cut = len(text) // 3
        expected[i] = hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest()
    for buckets in (1, 4):
        rows = spot_signatures.compare_with_edits(docs, buckets).collect()
        assert {r.doc_id: r.edited_sha256 for r in rows} == expected and len(rows) == len(TEXTS)
    assert spot_signatures.compare_with_edits(odd, 3).count() == odd.count()
    assert spot_signatures.compare_with_edits(empty, 3).count() == 0


def test_pruned_likeness_equals_plain_jaccard():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (frozenset(rng.integers(0, 30, rng.integers(0, 40)).tolist()) for _ in "ab")
        plain = len(a & b) / len(a | b) if a | b else 1.0
        assert spot_signatures.likeness(a, b) == plain
        assert spot_signatures.likeness(a, b, 0.5) == (plain if plain >= 0.5 else 0.0)


def test_near_copies_far_apart_share_a_class(spark, scratch):
    # Made-up texts: a chain of edits, copies, and others that share a third of their words.
    rng = np.random.default_rng(5)
    names = ["".join(rng.choice(list("bcdfghklmnprstvw"), 7)) for _ in range(400)]
    texts = []
    for _ in range(6):
        words = list(rng.choice(names, 60))
        for _ in range(7):
            texts.append(" the ".join(words))
            for k in rng.integers(0, 60, rng.integers(0, 8)):
                words[k] = str(rng.choice(names))
    texts += [None, "", texts[0], " the ".join([*words[:20], *rng.choice(names, 40)])]
    order = rng.permutation(len(texts)).tolist()
    spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    prints = [spot_signatures.signatures(texts[k]) for k in order]
    expected = list(range(len(prints)))
    for _ in prints:
        expected = [min(expected[j] for j, y in enumerate(prints) if spot_signatures.likeness(x, y) >= 0.8) for x in prints]
    got = {r.doc_id: r.class_id for r in spot_signatures.document_fingerprints(spark, scratch).collect()}
    assert got == dict(enumerate(expected)) and 6 < len(set(expected)) < len(prints) - 6


def test_chats_are_told_once(spark):
    # Made-up chat turns; conversation 1 begins 2, and 3 equals 2.
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", "bye")]
    log = [(c, i, r, t) for c, n in ((1, 2), (2, 3), (3, 3)) for i, (r, t) in enumerate(turns[:n])]
    log += [(2, 0, "user", "hi"), (4, 0, None, None), (None, None, "user", "lost"), (5, 0, "user", "hello")]
    log += [(6, i, "user", str(i)) for i in range(600)] + [(7, i, "user", str(i)) for i in range(400)]
    schema = "conv_id long, turn int, role string, text string"
    rows = chat.render_chats(spark.createDataFrame(log, schema)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in rows) == [(0, 1), (2, 3), (4, 1), (5, 1), (6, 88), (6, 256), (6, 256)]
    assert next(r.text for r in rows if r.conv_id == 2).count("<|im_end|>") == 3
    assert chat.render_chats(spark.createDataFrame([], schema)).count() == 0


def test_main_text_of_pages(spark):
    def site(n, body):
        return (n, f"https://site.example/{n}", f"<html><head><title>t</title></head><body><nav>Menu</nav>{body}</body></html>")

    rows = [
        site(1, '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One<br>two <b>three<p>Four</article><div id="comments">No</div><footer>f</footer>'),
        (2, None, None), (3, "", ""), (4, "no url", "plain &lt;text&gt;"), (5, "x", "<p>a<script>if (a</p>) b</script> c<!-- d --><form>e</form></p>"),
    ]
    # Pages that mark nothing: the line they share is template.
    rows += [site(n, f'<div class="x">Always the same words</div><div class="y"><p>Story number {n} with its own end {n * 7}</p></div>') for n in range(10, 20)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[n] for n in range(1, 6)] == ["A & B\n\nOne two three\n\nFour", "", "", "plain <text>", "a c"]
    assert got[12] == "Story number 12 with its own end 84"


def test_articles_keep_sections_named_like_noise():
    # Made-up page: names that merely contain a noise word, and real noise beside them.
    page = """<article><h2 id="search">Search</h2><section id="search-algorithms"><p>Trees</p></section><div class="related-work">Others</div>
        <p id=how-to-share-files title="the hidden cost">Files</p><p data-id="ad" title='display: none'>Costs</p>
        <div class="box ad">Buy</div><div role="search">Find</div><p hidden>a</p><p aria-hidden="true">b</p><p style="display:none">c</p></article>"""
    assert page_text.main_text(page, set()).split("\n\n") == ["Search", "Trees", "Others", "Files", "Costs"]
    assert page_text.main_text('<div class="related-links">Links</div><p title="a hidden door">Door</p>', set()) == "Door"
