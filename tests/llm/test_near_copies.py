"""Shared lines and near copies on crowded or misleading made-up rows."""

import numpy as np

from tremorlake.llm import compression, line_templates, spot_signatures


def test_lines_whose_tokens_only_look_alike_to_a_checksum_stay(spark):
    # These last words have the same 16-bit CRC.
    rows = [(1, "capital is aabpp"), (2, "capital is aadhe"), (3, "capital is aabpp")]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], 3: ""}


def test_equal_lines_stay_in_the_first_document_only(spark):
    # Made-up lines of random letters, so that only equal ones recur.
    rng = np.random.default_rng(8)
    lines = [" ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(rng.integers(1, 7))) for _ in range(60)]
    texts = [[lines[k] for k in rng.integers(0, 60, rng.integers(1, 9))] for _ in range(50)]
    first = {}
    for n, text in enumerate(texts):
        for line in text:
            first.setdefault(line, n)
    want = {n: "\n".join(x for x in text if first[x] == n or len(x.split()) < 3) for n, text in enumerate(texts)}
    rows = spark.createDataFrame([(n, "\n".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()} == want


def test_crowded_group_is_joined_as_if_all_pairs_were_compared(spark):
    # Made-up near copies of one text, with few to many edits, so that some are alike and others are not.
    rng = np.random.default_rng(6)
    names = ["".join(rng.choice(list("bcdfghklmnprstvw"), 7)) for _ in range(3000)]
    base, texts = list(rng.choice(names, 50)), []
    for _ in range(260):
        words = list(base)
        for k in rng.choice(50, rng.integers(0, 14), replace=False):
            words[k] = str(rng.choice(names))
        texts.append(" the ".join(words))
    prints = [spot_signatures.signatures(t) for t in texts]
    near = np.array([[spot_signatures.likeness(x, y) >= 0.8 for y in prints] for x in prints])
    want = np.arange(len(prints))
    while True:
        lower = np.where(near, want, len(prints)).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    classes = spot_signatures.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = sorted(r.class_id for r in classes.collect())
    first = {p: int(c) for p, c in zip(prints, want, strict=True)}
    assert found == sorted(first.values()) and 20 < len(set(found)) < len(first) - 50


def test_groups_of_any_size_are_joined_alike(spark, monkeypatch):
    # Made-up near copies of one text, beside unrelated ones that share a single phrase.
    rng = np.random.default_rng(7)
    names = ["".join(rng.choice(list("bcdfghklmnprstvw"), 7)) for _ in range(2000)]
    base, texts = list(rng.choice(names, 50)), []
    for _ in range(90):
        words = list(base)
        for k in rng.choice(50, rng.integers(0, 12), replace=False):
            words[k] = str(rng.choice(names))
        texts.append(" the ".join(words))
    texts += [" the ".join([*base[:2], *rng.choice(names, 48)]) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [(n, spot_signatures.written(spot_signatures.signatures(t))) for n, t in enumerate(texts)]
    met = spot_signatures._meeting_sets(spark.createDataFrame(prints, "key long, fingerprint string"), 0.8, 4).collect()
    # The pairs to look at grow with the texts, not with their square, and leave out unrelated texts.
    assert 0 < len(met) <= 4 * 90 and max(max(r) for r in met) < 90
    whole = sorted(spot_signatures.near_copy_classes(docs).collect())
    monkeypatch.setattr(spot_signatures, "_BLOCK", 20)
    assert sorted(spot_signatures.near_copy_classes(docs).collect()) == whole
    assert 40 < len({r.class_id for r in whole}) < len(whole)


def test_texts_travel_in_less_room(spark):
    texts = [None, "", "Größe 木\n\x00 😀", "one of many lines\n" * 50]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", compression.compressed("text").alias("packed")).collect()
    assert [compression.restored(r.packed) for r in rows] == [r.text for r in rows] == texts
    assert len(rows[3].packed) < len(texts[3]) / 10


def test_whole_texts_are_not_shuffled_as_they_are(spark, capsys):
    docs = spark.createDataFrame([(1, "a line of text"), (2, "a line of text")], "doc_id long, text string")
    line_templates.drop_recurring_lines(docs).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    moved = plan[plan.index("Join LeftOuter") :].splitlines()[1]
    assert " AS packed#" in moved and " text#" not in moved and "[text#" not in moved
