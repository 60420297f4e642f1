"""Each stage of the corpus pipeline on odd rows, all made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tremorlake.sources.tables import read_table

#: The names of the extra columns are ones that the operators use themselves.
ODD = "doc_id long, text string, digest string, row int, id string"
PROSE = "the old harbour keeps its lights on for late boats and the keeper writes every name into a book by the door"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "d", n, "i") for n, r in enumerate(rows)], ODD)


def _kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_quality_stage_decides_by_the_text_alone(spark, sf0001):
    known = read_table(spark, sf0001, "documents").select("doc_id", "text", *(F.lit(None).cast(t).alias(n) for n, t in (("digest", "string"), ("row", "int"), ("id", "string"))))
    texts = [r.text for r in known.limit(5).collect()]
    odd = _docs(spark, [(None, None), (-1, ""), (-2, texts[0]), (-2, texts[0]), (-3, (texts[1] or "") * 500)])
    docs = known.unionByName(odd)
    kept = corpus_pipeline.keep_good(spark, docs, sf0001)
    assert kept.columns == docs.columns
    left, every = _kept(kept), _kept(docs)
    good = {t or "" for _, t in left}
    assert left == [r for r in every if (r[1] or "") in good] and 0 < len(left) < len(every)
    marks = {r.doc_id: r.quality for r in read_table(spark, sf0001, "labels").collect() if r.quality is not None}
    ids = {i for i, _ in left}
    assert sum((i in ids) == bool(q) for i, q in marks.items()) >= 0.85 * len(marks)


def test_exact_stage_keeps_the_longest_then_the_first(spark, sf0001):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, ""), (5, ""), (None, "x"), (7, "x"), (8, "solo"), (9, "c d"), (9, "c   d"), (9, "c d")]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.keep_first_copies(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert _kept(kept) == [(2, "a  b"), (4, None), (7, "x"), (8, "solo"), (9, "c   d")]


def test_near_stage_keeps_the_first_of_each_group(spark, sf0001):
    rows = [(6, PROSE), (3, PROSE.upper()), (9, PROSE.replace(" ", "\n")), (4, "one"), (4, "one"), (5, None), (2, ""), (None, PROSE), (8, PROSE[::-1])]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.keep_distinct(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert _kept(kept) == sorted([(3, PROSE.upper()), (4, "one"), (2, ""), (8, PROSE[::-1])], key=str)


def test_packing_stage_places_every_token_once(spark, sf0001):
    docs = _docs(spark, [(1, PROSE), (1, PROSE), (2, None), (3, ""), (4, PROSE * 200), (None, "one")])
    pieces = corpus_pipeline.pack(spark, docs, sf0001).collect()
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for found in places.values():
        ends = [0]
        for offset, length in sorted(found):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    whole = {1: 0, 2: 0, 3: 0, 4: 0, None: 0}
    for p in pieces:
        whole[p.doc_id] += p.length
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert whole == tokens | {1: 2 * tokens[1]} and tokens[2] == tokens[3] == 1


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, sf0001, stage):
    assert stage(spark, _docs(spark, [(1, "a")]).where("false"), sf0001).isEmpty()
