"""What counts as a whole feed document, and how often one is parsed."""

import json

from pyspark.sql import functions as F

from tests.builders import document, feature
from tremorlake.plans import profile
from tremorlake.sources.feed import attempt_reason, parse_documents


def test_text_after_the_document_makes_it_corrupt(spark):
    # Made-up responses: one document with white space around it, then with other text before or after it.
    whole = document([feature("a", [1.0, 2.0, 3.0])])
    bodies = [whole, f" \n{json.dumps(json.loads(whole), indent=2)}\n", f"{whole} oops}}", whole + whole, f"{whole},{whole}", f"{whole},", f"x{whole}", f"[{whole}]", "{}", "null", ""]
    docs = parse_documents(spark.createDataFrame(list(enumerate(bodies)), "n int, body string")).withColumn("reason", attempt_reason(F.lit(200)))
    found = docs.orderBy("n").select("reason", "doc._corrupt_record").collect()
    assert [r.reason for r in found] == [None, None, *["corrupt"] * 9]
    assert [r._corrupt_record for r in found] == [None, None, *bodies[2:8], None, *bodies[9:]]


def test_each_document_is_parsed_once(spark, sf0001, capsys):
    profile.feed_extent(spark, sf0001).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
