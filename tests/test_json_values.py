"""Bodies and ids, with values made up for the tests."""

from pyspark.sql import functions as F

from retail_star.functions import json_values as J


def test_a_body_is_exactly_one_json_value(spark):
    bodies = {'{"a":1}': True, ' [1, 2]\n': True, "null": True, '"text"': True, '{"a":1}{"b":2}': False, '{"a":1}}': False,
              '{"a":1},{"b":2}': False, '{"a":1} x': False, "": False, None: False, "1,2": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = rows.select("body", J.parse_body(F.col("body")).isNotNull().alias("ok")).collect()
    assert {r.body: r.ok for r in found} == bodies


def test_an_id_is_text_or_a_whole_number(spark):
    ids = {'"x1"': "x1", "12": "12", "12.0": "12", "1.5": None, "true": None, '{"a":1}': None, "null": None}
    rows = spark.createDataFrame([(i,) for i in ids], "raw string")
    found = rows.select("raw", J.id_text(J.parse_body(F.col("raw"))).alias("id")).collect()
    assert {r.raw: r.id for r in found} == ids
