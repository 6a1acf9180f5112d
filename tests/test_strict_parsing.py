"""Line ends and left-over text don't slip past the parsers. All lines are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tablescope.functions.text import parse_name_age
from tablescope.plans.people import parse_person_json


@pytest.mark.parametrize("line", ["ann 31\r", "ann 31\n"])
def test_line_end_is_no_digit(spark, line):
    row = spark.createDataFrame([(line,)], "v string").select(parse_name_age("v").alias("p")).first()
    assert row.p.error == "bad_age"


@pytest.mark.parametrize(
    "line,ok", [('{"name":"a"}', True), ('{"name":"b"}]}', False), ('{"name":"c"}],[{"x":1}', False), ('{"a":1},{"b":2}', False), ('{"a":1}', True)]
)
def test_one_complete_object(spark, line, ok):
    assert spark.createDataFrame([(line,)], "v string").select(parse_person_json("v").alias("p")).first().p.ok is ok


def test_tiny_fraction_is_a_fraction(spark):
    df = spark.createDataFrame([('{"age":31.000000000001}',), ('{"age":31.0}',)], "v string")
    assert [r.age for r in df.select(F.expr("v"), parse_person_json("v").alias("p")).select("p.age").collect()] == [None, 31]
