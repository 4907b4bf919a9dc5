"""Schema unions, JSON parsing and flattening, tag counts, rating lines and salting,
on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loomwork.operators.nested import (
    FlattenCollision,
    flatten_structs,
    json_expand,
    json_member,
    parse_and_flatten,
)
from loomwork.operators.schema import SchemaConflict, conform_schema, union_evolving


def test_union_evolving_keeps_first_seen_order_and_case(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    c = spark.createDataFrame([("y", "z")], "c string, B string")
    out = union_evolving(a, c)
    assert out.columns == ["a", "b", "c", "B"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "x", None, None), (None, None, "y", "z")], key=str)


def test_type_conflict_is_raised_before_reading(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(SchemaConflict):
        union_evolving(a, b)
    with pytest.raises(SchemaConflict):
        conform_schema(b, StructType([StructField("a", LongType())]))


# Made-up request bodies, for the test only.
BODIES = [
    '{"Response":{"MessageId":880025108179,"Latitude":86.0640,"longitude":"-1.5"},"Retry":true}',
    '{\n  "Response": {\n    "MessageId": "88",\n    "Longitude": 1e3\n  }\n}',
    '{"Response":{"MessageId":1}} trailing',
    '{"Response":"text"}',
    '{"Response":[1, 2]}',
    "not json",
    None,
]


def test_declared_fields_keep_literals_as_written(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "id int, request string")
    schema = StructType([StructField(n, StringType()) for n in ("MessageId", "Latitude", "Longitude")])
    got = [tuple(r) for r in json_expand(df, "request", schema, member="Response").orderBy("id").collect()]
    assert got == [
        (0, "880025108179", "86.0640", None),
        (1, "88", None, "1e3"),
        (2, None, None, None),
        (3, None, None, None),
        (4, None, None, None),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_response_member_is_compact_json_as_written(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "id int, request string")
    got = [r.request for r in json_member(df, "request", "Response", "request").orderBy("id").collect()]
    assert got == [
        '{"MessageId":880025108179,"Latitude":86.0640,"longitude":"-1.5"}',
        '{"MessageId":"88","Longitude":1e3}',
        None,
        "text",
        "[1,2]",
        None,
        None,
    ]


def test_inferred_flatten_keeps_case_variants(spark):
    # Response is an object wherever the text is valid (a string or array Response
    # would turn the whole member into text).
    bodies = BODIES[:3] + BODIES[5:]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, request string")
    out = parse_and_flatten(df, "request")
    assert out.columns == [
        "id",
        "request_Response_Latitude",
        "request_Response_Longitude",
        "request_Response_MessageId",
        "request_Response_longitude",
        "request_Retry",
    ]
    first = out.orderBy("id").first()
    assert first.request_Response_Latitude == 86.064 and first.request_Retry is True


def test_flatten_collision_raises(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(FlattenCollision):
        flatten_structs(df)


def test_small_and_large_fractions_keep_their_literals(spark):
    # Made-up request bodies, for the test only.
    bodies = ['{"Response":{"MessageId":1,"Latitude":0.0001,"Longitude":12345678.5}}']
    df = spark.createDataFrame([(0, b) for b in bodies], "id int, request string")
    schema = StructType([StructField(n, StringType()) for n in ("MessageId", "Latitude", "Longitude")])
    got = json_expand(df, "request", schema, member="Response").first()
    assert (got.MessageId, got.Latitude, got.Longitude) == ("1", "0.0001", "12345678.5")
    member = json_member(df, "request", "Response", "request").first().request
    assert member == '{"MessageId":1,"Latitude":0.0001,"Longitude":12345678.5}'
