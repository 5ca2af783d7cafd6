"""Reshaping landed JSON payloads, ingestion stamps and exact rounding, on invented rows."""

import datetime as dt


from tessera.functions.json import json_fields
from tessera.functions.numbers import ratio_half_even
from tessera.operators.documents import stamp
from tessera.plans import weather

T = dt.datetime(2026, 2, 3, 14, 5, 9)
# Weather service answers made up for this test: a good one, a temperature sent as text, an empty
# weather array, two weather entries, no main block, an error answer (number and text),
# a truncated body, a JSON array, and a poll stored twice.
PAYLOADS = [
    (1, "Lyon", T, '{"weather":[{"id":800,"main":"Clear","description":"clear sky","icon":"01d"}],'
                   '"main":{"temp":280.5,"feels_like":279,"temp_min":270.1,"temp_max":281,"pressure":1013,"humidity":80},"cod":200}'),
    (2, "Lyon", T, '{"weather":[{"id":500,"main":"Rain"}],"main":{"temp":"275.25","temp_min":"x"},"cod":"200"}'),
    (3, "Nice", T, '{"weather":[],"main":{"temp":290}}'),
    (4, "Nice", T, '{"weather":[{"main":"Mist"},{"main":"Fog"}]}'),
    (5, "Nice", T, '{"cod":429,"message":"too many requests"}'),
    (6, "Nice", T, '{"cod":"404","message":"city not found"}'),
    (7, "Pau", T, '{"weather":[{"main":"Clear"}],"main":{"temp":28'),
    (8, "Pau", T, '[1,2]'),
    (1, "Lyon", T, '{"weather":[{"id":800,"main":"Clear","description":"clear sky","icon":"01d"}],'
                   '"main":{"temp":280.5,"feels_like":279,"temp_min":270.1,"temp_max":281,"pressure":1013,"humidity":80},"cod":200}'),
]


def test_readings_reshape(spark):
    df = spark.createDataFrame(PAYLOADS, "payload_id long, city string, polled_at timestamp_ntz, body string")
    got = {r.payload_id: r for r in weather.readings(df).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].weather.main == "Clear" and got[1].main.pressure == 1013 and got[1].time == "14:05:09"
    assert got[2].main.temp == 275.25 and got[2].main.temp_min is None and got[2].weather.id == 500
    assert got[3].weather is None and got[3].main.temp == 290.0
    assert got[4].weather.main == "Mist" and got[4].main is None


def test_stamp_and_json_fields(spark):
    df = spark.createDataFrame([('{"a": 1}', T), ('{"a": "x"}', T), ("oops", T)], "j string, at timestamp_ntz")
    out = stamp(df, at="at", source="test").collect()
    assert {r.time for r in out} == {"14:05:09"} and {r.source for r in out} == {"test"}
    parsed, corrupt = json_fields("j", "a BIGINT")
    rows = df.select(parsed.alias("p"), corrupt.alias("c")).collect()
    assert [(r.p.a if r.p else None, r.c) for r in rows] == [(1, None), (None, None), (None, "oops")]


def test_half_even_rounding_is_exact(spark):
    df = spark.createDataFrame([(36225, 100), (36235, 100), (5, 100), (15, 100), (1, 3), (2, 3), (7, 0)],
                               "s long, n long")
    got = [r.v for r in df.select(ratio_half_even("s", "n", 1).alias("v")).collect()]
    assert got == [362.2, 362.4, 0.0, 0.2, 0.3, 0.7, None]


def test_json_objects_stand_alone(spark):
    from tessera.functions.json import is_json_object

    texts = ['{"a": 1}', ' {"a": "]"} ', '{"a": 1, "a": {"b": 1, "b": 2}}', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1} xyz', '{}}', '{}]', "{'a': 1}", '{"a": 01}', "[1]", "3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in df.orderBy("i").select(is_json_object("t").alias("ok")).collect()] == [True] * 3 + [False] * 10


def test_time_of_day_is_kept_where_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' as at")
        assert stamp(df, at="at").first().time == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_fields_take_only_strings_and_the_last_of_repeated_names(spark):
    # Lines made up for this test.
    lines = ['{"s": 7, "t": [{"s": "x"}, {"s": true}], "n": 1}', '{"s": "a", "s": "b", "n": "1"}', '{"s": {"a": 1, "a": 2}, "n": 2}', '{"s": null}']
    parsed, _ = json_fields("j", "s string, t array<struct<s: string>>, n bigint")
    rows = spark.createDataFrame([(x,) for x in lines], "j string").select(parsed.alias("p")).collect()
    assert [(r.p.s, r.p.t and [x.s for x in r.p.t], r.p.n) for r in rows] == [(None, ["x", None], 1), ("b", None, None), (None, None, 2), (None, None, None)]
