"""Weather polls: raw service answers reshaped into readings, then counted, filtered and
summarised per city.

A reading is one distinct poll (a poll stored twice is one reading) whose body is a JSON
object and not an error answer.  The first ``weather`` entry and the
``main`` block are read field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import period_start
from tessera.functions.json import STRICT, is_json_object
from tessera.operators.documents import stamp, typed_object
from tessera.session import fresh_dir
from tessera.sources.sinks import insert_ignore
from tessera.sources.tables import read_table

WEATHER_FIELDS = {"id": "bigint", "main": "string", "description": "string", "icon": "string"}
MAIN_FIELDS = {"temp": "double", "feels_like": "double", "temp_min": "double", "temp_max": "double",
               "pressure": "bigint", "humidity": "bigint"}
# The part of an answer that is read, each field open to any JSON type.
ANSWER = (f"cod variant, weather array<struct<{', '.join(f'{f}: variant' for f in WEATHER_FIELDS)}>>, "
          f"main struct<{', '.join(f'{f}: variant' for f in MAIN_FIELDS)}>")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct polls with ``ok`` (a JSON object without an error code) and the reshaped
    ``weather`` and ``main`` structs."""
    p = payloads.dropDuplicates(["payload_id"])
    v = F.from_json("body", ANSWER, STRICT)
    cod = F.try_variant_get(v["cod"], "$", "string")
    ok = is_json_object("body") & (cod.isNull() | (cod.try_cast("double") == 200))
    return p.select(
        "payload_id", "city", "polled_at", F.coalesce(ok, F.lit(False)).alias("ok"),
        typed_object(F.get(v["weather"], 0), WEATHER_FIELDS).alias("weather"),
        typed_object(v["main"], MAIN_FIELDS).alias("main"))


def readings(payloads: DataFrame) -> DataFrame:
    """``payload_id, city, polled_at, time, weather, main`` for every valid poll."""
    r = stamp(parse_payloads(payloads).where("ok"), at="polled_at")
    return r.select("payload_id", "city", "polled_at", "time", "weather", "main")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return readings(read_table(spark, root, "weather_payloads"))


def ingest_polls(payloads: DataFrame, dest: str) -> None:
    """Append new readings to ``dest/readings`` and rejected polls to ``dest/quarantine``.

    Both appends skip polls already stored, so re-running over the same payloads adds
    nothing."""
    parsed = parse_payloads(payloads)
    good = stamp(parsed.where("ok"), at="polled_at").select("payload_id", "city", "time",
                                                            "weather", "main")
    insert_ignore(good, f"{dest}/readings", ["payload_id"])
    bad = payloads.dropDuplicates(["payload_id"]).join(
        parsed.where(~F.col("ok")).select("payload_id"), "payload_id", "left_semi")
    insert_ignore(bad, f"{dest}/quarantine", ["payload_id"])


def weather_poll_ingest(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Reshape the polls into the readings table (appending) and return the table."""
    dest = dest or fresh_dir(spark, "weather")
    ingest_polls(read_table(spark, root, "weather_payloads"), dest)
    return spark.read.parquet(f"{dest}/readings")


_READINGS_SQL = """
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM weather_payloads),
o AS (SELECT * FROM p WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END),
r AS (SELECT *, json_extract(body, '$.weather[0]') AS w, json_extract(body, '$.main') AS m FROM o
      WHERE json_extract_string(body, '$.cod') IS NULL OR TRY_CAST(json_extract_string(body, '$.cod') AS DOUBLE) = 200)
SELECT payload_id, city, polled_at, STRFTIME(polled_at, '%H:%M:%S') AS time,
  CASE WHEN w IS NOT NULL AND json_type(w) <> 'NULL' THEN {
    'id': TRY_CAST(json_extract_string(w, '$.id') AS BIGINT), 'main': json_extract_string(w, '$.main'),
    'description': json_extract_string(w, '$.description'), 'icon': json_extract_string(w, '$.icon')} END AS weather,
  CASE WHEN m IS NOT NULL AND json_type(m) <> 'NULL' THEN {
    'temp': TRY_CAST(json_extract_string(m, '$.temp') AS DOUBLE),
    'feels_like': TRY_CAST(json_extract_string(m, '$.feels_like') AS DOUBLE),
    'temp_min': TRY_CAST(json_extract_string(m, '$.temp_min') AS DOUBLE),
    'temp_max': TRY_CAST(json_extract_string(m, '$.temp_max') AS DOUBLE),
    'pressure': TRY_CAST(json_extract_string(m, '$.pressure') AS BIGINT),
    'humidity': TRY_CAST(json_extract_string(m, '$.humidity') AS BIGINT)} END AS main
FROM r
"""

WEATHER_POLL_INGEST_SQL = f"SELECT payload_id, city, time, weather, main FROM ({_READINGS_SQL})"


def readings_by_sky(spark: SparkSession, root: str) -> DataFrame:
    """Readings per main sky condition; no weather entry forms a NULL group."""
    return _readings(spark, root).groupBy(F.col("weather.main").alias("sky")).agg(
        F.count(F.lit(1)).alias("readings"))


READINGS_BY_SKY_SQL = f"SELECT weather.main AS sky, COUNT(*)::BIGINT AS readings FROM ({_READINGS_SQL}) GROUP BY 1"

FREEZING_K = 273.15


def freezing_readings(spark: SparkSession, root: str, below: float = FREEZING_K) -> DataFrame:
    """Readings whose minimum temperature is below freezing (a nested field filter)."""
    return (_readings(spark, root).where(F.col("main.temp_min") < below)
            .select("payload_id", "city", "polled_at", F.col("main.temp_min").alias("temp_min")))


FREEZING_READINGS_SQL = (f"SELECT payload_id, city, polled_at, main.temp_min AS temp_min FROM ({_READINGS_SQL}) "
                         "WHERE main.temp_min < 273.15")


def city_temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per city: readings, lowest minimum, highest maximum and mean temperature."""
    return _readings(spark, root).groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), F.min("main.temp_min").alias("lowest"),
        F.max("main.temp_max").alias("highest"), F.avg("main.temp").alias("mean_temp"))


CITY_TEMPERATURE_STATS_SQL = f"""
SELECT city, COUNT(*)::BIGINT AS readings, MIN(main.temp_min) AS lowest, MAX(main.temp_max) AS highest,
       AVG(main.temp) AS mean_temp FROM ({_READINGS_SQL}) GROUP BY city
"""


def latest_reading_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The most recent reading of each city (ties to the greatest payload id), chosen by
    an aggregate so a city's rows are reduced map-side, not sorted in one task."""
    r = _readings(spark, root)
    latest = F.max_by(F.struct("payload_id", "polled_at", F.col("weather.main").alias("sky"),
                               F.col("main.temp").alias("temp")),
                      F.struct("polled_at", "payload_id"))
    return r.groupBy("city").agg(latest.alias("r")).select("city", "r.*")


LATEST_READING_PER_CITY_SQL = f"""
SELECT city, payload_id, polled_at, sky, temp FROM (
  SELECT city, payload_id, polled_at, weather.main AS sky, main.temp AS temp,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY polled_at DESC, payload_id DESC) AS rn
  FROM ({_READINGS_SQL})) WHERE rn = 1
"""


def temperature_wave_transform(spark: SparkSession, root: str) -> DataFrame:
    """exp(sin x + cos x) of every reading's temperature, element by element, in the JVM."""
    x = F.col("main.temp")
    return _readings(spark, root).select("payload_id", F.exp(F.sin(x) + F.cos(x)).alias("value"))


TEMPERATURE_WAVE_TRANSFORM_SQL = (f"SELECT payload_id, EXP(SIN(main.temp) + COS(main.temp)) AS value "
                                  f"FROM ({_READINGS_SQL})")


def weather_poll_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct polls that give no reading, per reason: ``not_json_object`` for bodies
    that are not one JSON object, ``error <cod>`` for error answers (the code as sent)."""
    p = read_table(spark, root, "weather_payloads").dropDuplicates(["payload_id"])
    cod = F.try_variant_get(F.from_json("body", ANSWER, STRICT)["cod"], "$", "string")
    obj = is_json_object("body")
    reason = (F.when(~obj, F.lit("not_json_object"))
              .when(cod.isNotNull() & ~F.coalesce(cod.try_cast("double") == 200, F.lit(False)),
                    F.concat(F.lit("error "), cod)))
    return (p.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("polls")))


WEATHER_POLL_REJECTIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM weather_payloads),
o AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END AS obj FROM p),
r AS (SELECT CASE WHEN NOT obj THEN 'not_json_object'
                  WHEN json_extract_string(body, '$.cod') IS NOT NULL
                   AND COALESCE(TRY_CAST(json_extract_string(body, '$.cod') AS DOUBLE) = 200, FALSE) = FALSE
                  THEN 'error ' || json_extract_string(body, '$.cod') END AS reason
      FROM o)
SELECT reason, COUNT(*)::BIGINT AS polls FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


def hourly_series(readings: DataFrame) -> DataFrame:
    """``city, hour, temp, measured_at`` for each full hour between a city's first and last
    temperature: the latest one at or before that hour, however old.

    Readings are first reduced to the latest before each hour, so that only those are put in
    order; each then stands for the hours until the next."""
    before = period_start("polled_at")
    hour = F.when(before == F.col("polled_at"), before).otherwise(before + F.expr("interval 1 hour"))
    latest = (readings.where("main.temp is not null").groupBy("city", hour.alias("hour"))
              .agg(F.max_by(F.struct(F.col("main.temp").alias("temp"), F.col("polled_at").alias("measured_at")),
                            F.struct("polled_at", "payload_id")).alias("reading")))
    city = Window.partitionBy("city").orderBy("hour")
    following = F.lead("hour").over(city) - F.expr("interval 1 hour")
    until = F.coalesce(following, period_start("reading.measured_at"))
    return (latest.withColumn("until", until).where("hour <= until")
            .select("city", F.explode(F.sequence("hour", "until", F.expr("interval 1 hour"))).alias("hour"), "reading.temp", "reading.measured_at"))


def weather_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """The temperature of each city at every full hour, from irregular polls."""
    return hourly_series(_readings(spark, root))


WEATHER_HOURLY_SERIES_SQL = f"""
WITH r AS (SELECT city, polled_at, payload_id, main.temp AS temp FROM ({_READINGS_SQL}) WHERE main.temp IS NOT NULL),
c AS (SELECT city, MIN(polled_at) AS lo, MAX(polled_at) AS hi FROM r GROUP BY city),
h AS (SELECT city, UNNEST(GENERATE_SERIES(DATE_TRUNC('hour', lo), DATE_TRUNC('hour', hi), INTERVAL 1 HOUR)) AS hour FROM c),
x AS (SELECT h.city, h.hour, r.temp, r.polled_at,
             ROW_NUMBER() OVER (PARTITION BY h.city, h.hour ORDER BY r.polled_at DESC, r.payload_id DESC) AS rn
      FROM h JOIN r ON r.city = h.city AND r.polled_at <= h.hour)
SELECT city, hour::TIMESTAMP AS hour, temp, polled_at AS measured_at FROM x WHERE rn = 1
"""
