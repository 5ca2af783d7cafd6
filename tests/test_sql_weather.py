"""Weather poll jobs against DuckDB over the same tables."""

import pytest

from tessera.plans import weather as w
from tests.conftest import sf_dir
from tests.sqlcheck import assert_same

CASES = [
    (w.weather_poll_ingest, w.WEATHER_POLL_INGEST_SQL),
    (w.readings_by_sky, w.READINGS_BY_SKY_SQL),
    (w.freezing_readings, w.FREEZING_READINGS_SQL),
    (w.city_temperature_stats, w.CITY_TEMPERATURE_STATS_SQL),
    (w.latest_reading_per_city, w.LATEST_READING_PER_CITY_SQL),
    (w.temperature_wave_transform, w.TEMPERATURE_WAVE_TRANSFORM_SQL),
    (w.weather_poll_rejections, w.WEATHER_POLL_REJECTIONS_SQL),
    (w.weather_hourly_series, w.WEATHER_HOURLY_SERIES_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = sf_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_ingest_rerun_appends_nothing(spark, tmp_path):
    root = sf_dir("0.01")
    dest = str(tmp_path / "weather")
    first = w.weather_poll_ingest(spark, root, dest).count()
    again = w.weather_poll_ingest(spark, root, dest).count()
    assert first == again > 0
    q = spark.read.parquet(f"{dest}/quarantine")
    assert q.count() == q.select("payload_id").distinct().count() > 0
