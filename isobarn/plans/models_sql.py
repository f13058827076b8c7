"""DuckDB reference queries for the exactly reproducible outputs of the jobs in `models`."""

_IS_PLAUSIBLE = "temp_c BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AND wind_kph BETWEEN 0 AND 500"

LOCATION_CLIMATES = f"""
SELECT country, region, avg(temp_c) AS avg_temp_c, avg(humidity) AS avg_humidity, avg(wind_kph) AS avg_wind_kph
FROM forecast_history WHERE {_IS_PLAUSIBLE} GROUP BY country, region
"""

HELD_OUT_HOURS = f"""
SELECT country, region, time, dw_source_create_nm, temp_c, humidity, wind_kph, feelslike_c
FROM forecast_history WHERE {_IS_PLAUSIBLE} AND (feelslike_c IS NULL OR forecast_date >= DATE '2024-03-20')
"""
