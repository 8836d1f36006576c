"""Small keyed jobs over people, weather-station readings and candy counts.

Each function takes the input frame in its natural shape:

* people ``(id, name, age, num_friends)``;
* readings ``(station, entry_type, value)`` with value in tenths of a degree Celsius;
* candy counts ``(state, color, count)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.weather import shown, to_fahrenheit
from tributary.operators import aggregations as agg
from tributary.sources.sinks import sql_over_view

# People aged 13 to 19 inclusive, read through a named view.
TEENAGERS_SQL = """
SELECT id, name, age, age + 10 AS age_plus_10 FROM people WHERE age >= 13 AND age <= 19
"""


def friends_by_age(people: DataFrame) -> DataFrame:
    """Average number of friends per age (true division)."""
    return agg.average_by_key(people.select("age", "num_friends"), "age", "num_friends", "avg_friends")


def people_per_age(people: DataFrame) -> DataFrame:
    """Number of people of each age."""
    return agg.count_by_key(people.select("age"), "age", "people")


def teen_people(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Teenagers and their age ten years on, selected with SQL over the ``people`` view."""
    return sql_over_view(spark, people, "people", TEENAGERS_SQL)


def _station_extreme(readings: DataFrame, entry: str, fn, name: str) -> DataFrame:
    kept = readings.where(F.col("entry_type").contains(entry))
    out = kept.groupBy("station").agg(fn(to_fahrenheit(F.col("value"))).alias(name))
    return out.withColumn("shown", shown(F.col(name)))


def station_min_temperature(readings: DataFrame) -> DataFrame:
    """Lowest TMIN reading per station in degrees Fahrenheit."""
    return _station_extreme(readings, "TMIN", F.min, "min_temp_f")


def station_max_temperature(readings: DataFrame) -> DataFrame:
    """Highest TMAX reading per station in degrees Fahrenheit."""
    return _station_extreme(readings, "TMAX", F.max, "max_temp_f")


def candy_totals(counts: DataFrame) -> DataFrame:
    """Total count per state and colour, ranked largest first."""
    return agg.sum_by_keys(counts, ["state", "color"], "count", "total", "rank")


def candy_totals_one_state(counts: DataFrame, state: str) -> DataFrame:
    """Total count per colour within one state, ranked largest first."""
    return agg.filtered_sum_by_keys(counts, F.col("state") == F.lit(state), ["state", "color"],
                                    "count", "total", "rank")
