"""Weather classes and icons for the provider's free-text conditions."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when


class WeatherClass(NamedTuple):
    """A weather category with its identifying keywords and icon."""

    name: str
    words: tuple[str, ...]
    icon: str


# Ordered by precedence: the first class with a keyword in the condition is used.
WEATHER_CLASSES = (
    WeatherClass("clear", ("sun", "clear"), "☀️"),
    WeatherClass("cloud", ("cloud",), "☁️"),
    WeatherClass("rain", ("rain",), "🌧️"),
    WeatherClass("storm", ("storm", "thunder"), "⛈️"),
    WeatherClass("wind", ("wind",), "💨"),
)
OTHER_WEATHER = WeatherClass("other", (), "🌍")


def condition_class(condition: Column | str) -> Column:
    """Return a condition's weather class name, using case-insensitive substring matching."""
    return _classify(condition, lambda weather_class: weather_class.name)


def condition_icon(condition: Column | str) -> Column:
    """Return the icon for a condition's weather class."""
    return _classify(condition, lambda weather_class: weather_class.icon)


def _classify(
    condition: Column | str, get_label: Callable[[WeatherClass], str]
) -> Column:
    text = lower(condition)
    matches = [
        when(
            reduce(or_, map(text.contains, weather_class.words)),
            get_label(weather_class),
        )
        for weather_class in WEATHER_CLASSES
    ]
    return coalesce(*matches, lit(get_label(OTHER_WEATHER)))
