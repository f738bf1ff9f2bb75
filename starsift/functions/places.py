"""Column expressions for city names, state codes and geographic coordinates."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    asin,
    concat,
    cos,
    least,
    lit,
    lower,
    radians,
    regexp_replace,
    sin,
    split,
    sqrt,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

EARTH_RADIUS_METRES = 6_371_000.0

# Known invalid state codes, mapped to their replacements.
STATE_REPAIRS = {"XMS": "XX"}

# Characters removed from city names.
CITY_PUNCTUATION = "!#$%&'()*+,-./:=?@^_{}"

# Place-type words and state suffixes dropped from city names.
CITY_STOP_WORDS = tuple("""
    afb ap balance beach boro cbd city county fl heights hts in industrial
    mall manor neighbors pa park place township twp village
    """.split())


def repair_state(state: Column) -> Column:
    """Replace known invalid state codes."""
    repaired = state
    for invalid_code, replacement in STATE_REPAIRS.items():
        repaired = when(state == invalid_code, replacement).otherwise(repaired)
    return repaired


def normalize_city(
    city: Column | str, stop_words: Iterable[str] = CITY_STOP_WORDS
) -> Column:
    """Convert a city name to sentence case and remove punctuation, digits and stop words.

    Stop words are matched after the first letter is capitalised, so "Park City" keeps "Park".
    A name that starts with a space after digit removal stays in lower case ("29 Palms" becomes
    "palms"), and a stop word in the middle leaves two spaces. Stored reports rely on all three.
    """
    stripped = translate(city, CITY_PUNCTUATION + "0123456789", "")
    capitalised = concat(
        upper(substring(stripped, 1, 1)), lower(substr(stripped, lit(2)))
    )
    single_spaced = regexp_replace(capitalised, r"(?U)\s+", " ")
    stop_word_pattern = f"(?<![^ ])(?:{'|'.join(map(re.escape, stop_words))})(?![^ ])"
    return trim(regexp_replace(single_spaced, stop_word_pattern, ""))


def title_case_city(city: Column | str) -> Column:
    """Title-case a city name for display, removing punctuation but keeping every word."""
    stripped = translate(trim(lower(city)), CITY_PUNCTUATION + "<>", "")
    capitalised = transform(
        split(stripped, " "),
        lambda word: concat(upper(substring(word, 1, 1)), substr(word, lit(2))),
    )
    return array_join(capitalised, " ")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_METRES * cos(lat_rad)
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_METRES * sin(lat_rad),
    )


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))
