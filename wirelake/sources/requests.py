"""Request URLs of the headline, air-quality and weather services.

Parameters are columns or plain values. Text is sent as it is, percent-encoded; a missing parameter
gives a null URL. Credentials are not part of the URLs: the fetching side adds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADLINE_URL = "https://api.headlinehub.test/v4/top-headlines"
AIR_URL = "http://api.airgauge.test/v2/"
GEOCODING_URL = "http://api.skycast.test/geo/1.0/direct"
WEATHER_URL = "https://api.skycast.test/data/2.5/"

# Parameters of each air-quality endpoint, in the order in which they are sent.
AIR_PARAMETERS = {
    "countries": (),
    "states": ("country",),
    "cities": ("state", "country"),
    "city": ("city", "state", "country"),
}


def encoded(text: Column) -> Column:
    """Percent-encoded text; only letters, digits and ``-._~`` stay as they are."""
    form = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    return F.replace(F.replace(form, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def plain_number(number: Column) -> Column:
    """A coordinate in its shortest exact decimal form, such as ``20`` or ``-0.81``."""
    digits = F.format_string("%s", number.cast("string").try_cast("decimal(38,30)").cast("string"))
    return F.when(number == 0, F.lit("0")).when(number.isNotNull(), F.regexp_replace(digits, r"\.?0+$", ""))


def headline_url(
    category: Column | str = "technology",
    lang: Column | str = "en",
    country: Column | str = "us",
    max_articles: Column | int = 10,
) -> Column:
    """Top headlines of a category."""
    return F.concat(
        F.lit(f"{HEADLINE_URL}?category="), encoded(F.lit(category)),
        F.lit("&lang="), encoded(F.lit(lang)),
        F.lit("&country="), encoded(F.lit(country)),
        F.lit("&max="), F.lit(max_articles).cast("string"),
    )


def air_url(
    endpoint: Column | str,
    country: Column | str | None = None,
    state: Column | str | None = None,
    city: Column | str | None = None,
) -> Column:
    """A catalog listing (``countries``, ``states``, ``cities``) or the readings of a ``city``."""
    values = {"country": country, "state": state, "city": city}
    url = F.lit(None).cast("string")
    for name, parameters in AIR_PARAMETERS.items():
        parts = [F.lit(AIR_URL + name)]
        for i, p in enumerate(parameters):
            parts += [F.lit(f"{'&' if i else '?'}{p}="), encoded(F.lit(values[p]).cast("string"))]
        url = F.when(F.lit(endpoint) == name, F.concat(*parts)).otherwise(url)
    return url


def geocoding_url(query: Column | str) -> Column:
    """Candidate places for a text such as ``City,CC``."""
    return F.concat(F.lit(f"{GEOCODING_URL}?q="), encoded(F.lit(query)), F.lit("&limit=5"))


def weather_url(endpoint: Column | str, lat: Column | float, lon: Column | float) -> Column:
    """The current ``weather`` or the ``forecast`` at a place."""
    endpoint = F.lit(endpoint)
    url = F.concat(
        F.lit(WEATHER_URL), endpoint,
        F.lit("?lat="), plain_number(F.lit(lat)), F.lit("&lon="), plain_number(F.lit(lon)), F.lit("&units=metric"),
    )
    return F.when(endpoint.isin("weather", "forecast"), url)
