"""Quote-service replies: daily prices, news sentiment, treasury yield and inflation.

Requests are built from parameter rows; replies are parsed with declared schemas. Numbers
arrive as text and are cast with ``try_cast`` so bad values become null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from wirelake.functions.times import compact_local, date_or_datetime_local, iso_date
from wirelake.sources.quality import json_reply_reason, opens_json_object
from wirelake.sources.replies import distinct_replies

DAILY = "TIME_SERIES_DAILY"
NEWS = "NEWS_SENTIMENT"
TREASURY = "TREASURY_YIELD"
INFLATION = "INFLATION"
RATE_FUNCTIONS = (TREASURY, INFLATION)

# Members that mark a 200 reply as an error object.
ERROR_MEMBERS = ("Information", "Error Message", "Note")

BASE_URL = "https://api.quotehub.test/query"

_s = StringType()
PRICE_SCHEMA = StructType(
    [
        StructField(
            "Meta Data",
            StructType(
                [StructField("2. Symbol", _s), StructField("3. Last Refreshed", _s), StructField("5. Time Zone", _s)]
            ),
        ),
        StructField(
            "Time Series (Daily)",
            MapType(
                _s,
                StructType(
                    [
                        StructField("1. open", _s),
                        StructField("2. high", _s),
                        StructField("3. low", _s),
                        StructField("4. close", _s),
                        StructField("5. volume", _s),
                    ]
                ),
            ),
        ),
    ]
)

RATE_SCHEMA = "data ARRAY<STRUCT<date: STRING, value: STRING>>"

NEWS_ITEM = (
    "title STRING, url STRING, time_published STRING, authors ARRAY<STRING>, summary STRING, "
    "banner_image STRING, source STRING, category_within_source STRING, source_domain STRING, "
    "topics ARRAY<STRUCT<topic: STRING, relevance_score: STRING>>, "
    "overall_sentiment_score STRING, overall_sentiment_label STRING, "
    "ticker_sentiment ARRAY<STRUCT<ticker: STRING, relevance_score: STRING, "
    "ticker_sentiment_score: STRING, ticker_sentiment_label: STRING>>"
)
NEWS_SCHEMA = f"sentiment_score_definition STRING, feed ARRAY<STRUCT<{NEWS_ITEM}>>"

# Labels of the five standard sentiment bands, spelled as the service spells them.
STANDARD_BANDS = ["Bearish", "Somewhat-Bearish", "Neutral", "Somewhat_Bullish", "Bullish"]


def _member_is(parsed: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(parsed, path, kind).isNotNull()


def complete_reply(function: Column, body: Column) -> Column:
    """True when a parsed reply holds the members its function needs."""
    v = F.try_parse_json(body)
    obj = "map<string,variant>"
    return (
        F.when(function == DAILY, _member_is(v, "$['Meta Data']", obj) & _member_is(v, "$['Time Series (Daily)']", obj))
        .when(function == NEWS, _member_is(v, "$.feed", "array<variant>"))
        .when(function.isin(*RATE_FUNCTIONS), _member_is(v, "$.data", "array<variant>"))
        .otherwise(F.lit(False))
    )


def reply_reason(replies: DataFrame) -> Column:
    """Why a quote-service reply is unusable (null when usable)."""
    return json_reply_reason(
        F.col("status"), F.col("body"), ERROR_MEMBERS, complete_reply(F.col("function"), F.col("body"))
    )


def classify(replies: DataFrame) -> DataFrame:
    """One row per distinct reply: request_id, function, good, reason.

    The reason is computed per landed row and only the narrow result is de-duplicated
    (copies share it), so reply bodies are never shuffled.
    """
    tagged = replies.withColumn("reason", reply_reason(replies))
    return distinct_replies(
        tagged.select("request_id", "function", F.col("reason").isNull().alias("good"), "reason")
    )


def usable(replies: DataFrame, function: str | tuple[str, ...], dedupe: bool = True) -> DataFrame:
    """Distinct usable replies of the given function(s), with their body.

    Loads that collapse exact copies themselves pass ``dedupe=False`` to skip the shuffle of
    raw reply bodies.
    """
    funcs = (function,) if isinstance(function, str) else function
    body = F.col("body")
    picked = replies.where(F.col("function").isin(*funcs) & body.isNotNull() & opens_json_object(body))
    picked = picked.select("request_id", "function", "symbol", "fetched_at", "body")
    picked = picked.where(F.try_parse_json(body).isNotNull() & complete_reply(F.col("function"), body))
    return distinct_replies(picked) if dedupe else picked


def daily_prices(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per trading day of every usable daily-price reply."""
    r = usable(replies, DAILY, dedupe).select("request_id", "fetched_at", F.from_json("body", PRICE_SCHEMA).alias("b"))
    meta = F.col("b").getField("Meta Data")
    days = r.select(
        "request_id",
        "fetched_at",
        meta.getField("2. Symbol").alias("ticker"),
        meta.getField("3. Last Refreshed").alias("refreshed"),
        meta.getField("5. Time Zone").alias("time_zone"),
        F.explode(F.col("b").getField("Time Series (Daily)")).alias("day", "v"),
    )

    def num(name: str) -> Column:
        return decimal(F.col("v").getField(name))

    return days.select(
        "request_id",
        "fetched_at",
        iso_date(F.col("day")).alias("date"),
        num("1. open").alias("open"),
        num("2. high").alias("high"),
        num("3. low").alias("low"),
        num("4. close").alias("close"),
        F.col("v").getField("5. volume").try_cast("bigint").alias("volume"),
        "ticker",
        date_or_datetime_local(F.col("refreshed")).alias("last_refreshed"),
        "time_zone",
    )


def _usable_unique(replies: DataFrame, function: str | tuple[str, ...]) -> DataFrame:
    """Usable replies of the given function(s) without removing copies.

    For per-reply summaries that are grouped by reply anyway, where copies collapse in the
    grouping and the reply bodies need not be shuffled.
    """
    funcs = (function,) if isinstance(function, str) else function
    body = F.col("body")
    picked = replies.where(F.col("function").isin(*funcs) & body.isNotNull() & opens_json_object(body))
    picked = picked.select("request_id", "function", "fetched_at", "body")
    return picked.where(F.try_parse_json(body).isNotNull() & complete_reply(F.col("function"), body))


def price_reply_maxima(replies: DataFrame) -> DataFrame:
    """Latest trading day of each daily-price reply: ticker, request_id, fetched_at, _reply_max."""
    r = _usable_unique(replies, DAILY).select("request_id", "fetched_at", F.from_json("body", PRICE_SCHEMA).alias("b"))
    days = F.map_keys(F.col("b").getField("Time Series (Daily)"))
    return r.select(
        F.col("b").getField("Meta Data").getField("2. Symbol").alias("ticker"),
        "request_id",
        "fetched_at",
        F.array_max(F.transform(days, lambda d: iso_date(d))).alias("_reply_max"),
    )


def rate_reply_maxima(replies: DataFrame) -> DataFrame:
    """Latest usable date of each rate reply: series, request_id, fetched_at, _reply_max."""
    r = _usable_unique(replies, RATE_FUNCTIONS).select(
        "request_id", "fetched_at", F.lower("function").alias("series"), F.from_json("body", RATE_SCHEMA).alias("b")
    )
    usable_dates = F.transform(
        F.filter(F.col("b.data"), lambda e: (e["value"] == ".") | decimal(e["value"]).isNotNull()),
        lambda e: iso_date(e["date"]),
    )
    return r.select("series", "request_id", "fetched_at", F.array_max(usable_dates).alias("_reply_max"))


def decimal(text: Column) -> Column:
    """The number that a text holds in decimal digits; null for any other text, NaN and Infinity included."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def percent_series(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """Dated fractional rates of treasury-yield and inflation replies.

    ``.`` means missing and gives null; other non-numeric values are dropped.
    """
    r = usable(replies, RATE_FUNCTIONS, dedupe).select(
        "request_id",
        "fetched_at",
        F.lower("function").alias("series"),
        F.posexplode(F.from_json("body", RATE_SCHEMA).getField("data")).alias("pos", "e"),
    )
    value = F.col("e.value")
    number = decimal(value)
    return r.where((value == ".") | number.isNotNull()).select(
        "request_id",
        "fetched_at",
        "pos",
        "series",
        iso_date(F.col("e.date")).alias("date"),
        F.when(value == ".", F.lit(None).cast("double")).otherwise(number / 100).alias("value"),
    )


def news_replies(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """Usable news-sentiment replies with their parsed body ``b``."""
    return usable(replies, NEWS, dedupe).select("request_id", "fetched_at", F.from_json("body", NEWS_SCHEMA).alias("b"))


def news_items(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per feed article with its nested lists still attached."""
    return items_of(news_replies(replies, dedupe))


def items_of(parsed: DataFrame) -> DataFrame:
    """Feed articles of parsed news replies (output of :func:`news_replies`)."""
    return parsed.select(
        "request_id", "fetched_at", F.posexplode(F.col("b.feed")).alias("pos", "a")
    ).select(
        "request_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.title").alias("title"),
        compact_local(F.col("a.time_published")).alias("time_published"),
        "a",
    )


def news_main(items: DataFrame) -> DataFrame:
    """Feed articles without their topic and ticker lists."""
    return items.select(
        "request_id",
        "fetched_at",
        "pos",
        "title",
        "time_published",
        F.col("a.authors").alias("authors"),
        F.col("a.url").alias("url"),
        F.col("a.summary").alias("summary"),
        F.col("a.banner_image").alias("banner_image"),
        F.col("a.source").alias("source"),
        F.col("a.category_within_source").alias("category_within_source"),
        F.col("a.source_domain").alias("source_domain"),
        decimal(F.col("a.overall_sentiment_score")).alias("overall_sentiment_score"),
        F.col("a.overall_sentiment_label").alias("overall_sentiment_label"),
    )


def news_ticker_sentiment(items: DataFrame) -> DataFrame:
    """One row per article and mentioned ticker, carrying the article's title and time."""
    return items.select(
        "request_id",
        "fetched_at",
        "pos",
        "title",
        "time_published",
        F.posexplode(F.col("a.ticker_sentiment")).alias("tpos", "t"),
    ).select(
        "request_id",
        "fetched_at",
        "pos",
        F.col("tpos").cast("int").alias("tpos"),
        "title",
        "time_published",
        F.col("t.ticker").alias("ticker"),
        decimal(F.col("t.relevance_score")).alias("relevance_score"),
        decimal(F.col("t.ticker_sentiment_score")).alias("ticker_sentiment_score"),
        F.col("t.ticker_sentiment_label").alias("ticker_sentiment_label"),
    )


def news_topics(items: DataFrame) -> DataFrame:
    """One row per article and topic, carrying the article's title and time."""
    return items.select(
        "request_id",
        "fetched_at",
        "pos",
        "title",
        "time_published",
        F.posexplode(F.col("a.topics")).alias("topic_pos", "t"),
    ).select(
        "request_id",
        "fetched_at",
        "pos",
        F.col("topic_pos").cast("int").alias("topic_pos"),
        "title",
        "time_published",
        F.col("t.topic").alias("topic"),
        decimal(F.col("t.relevance_score")).alias("relevance_score"),
    )


def sentiment_bands(definition: Column) -> Column:
    """Array of ``{band_pos, sentiment, lower_bound, upper_bound}`` parsed from a definition.

    Parts are split on ``;`` and trimmed, empty parts ignored. The label follows the last
    colon; bounds are the signed decimals with a decimal point. The first band has only an
    upper bound, the last only a lower bound.
    """
    parts = F.filter(F.transform(F.split(definition, ";"), lambda p: F.trim(p)), lambda p: p != "")
    n = F.size(parts)

    def band(p: Column, i: Column) -> Column:
        nums = F.regexp_extract_all(p, F.lit(r"[-+]?\d*\.\d+"), 0)
        first = F.try_element_at(nums, F.lit(1)).try_cast("double")
        second = F.try_element_at(nums, F.lit(2)).try_cast("double")
        is_first = i == 0
        is_last = i == n - 1
        lower = F.when(is_first, F.lit(None).cast("double")).otherwise(first)
        upper = F.when(is_last, F.lit(None).cast("double")).when(is_first, first).otherwise(second)
        return F.struct(
            i.cast("int").alias("band_pos"),
            F.trim(F.substring_index(p, ":", -1)).alias("sentiment"),
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
        )

    return F.transform(parts, band)


def market_requests(params: DataFrame) -> DataFrame:
    """Request URLs for parameter rows ``(function, symbol, as_of)``.

    Daily prices ask for the compact series of one symbol; news sentiment asks for the
    latest 50 technology articles about the tickers published in the day before ``as_of``;
    treasury yield asks for the daily 3-month rate; inflation takes no parameters.
    Symbols are sent upper-case. Any other function, or a missing symbol or time where one is
    needed, gives a null url.
    """
    f = F.col("function")
    symbol = F.upper(F.col("symbol"))
    since = F.date_format(F.col("as_of") - F.expr("INTERVAL 1 DAY"), "yyyyMMdd'T'HHmm")
    url = (
        F.when((f == DAILY) & symbol.isNotNull(), F.format_string(f"{BASE_URL}?function={DAILY}&symbol=%s&outputsize=compact", symbol))
        .when(
            (f == NEWS) & symbol.isNotNull() & since.isNotNull(),
            F.format_string(
                f"{BASE_URL}?function={NEWS}&tickers=%s&topics=technology&time_from=%s&sort=LATEST&limit=50",
                symbol,
                since,
            ),
        )
        .when(f == TREASURY, F.lit(f"{BASE_URL}?function={TREASURY}&interval=daily&maturity=3month"))
        .when(f == INFLATION, F.lit(f"{BASE_URL}?function={INFLATION}"))
    )
    return params.withColumn("url", url)
