"""Market data job: quote-service replies -> price, rate and news-sentiment stores.

Loads are incremental. Prices and rates admit only dates later than the latest date already
seen for their series; news articles are admitted once per title, their topic and ticker
rows only with an admitted parent, and the sentiment band reference is seeded once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelake.operators.keyed import first_per_key, unique_insert, unseen
from wirelake.operators.ranking import latest_n
from wirelake.operators.watermark import admit_in_reply_order, marks, rows_after_marks
from wirelake.session import prepare, run_dir
from wirelake.sinks.series import MarkedSeriesTable
from wirelake.sinks.store import append_new, append_parquet, materialize, path_exists
from wirelake.sources import market as m
from wirelake.sources.replies import read_table

REPLIES = "market_replies"
DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "last_refreshed", "time_zone"]
DAILY_COLUMNS = ["request_id", "date", "open", "high", "low", "close", "volume", "ticker", "last_refreshed", "time_zone"]
ARTICLE_COLUMNS = [
    "title",
    "time_published",
    "authors",
    "url",
    "summary",
    "banner_image",
    "source",
    "category_within_source",
    "source_domain",
    "overall_sentiment_score",
    "overall_sentiment_label",
]
REPLY_ORDER = ["fetched_at", "request_id"]
ITEM_ORDER = ["fetched_at", "request_id", "pos"]


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, REPLIES)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


# ---- load jobs -------------------------------------------------------------------------------


def quarantine(replies: DataFrame, good_path: str, rejects_path: str) -> DataFrame:
    """Write usable replies to ``good_path`` and rejects with their reason to ``rejects_path``.

    Returns this run's counts ``(good, rejected)`` as a one-row DataFrame. A bad reply never
    fails the job.
    """
    distinct = replies.distinct()
    tagged = materialize(distinct.withColumn("reason", m.reply_reason(distinct)), "classified")
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(good_path)
    tagged.where(F.col("reason").isNotNull()).select(
        "request_id", "function", "symbol", "fetched_at", "status", "error", "reason"
    ).write.mode("append").parquet(rejects_path)
    reason = F.col("reason")
    return tagged.agg(F.count_if(reason.isNull()).alias("good"), F.count_if(reason.isNotNull()).alias("rejected"))


def load_prices(replies: DataFrame, store_path: str) -> DataFrame:
    """Append the newly admitted daily prices to the price store and return the store.

    The store keeps a per-ticker mark cache, so a load reads the marks instead of the whole
    store; a rerun on the same replies adds nothing. Unusable price replies go to a table beside the
    store, each once and with a reason.
    """
    spark = replies.sparkSession
    rejects = m.classify(replies.where(F.col("function") == m.DAILY)).where(~F.col("good"))
    append_new(rejects.select("request_id", "reason"), f"{store_path}_rejects", "request_id")
    table = MarkedSeriesTable(spark, store_path, ["ticker"])
    marks_before = table.marks()
    rows = m.daily_prices(replies)
    maxima = m.price_reply_maxima(replies)
    admitted = admit_in_reply_order(rows, ["ticker"], REPLY_ORDER, stored=marks_before, reply_maxima=maxima)
    table.append(admitted.select(*PRICE_COLUMNS), marks_before)
    stored = table.read()
    return stored if stored is not None else admitted.select(*PRICE_COLUMNS).limit(0)


def load_rates(replies: DataFrame, store_root: str) -> dict[str, DataFrame]:
    """Append newly admitted rates to one store per series; return the stores by series.

    Each store also says how far its series has come, so a run that died between two writes is
    completed by the next one.
    """
    spark = replies.sparkSession
    schema = "series string, date date, value double"
    paths = {name: f"{store_root}/{name}" for name in ("treasury_yield", "inflation")}
    begun = [path for path in paths.values() if path_exists(spark, path)]
    stored = spark.read.schema(schema).parquet(*begun) if begun else None
    # Copies of a reply collapse in the per-(series, date) first row below.
    rows = m.percent_series(replies, dedupe=False)
    maxima = m.rate_reply_maxima(replies)
    admitted = admit_in_reply_order(rows, ["series"], REPLY_ORDER, stored=stored, reply_maxima=maxima)
    admitted = first_per_key(admitted, ["series", "date"], ["fetched_at", "request_id", "pos"])
    admitted = materialize(admitted.select("series", "date", "value"), "rates")
    out = {}
    for name, path in paths.items():
        admitted.where(F.col("series") == name).write.mode("append").parquet(path)
        out[name] = spark.read.schema(schema).parquet(path)
    return out


def seed_bands(stored: DataFrame | None, replies_bands: DataFrame) -> DataFrame:
    """Band rows to insert: replies are applied in order while no standard label is stored.

    ``replies_bands`` holds ``fetched_at, request_id, band_pos, sentiment, lower_bound,
    upper_bound`` of every usable news reply. Nothing is inserted when ``stored`` already
    holds one of the standard labels.
    """
    std = F.col("sentiment").isin(*m.STANDARD_BANDS)
    order = F.struct("fetched_at", "request_id")
    stop = replies_bands.where(std).agg(F.min(order).alias("_stop"))
    upto = replies_bands.crossJoin(stop).where(F.col("_stop").isNull() | (order <= F.col("_stop"))).drop("_stop")
    new = first_per_key(upto, "sentiment", ["fetched_at", "request_id", "band_pos"])
    if stored is not None:
        present = stored.where(std).select(F.lit(1).alias("_present")).limit(1)
        new = new.join(present, F.lit(True), "left_anti")
        new = new.join(stored.select("sentiment"), "sentiment", "left_anti")
    return new.select("sentiment", "lower_bound", "upper_bound")


def news_bands(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """Bands of each usable news reply's definition with the reply's order columns."""
    return bands_of(m.news_replies(replies, dedupe))


def bands_of(parsed: DataFrame) -> DataFrame:
    """Bands of parsed news replies (output of ``news_replies``)."""
    r = parsed.select("request_id", "fetched_at", F.col("b.sentiment_score_definition").alias("definition"))
    return r.select("request_id", "fetched_at", F.inline(m.sentiment_bands(F.col("definition"))))


def load_news(replies: DataFrame, root: str) -> DataFrame:
    """Load news-sentiment replies into article, topic, ticker and band stores under ``root``.

    Articles are admitted once per title (first occurrence in load order, null equal to
    null). The admitted set is materialised before anything is written, then topic and
    ticker rows of admitted articles are inserted under their unique keys, then the
    parents, so a retried run repairs a partial load and a rerun admits nothing.
    """
    spark = replies.sparkSession
    paths = {k: f"{root}/{k}" for k in ("articles", "topics", "tickers", "bands")}
    # Admission, the children's unique inserts and the band seeding all keep one row per key,
    # so copies of a reply collapse there and the replies are not de-duplicated separately.
    # The parsed replies feed four branches (articles, topics, tickers, bands): parse once.
    parsed = materialize(m.news_replies(replies, dedupe=False), "news-replies")
    items = m.items_of(parsed)
    stored_articles = _read_or_none(spark, paths["articles"])
    main = m.news_main(items)
    admitted = materialize(unseen(stored_articles, main, "title", ITEM_ORDER), "admitted")
    keys = admitted.select("request_id", "pos")

    bands = materialize(seed_bands(_read_or_none(spark, paths["bands"]), bands_of(parsed)), "bands")
    bands.write.mode("append").parquet(paths["bands"])

    for name, children, key, child_pos in (
        ("topics", m.news_topics(items), ["title", "time_published", "topic"], "topic_pos"),
        ("tickers", m.news_ticker_sentiment(items), ["title", "time_published", "ticker"], "tpos"),
    ):
        kids = children.join(keys, ["request_id", "pos"], "left_semi")
        new = unique_insert(_read_or_none(spark, paths[name]), kids, key, ITEM_ORDER + [child_pos])
        materialize(new.drop("fetched_at", "request_id", "pos", child_pos), name).write.mode("append").parquet(paths[name])

    admitted.select(*ARTICLE_COLUMNS).write.mode("append").parquet(paths["articles"])
    return spark.read.parquet(paths["articles"])


def restated_days(prices: DataFrame) -> DataFrame:
    """Trading days whose prices differ between replies, with their first and latest close.

    Replies count in order of their last refresh, so a stale reply that was fetched late is not the
    latest. ``prices`` is the output of ``daily_prices``; copies of a reply change nothing.
    """
    order = F.struct("last_refreshed", "fetched_at", "request_id")
    first, latest = F.col("first_close"), F.col("latest_close")
    days = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy("ticker", "date").agg(
        F.count_distinct(F.struct("open", "high", "low", "close", "volume")).alias("versions"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("latest_close"),
    )
    return days.where("versions > 1").withColumn("change", F.try_divide(latest, first) - 1)


def price_reaction(news: DataFrame, prices: DataFrame) -> DataFrame:
    """Each ticker's news sentiment of a day beside its price move to the next trading day.

    ``news`` holds ticker-sentiment rows of admitted articles with their order columns, ``prices`` one
    row per ticker and date. A ticker's days (news and trading days together) are few, so they are put
    in order within the ticker.
    """
    known = news.dropna(subset=["ticker", "time_published", "relevance_score", "ticker_sentiment_score"])
    once = first_per_key(known, ["title", "time_published", "ticker"], [*ITEM_ORDER, "tpos"])
    weight = F.col("relevance_score")
    days = once.groupBy("ticker", F.to_date("time_published").alias("day")).agg(
        F.count("*").alias("articles"),
        F.try_divide(F.sum(F.col("ticker_sentiment_score") * weight), F.sum(weight)).alias("sentiment"),
    )
    closes = prices.where(F.col("close").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", F.col("date").alias("day"), F.struct("date", "close").alias("price")
    )
    line = Window.partitionBy("ticker")
    before = line.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = line.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.join(closes, ["ticker", "day"], "full")
        .withColumns({"base": F.last("price", True).over(before), "next": F.last("price", True).over(after)})
        .where(F.col("articles").isNotNull())
        .select(
            "ticker",
            "day",
            "articles",
            "sentiment",
            F.col("next.date").alias("next_day"),
            (F.try_divide(F.col("next.close"), F.col("base.close")) - 1).alias("price_change"),
        )
    )


# ---- queries over a landed market_replies table -------------------------------------------


def market_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for every (function, symbol, run time) seen in the landed replies."""
    r = _replies(spark, data_dir)
    params = r.select("function", "symbol", F.col("fetched_at").alias("as_of")).distinct()
    return m.market_requests(params)


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct reply with whether it is usable and, if not, why.

    Usable replies, rejects and the counts of the run are written to tables of their own.
    """
    r = _replies(spark, data_dir)
    root = run_dir(spark, "quarantine")
    append_parquet(quarantine(r, f"{root}/usable", f"{root}/rejects"), f"{root}/counts")
    return m.classify(r)


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per trading day of every daily-price reply."""
    return m.daily_prices(_replies(spark, data_dir)).select(*DAILY_COLUMNS)


def percent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated fractional treasury-yield and inflation rates."""
    return m.percent_series(_replies(spark, data_dir)).select("request_id", "series", "date", "value")


def news_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per news feed article without its topic and ticker lists."""
    return m.news_main(m.news_items(_replies(spark, data_dir))).select(
        "request_id",
        "pos",
        "title",
        "time_published",
        "authors",
        "url",
        "summary",
        "source",
        "source_domain",
        "overall_sentiment_score",
        "overall_sentiment_label",
    )


def news_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per news article and mentioned ticker."""
    return m.news_ticker_sentiment(m.news_items(_replies(spark, data_dir))).drop("fetched_at")


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per news article and topic."""
    return m.news_topics(m.news_items(_replies(spark, data_dir))).drop("fetched_at")


def sentiment_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled score bands of every distinct sentiment score definition."""
    defs = (
        m.news_replies(_replies(spark, data_dir))
        .select(F.col("b.sentiment_score_definition").alias("definition"))
        .where(F.col("definition").isNotNull())
        .distinct()
    )
    return defs.select("definition", F.inline(m.sentiment_bands(F.col("definition"))))


def seed_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band reference store after seeding from an empty store."""
    return seed_bands(None, news_bands(_replies(spark, data_dir)))


def _split(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    before = F.col("fetched_at") < F.lit(cutoff)
    return rows.where(before), rows.where(~before)


def unseen_articles(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Articles of the batch after ``cutoff`` whose title is neither stored nor seen earlier."""
    main = m.news_main(m.news_items(_replies(spark, data_dir)))
    stored, batch = _split(main, cutoff)
    return unseen(stored, batch, "title", ITEM_ORDER).select("request_id", "pos", "title", "time_published")


def _admitted(items: DataFrame) -> DataFrame:
    return unseen(None, m.news_main(items), "title", ITEM_ORDER)


def admitted_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-sentiment rows whose parent article was admitted to the article store."""
    items = m.news_items(_replies(spark, data_dir))
    keys = _admitted(items).select("request_id", "pos")
    return m.news_ticker_sentiment(items).join(keys, ["request_id", "pos"], "left_semi").drop("fetched_at")


def unique_insert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows inserted under the unique key (title, time_published, topic)."""
    topics = m.news_topics(m.news_items(_replies(spark, data_dir)))
    order = ["fetched_at", "request_id", "pos", "topic_pos"]
    return unique_insert(None, topics, ["title", "time_published", "topic"], order).select(
        "title", "time_published", "topic", "relevance_score"
    )


def market_news_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article store after loading every news-sentiment reply."""
    prepare(spark)
    return load_news(_replies(spark, data_dir), f"{run_dir(spark, 'news')}").select(*ARTICLE_COLUMNS)


def filter_documents(
    spark: SparkSession,
    data_dir: str,
    column: str = "source_domain",
    equals: str | None = "www.tidewaterpost.test",
    isin: list[str] | None = None,
) -> DataFrame:
    """Stored news articles whose ``column`` equals a value or is in a list."""
    return select_documents(market_news_load(spark, data_dir), F.col(column), equals, isin)


def select_documents(df: DataFrame, column: Column, equals=None, isin=None) -> DataFrame:
    """Rows where ``column`` equals ``equals`` or is in ``isin`` (null never matches)."""
    if isin is not None:
        return df.where(column.isin(*isin))
    return df.where(column == F.lit(equals))


def price_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price store after loading every daily-price reply from an empty store."""
    r = _replies(spark, data_dir)
    return load_prices(r, f"{run_dir(spark, 'prices')}/prices").select(*PRICE_COLUMNS)


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that the quote service restated after it first gave their prices."""
    return restated_days(m.daily_prices(_replies(spark, data_dir), dedupe=False))


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """News sentiment per ticker and day, with the price change to the next trading day."""
    items = m.news_items(_replies(spark, data_dir))
    admitted = _admitted(items).select("request_id", "pos")
    news = m.news_ticker_sentiment(items).join(admitted, ["request_id", "pos"], "left_semi")
    return price_reaction(news, price_history_load(spark, data_dir))


def rate_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rate stores after loading every rate reply from empty stores."""
    r = _replies(spark, data_dir)
    stores = load_rates(r, f"{run_dir(spark, 'rates')}")
    return stores["treasury_yield"].unionByName(stores["inflation"])


def rows_after_watermark(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Price rows landed after ``cutoff`` that are later than their ticker's stored mark."""
    rows = m.daily_prices(_replies(spark, data_dir))
    stored, batch = _split(rows, cutoff)
    return rows_after_marks(batch, marks(stored, ["ticker"]), ["ticker"]).select(*DAILY_COLUMNS)


def latest_n_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent rows of the price store (date desc, then ticker)."""
    store = price_history_load(spark, data_dir)
    return latest_n(store, n, [F.col("date").desc_nulls_last(), F.col("ticker").asc_nulls_last()]).select(
        "ticker", "date", "close"
    )
