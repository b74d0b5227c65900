"""Analytics over the games catalogue: CSV records (``game_rows``) and the landed raw zone (``raw_games``).

Genre lists are ``;``-separated. Raw tokens are byte-exact (untrimmed, not
deduplicated, ``''`` is a token); cleaned tokens are NFKC, trimmed,
lower-cased, non-empty and distinct per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.labels import popularity, price_category
from tidewater.functions.numeric import (
    decimal_text_ok,
    integer_text_ok,
    parse_decimal_text,
    parse_integer_text,
    trim_space,
)
from tidewater.functions.stamps import stamp_micros
from tidewater.functions.text import clean_genre_tokens, routing_key, split_tokens
from tidewater.operators.rollups import game_stats
from tidewater.operators.sequences import same_value, with_neighbours
from tidewater.operators.topk import top_k_per_group
from tidewater.session import cut_lineage

# The ten data fields of a games CSV record, in file order.
CSV_FIELDS = (
    "appid",
    "name",
    "release_year",
    "release_date",
    "genres",
    "categories",
    "price",
    "recommendations",
    "developer",
    "publisher",
)
TEXT_FIELDS = tuple(f for f in CSV_FIELDS if f not in ("price", "recommendations"))

# Validation reasons for CSV records, in the order they are checked.
CSV_REASONS = ("short_record", "bad_price", "bad_recommendations", "valid")

# English month abbreviations accepted in release dates.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def csv_reason() -> F.Column:
    """First failed check of a CSV record: short, bad price text, bad recommendations text, else valid."""
    short = F.lit(False)
    for f in CSV_FIELDS:
        short = short | F.col(f).isNull()
    return (
        F.when(short, F.lit("short_record"))
        .when(~decimal_text_ok("price"), F.lit("bad_price"))
        .when(~integer_text_ok("recommendations"), F.lit("bad_recommendations"))
        .otherwise(F.lit("valid"))
    )


def normalize_records(rows: DataFrame) -> DataFrame:
    """Type price and recommendations (empty or null means zero) and mark records whose text is not numeric.

    ``error_type`` is ``bad_field`` for such records, whose typed values stay
    null: a failed cast is never turned into zero.
    """
    ok = decimal_text_ok("price") & integer_text_ok("recommendations")
    return rows.withColumns(
        {
            "error_type": F.when(~ok, F.lit("bad_field")),
            "price": F.when(ok, parse_decimal_text("price")),
            "recommendations": F.when(ok, parse_integer_text("recommendations")),
        }
    )


def game_messages(typed: DataFrame) -> DataFrame:
    """Routing key and JSON message (the ten fields, nulls kept) for typed records that passed."""
    good = F.col("error_type").isNull()
    message = F.to_json(F.struct(*[F.col(c) for c in CSV_FIELDS]), {"ignoreNullFields": "false"})
    return typed.withColumn("routing_key", F.when(good, routing_key("genres"))).withColumn(
        "message", F.when(good, message)
    )


TOP_RECORDS = 100_000


def first_records(df: DataFrame, n: int | None, order_cols: list[str]) -> DataFrame:
    """The first ``n`` records in file order (all when ``n`` is None).

    A small ``n`` is a top-n: each task keeps its own first ``n`` and one merge picks from them. For a
    larger one the records are sorted across tasks, each task's records are counted, and the
    counts tell where to cut, so no task holds more than its share.
    """
    if n is None:
        return df
    if n <= TOP_RECORDS:
        return df.orderBy(*order_cols).limit(n)
    placed = cut_lineage(df.orderBy(*order_cols).withColumn("__place", F.monotonically_increasing_id()))
    task = F.shiftright("__place", 33)
    start = 0
    for row in placed.groupBy(task.alias("task")).count().orderBy("task").collect():
        if start + row["count"] >= n:
            return placed.where(F.col("__place") < (row["task"] << 33) + n - start).drop("__place")
        start += row["count"]
    return placed.drop("__place")


def typed_snapshot(rows: DataFrame) -> DataFrame:
    """CSV records with typed price and recommendations and a text release-year partition key."""
    typed = normalize_records(rows)
    year = F.when(F.col("release_year").isNull() | (F.col("release_year") == ""), F.lit("unknown")).otherwise(
        F.col("release_year")
    )
    return typed.withColumn("release_year", year)


def duplicate_listings(rows: DataFrame) -> DataFrame:
    """Appids listed on more than one record, with distinct versions and price texts and the first record."""
    version = F.to_json(F.struct(*[F.col(c) for c in CSV_FIELDS]), {"ignoreNullFields": "false"})
    return (
        rows.groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("price").alias("prices"),
            F.min(F.struct("source_file", "line_no")).alias("first"),
        )
        .where(F.col("listings") > 1)
        .select("appid", "listings", "versions", "prices", F.col("first.source_file").alias("first_file"),
                F.col("first.line_no").alias("first_line"))
    )


def release_day(c: str = "release_date") -> F.Column:
    """The date of a ``Mon D, YYYY`` or ``D Mon, YYYY`` text with a real day; null otherwise."""
    text = trim_space(c)
    md = r"^([A-Z][a-z]{2}) (\d{1,2}), (\d{4})$"
    dm = r"^(\d{1,2}) ([A-Z][a-z]{2}), (\d{4})$"
    mon = F.when(text.rlike(md), F.regexp_extract(text, md, 1)).when(text.rlike(dm), F.regexp_extract(text, dm, 2))
    day = F.when(text.rlike(md), F.regexp_extract(text, md, 2)).when(text.rlike(dm), F.regexp_extract(text, dm, 1))
    year = F.when(text.rlike(md), F.regexp_extract(text, md, 3)).when(text.rlike(dm), F.regexp_extract(text, dm, 3))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon)
    iso = F.concat_ws("-", year, F.lpad(month_no.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(month_no > 0, F.try_to_date(iso, "yyyy-MM-dd"))


def release_month(c: str = "release_date") -> F.Column:
    """``yyyy-MM`` of a parseable release date; null otherwise."""
    return F.date_format(release_day(c), "yyyy-MM")


def release_calendar(rows: DataFrame) -> DataFrame:
    """Records and distinct games per parsed release month, null for dates that do not parse."""
    return rows.groupBy(release_month().alias("release_month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("appid").alias("games")
    )


def latest_per_key(df: DataFrame, keys: list[str], order: F.Column) -> DataFrame:
    """One row per key: the row with the largest ``order`` (ties: any one).

    ``max_by`` aggregates partially on each task before the shuffle, so a key
    with many versions is reduced map-side.
    """
    cols = [c for c in df.columns]
    packed = df.select(*keys, order.alias("__order"), F.struct(*cols).alias("__row"))
    latest = packed.groupBy(*[F.col(k) for k in keys]).agg(F.max_by("__row", "__order").alias("__row"))
    return latest.select("__row.*")


def latest_games(raw: DataFrame) -> DataFrame:
    """The latest landed version of each game, by ingest stamp as an instant."""
    return latest_per_key(raw.where(F.col("appid").isNotNull()), ["appid"], stamp_micros("processing_timestamp"))


def label_audit(raw: DataFrame) -> DataFrame:
    """Landed games whose stored labels disagree with the labelling rules applied to their stored figures."""
    expected_price, expected_pop = current_labels().values()
    return (
        raw.select(
            "appid",
            "processing_timestamp",
            "price",
            "recommendations",
            "price_category",
            "popularity",
            expected_price.alias("expected_price_category"),
            expected_pop.alias("expected_popularity"),
        )
        .where(
            (F.col("price_category") != F.col("expected_price_category"))
            | (F.col("popularity") != F.col("expected_popularity"))
        )
    )


def year_category_cube(raw: DataFrame) -> DataFrame:
    """Counts and mean price per (release year, price category) with all subtotals and the grand total."""
    return raw.cube("release_year", "price_category").agg(
        F.count(F.lit(1)).alias("games"), F.avg("price").alias("avg_price")
    )


def clean_genre_rollup(raw: DataFrame) -> DataFrame:
    """Game statistics per cleaned genre, each game counted once per genre."""
    tokens = raw.select(F.explode(clean_genre_tokens("genres")).alias("genre"), "price", "recommendations")
    return game_stats(tokens, "genre")


def genre_pairs(raw: DataFrame) -> DataFrame:
    """Games listing each unordered pair of different cleaned genres."""
    sorted_tokens = F.array_sort(clean_genre_tokens("genres"))
    pairs = F.expr(
        "flatten(transform(t, (a, i) -> transform(slice(t, i + 2, greatest(size(t) - i - 1, 0)), "
        "b -> named_struct('genre_a', a, 'genre_b', b))))"
    )
    with_tokens = raw.select(sorted_tokens.alias("t")).where(F.size("t") >= 2)
    return (
        with_tokens.select(F.explode(pairs).alias("p"))
        .groupBy("p.genre_a", "p.genre_b")
        .agg(F.count(F.lit(1)).alias("games"))
    )


def top_developers(raw: DataFrame, k: int = 10) -> DataFrame:
    """Developers ranked by the recommendations of their games at each game's latest figures."""
    games = latest_per_key(
        raw.where(F.col("appid").isNotNull() & F.col("developer").isNotNull()).select(
            "appid", "developer", "recommendations", "processing_timestamp"
        ),
        ["appid"],
        stamp_micros("processing_timestamp"),
    )
    per_dev = games.groupBy("developer").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("recommendations"), F.lit(0)).cast("bigint").alias("recommendations"),
    )
    ranked = top_k_per_group(
        per_dev, [], [F.col("recommendations").desc(), F.col("developer").asc()], k, salt_col=F.col("developer")
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "developer", "games", "recommendations")


def top_in_genre(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recommended games per raw genre token."""
    per_game = (
        raw.where(F.col("appid").isNotNull() & F.col("genres").isNotNull())
        .select(F.explode(split_tokens("genres")).alias("genre"), "appid", "recommendations")
        .groupBy("genre", "appid")
        .agg(F.max("recommendations").alias("recommendations"))
        .where(F.col("recommendations").isNotNull())
    )
    ranked = top_k_per_group(
        per_game, ["genre"], [F.col("recommendations").desc(), F.col("appid").asc()], k, salt_col=F.col("appid")
    )
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "appid", "recommendations")


def yearly_trend(raw: DataFrame) -> DataFrame:
    """Distinct games and mean price per four-digit release year, with the change from the previous year present.

    The per-year table has one row per calendar year, so the ordered window
    that takes differences runs over a few dozen rows.
    """
    years = (
        raw.where(F.col("release_year").rlike(r"^\d{4}$"))
        .groupBy("release_year")
        .agg(F.count_distinct("appid").alias("games"), F.avg("price").alias("avg_price"))
    )
    w = Window.orderBy("release_year")
    return years.select(
        "release_year",
        "games",
        "avg_price",
        (F.col("games") - F.lag("games").over(w)).alias("games_change"),
        (F.col("avg_price") - F.lag("avg_price").over(w)).alias("price_change"),
    )


def distinct_developers_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct non-null developers per release year (HyperLogLog++)."""
    return raw.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("developer", rsd).alias("approx_developers")
    )


def price_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per raw genre token (rank error about n / accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        raw.where(F.col("price").isNotNull() & ~F.isnan("price") & F.col("genres").isNotNull())
        .select(F.explode(split_tokens("genres")).alias("genre"), "price")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_hitter_publishers(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Publishers with at least ``share`` of the rows that name a publisher, with their counts.

    Counts are exact: the per-publisher aggregate is combined on each task
    before the shuffle, so even a publisher holding a third of the rows costs one
    small partial per task. The counts are materialised once and the total is
    summed from them, so the raw zone is scanned once.
    """
    counts = cut_lineage(
        raw.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(F.count(F.lit(1)).alias("approx_records"))
    )
    total = counts.agg(F.sum("approx_records").alias("n")).first()["n"] or 0
    return counts.where(F.col("approx_records") >= F.lit(share * total))


def price_versions(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Price versions of each game: start stamp, price, previous version's price and whether there was one.

    Versions start where the price differs from the previous landing's price
    (null equals null, NaN equals NaN). Neighbouring landings are found over
    range partitions of (game, time), so one game with a large share of the rows
    is still spread over many tasks.
    """
    partitions = partitions or raw.sparkSession.sparkContext.defaultParallelism
    ordered = raw.where(F.col("appid").isNotNull()).select(
        "appid", "processing_timestamp", "price", stamp_micros("processing_timestamp").alias("t")
    )
    landings = with_neighbours(ordered, "appid", ["t", "processing_timestamp"], ["price"], partitions)
    return landings.where(~F.col("has_prev") | ~same_value(F.col("price"), F.col("prev_price"))).select(
        "appid", "t", "processing_timestamp", "price", F.col("prev_price").alias("previous_price"),
        F.col("has_prev").alias("has_previous"),
    )


def price_history(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per price version of each game with the interval it held (open-ended for the current one)."""
    partitions = partitions or raw.sparkSession.sparkContext.defaultParallelism
    versions = with_neighbours(
        price_versions(raw, partitions), "appid", ["t", "processing_timestamp"], ["processing_timestamp"],
        partitions, previous=False, following=True,
    )
    return versions.select(
        "appid",
        F.col("processing_timestamp").alias("valid_from"),
        "price",
        "previous_price",
        F.col("next_processing_timestamp").alias("valid_to"),
    )


def price_category_transitions(raw: DataFrame) -> DataFrame:
    """How often a game's price change moved it from one price category to another.

    Each price version after a game's first contributes one move, from the
    category of the previous price to the category of the new one (a missing
    price labels as zero, as at ingest).
    """
    moves = price_versions(raw).where("has_previous").select(
        price_category(F.coalesce(F.col("previous_price"), F.lit(0.0))).alias("from_category"),
        price_category(F.coalesce(F.col("price"), F.lit(0.0))).alias("to_category"),
    )
    return moves.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("changes"))


def developer_release_cadence(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per developer: releases with a parseable date (each game at its latest landing), first and last
    release date, and the mean and longest gap in days between consecutive releases.

    Consecutive releases are found over range partitions of (developer, date),
    so a developer with a large share of the games is spread over many tasks.
    """
    partitions = partitions or raw.sparkSession.sparkContext.defaultParallelism
    games = latest_games(raw).where(F.col("developer").isNotNull()).select(
        "developer", "appid", release_day("release_date").alias("day")
    ).where(F.col("day").isNotNull())
    days = games.withColumn("day_no", F.unix_date("day"))
    linked = with_neighbours(days, "developer", ["day_no", "appid"], ["day_no"], partitions)
    gap = F.when(F.col("has_prev"), F.col("day_no") - F.col("prev_day_no"))
    return linked.groupBy("developer").agg(
        F.count(F.lit(1)).alias("releases"),
        F.date_format(F.min("day"), "yyyy-MM-dd").alias("first_release"),
        F.date_format(F.max("day"), "yyyy-MM-dd").alias("last_release"),
        F.avg(gap).alias("mean_gap_days"),
        F.max(gap).cast("int").alias("max_gap_days"),
    )


def reconcile_sources(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per appid: its CSV records, its landed rows, and how many landed rows no CSV record accounts for.

    A landed row is accounted for by a record of the same game with the same price and recommendations.
    Both sides are counted per distinct figures before they meet, so a game landed very often costs one row.
    """
    figures = ["appid", "price", "recommendations"]
    listed = rows.select("appid", parse_decimal_text("price").alias("price"), parse_integer_text("recommendations").alias("recommendations"))
    listed = listed.groupBy(*figures).agg(F.count(F.lit(1)).alias("csv_records"))
    landed = raw.where(F.col("appid").isNotNull()).groupBy(*figures).agg(F.count(F.lit(1)).alias("landed_rows"))
    traced = landed.join(listed.select(*figures, F.lit(True).alias("traced")), figures, "left")
    none = F.lit(0).cast("bigint")
    counts = listed.select("appid", "csv_records", none.alias("landed_rows"), none.alias("untraced_rows")).unionByName(
        traced.select("appid", none.alias("csv_records"), "landed_rows", F.when(F.col("traced"), none).otherwise(F.col("landed_rows")).alias("untraced_rows"))
    )
    return counts.groupBy("appid").agg(*[F.sum(c).alias(c) for c in ("csv_records", "landed_rows", "untraced_rows")])


def current_labels() -> dict[str, F.Column]:
    """Both labels as the rules give them for the stored figures; a null figure counts as zero."""
    return {
        "price_category": price_category(F.coalesce(F.col("price"), F.lit(0.0))),
        "popularity": popularity(F.coalesce(F.col("recommendations"), F.lit(0))),
    }


def trending(games: DataFrame, k: int = 10) -> DataFrame:
    """Per month of landing, the ``k`` games whose recommendations grew most since an earlier month.

    A month counts a game's largest landed figure, against its largest of all earlier months. Games
    without an earlier month or without growth don't rank; ties go to the smaller appid.
    """
    landed = games.where("appid is not null and recommendations is not null")
    month = F.substring("processing_timestamp", 1, 7).alias("month")
    monthly = landed.groupBy("appid", month).agg(F.max("recommendations").alias("recommendations"), F.max("name").alias("name"))
    earlier = Window.partitionBy("appid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    gained = monthly.withColumn("gain", F.col("recommendations") - F.max("recommendations").over(earlier)).where("gain > 0")
    ranked = top_k_per_group(gained, ["month"], [F.desc("gain"), F.asc("appid")], k, salt_col=F.col("appid"))
    return ranked.select("month", "rank", "appid", "name", "recommendations", "gain")
