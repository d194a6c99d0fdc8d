"""The game feed as batch plans: decode, type, filter and classify messages; replay the
catalog as producer ticks; and the reports over the detail and aggregate tables.

The same stateless steps serve the streaming job (see ``strata.streaming.game_stream``),
so a batch run over the messages gives exactly the stream's detail rows.

A message is one ``(topic, partition, offset)``; a row repeated exactly (a re-delivered
landing file) is the same message and is kept once. Since copies are identical in every
column, de-duplication is a ``distinct()`` over the columns still needed: it plans as a
hash aggregate (``dropDuplicates`` on the ids would keep a binary or text payload with
``first()``, which forces a sort-based aggregate), and on the detail path it runs after the
filters, where fewer rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.game import (
    encode_game_json,
    lenient_double,
    lenient_int,
    message_key,
    parse_flag,
    risk_tier,
    with_game_json,
)
from strata.functions.numeric import percent_half_up
from strata.operators.ordinal import ordinal_within
from strata.schemas import CATEGORY_BATCH_COLUMNS, DETAIL_COLUMNS, GAME_FIELDS
from strata.sources.csv import read_csv_strings
from strata.tables import read_table

MESSAGE_ID = ["topic", "partition", "offset"]


# ---- stateless steps shared by batch and stream ------------------------------------------


def decode_envelope(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Envelope rows -> the 20 text fields plus ``kafka_offset``, ``kafka_partition`` (and
    ``topic`` for de-duplication). Nothing is filtered; of the other columns, those in ``extra`` stay."""
    return with_game_json(messages, "_j").select(
        *[F.col("_j")[f].alias(f) for f in GAME_FIELDS],
        "topic",
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        *[F.col("_j").isNotNull().alias(name) if name == "readable" else name for name in extra],
    )


def with_typed_fields(decoded: DataFrame) -> DataFrame:
    """Add the leniently typed fields under ``*_typed`` names next to the decoded text.

    They come from a generator of one row each, so that filters and the risk tier do not type a field again. Inside transform,
    the parsers stay out of the generated code, which the JVM would not compile at that length.
    """
    texts = F.struct("rtp", "min_bet", "max_win", "max_multiplier", "release_year", "mobile_compatible")
    typed = lambda text: F.struct(
        *[lenient_double(text[f]).alias(f"{f}_typed") for f in ("rtp", "min_bet", "max_win", "max_multiplier")],
        lenient_int(text["release_year"]).alias("release_year_typed"),
        parse_flag(text["mobile_compatible"]).alias("mobile_compatible_typed"),
    )
    return decoded.select("*", F.inline(F.transform(F.array(texts), typed)))


def qualify(typed: DataFrame, min_rtp: float = 96.0) -> DataFrame:
    """Keep rows with a casino, a game category and a typed rtp of at least ``min_rtp``.

    NaN rtp passes (Spark orders NaN above every number); NULL rtp does not.
    """
    return typed.where(
        F.col("casino").isNotNull() & (F.col("rtp_typed") >= F.lit(min_rtp)) & F.col("game_category").isNotNull()
    )


def reject_reason(min_rtp: float = 96.0) -> Column:
    """Why ``qualify`` leaves a decoded and typed message out, the first reason that holds; NULL if it does not."""
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("casino").isNull(), "no casino")
        .when(F.col("rtp_typed").isNull(), "no rtp")
        .when(F.col("rtp_typed") < F.lit(min_rtp), "low rtp")
        .when(F.col("game_category").isNull(), "no category")
    )


def detail_projection(qualified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The detail table's 16 columns (typed values take over the raw names), plus ``extra``."""
    return qualified.select(
        "casino", "game", "provider",
        F.col("rtp_typed").alias("rtp"),
        "volatility", "jackpot", "game_type", "game_category",
        F.col("min_bet_typed").alias("min_bet"),
        F.col("max_win_typed").alias("max_win"),
        F.col("release_year_typed").alias("release_year"),
        F.col("mobile_compatible_typed").alias("mobile_compatible"),
        F.col("max_multiplier_typed").alias("max_multiplier"),
        risk_tier(F.col("rtp_typed"), F.col("volatility")).alias("risk_tier"),
        "kafka_offset", "kafka_partition",
        *extra,
    )


def enrich(messages: DataFrame) -> DataFrame:
    """Decode, type, filter and classify envelope rows; ``topic`` is kept for de-duplication."""
    return detail_projection(qualify(with_typed_fields(decode_envelope(messages))), extra=("topic",))


# ---- summaries by key, of a stream's messages or of a table's ------------------------------


def current_offers(messages: DataFrame) -> DataFrame:
    """What each casino offers now: one row per (casino, game), as its newest message says.

    Each message must occur once. The newest one has the latest timestamp, then the highest partition, then the highest
    offset; it replaces all fields, also by NULL. ``messages``, ``first_seen`` and ``last_seen`` cover all messages of
    the game. Messages without a casino or a game are skipped. The order in which messages arrive does not matter.
    """
    typed = with_typed_fields(decode_envelope(messages, ("timestamp",))).where("casino IS NOT NULL AND game IS NOT NULL")
    offer = detail_projection(typed, ("timestamp",))
    terms = [name for name in DETAIL_COLUMNS if name not in ("casino", "game")]
    newest = F.max_by(F.struct(*terms), F.struct("timestamp", "kafka_partition", "kafka_offset"))
    return offer.groupBy("casino", "game").agg(
        newest.alias("_offer"), F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).select("casino", "game", "_offer.*", "messages", "first_seen", "last_seen")


def category_hours(messages: DataFrame) -> DataFrame:
    """The detail rows of each game category by the UTC hour of their message, however late it arrived.

    Each message must occur once. ``avg_rtp`` is NaN if any rtp is; ``avg_max_win`` skips NULL.
    """
    typed = with_typed_fields(decode_envelope(messages, ("timestamp",)))
    detail = detail_projection(qualify(typed), ("timestamp",))
    # Counted from the epoch, an hour begins at the same instant in every session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * 3600)
    return detail.groupBy(hour.alias("hour_start"), "game_category").agg(
        F.count("*").alias("event_count"), F.avg("rtp").alias("avg_rtp"), F.avg("max_win").alias("avg_max_win")
    )


# ---- batch queries over the messages --------------------------------------------------------


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message once, as its 20 text fields with ``kafka_offset`` and ``kafka_partition``."""
    unique = messages.select("value", *MESSAGE_ID).distinct()
    return decode_envelope(unique).drop("topic")


def typed_game_fields(messages: DataFrame) -> DataFrame:
    """Every message once with its numeric, year and flag fields typed leniently."""
    typed = with_typed_fields(decode_messages(messages))
    return typed.select(
        "kafka_partition", "kafka_offset",
        F.col("rtp_typed").alias("rtp"),
        F.col("min_bet_typed").alias("min_bet"),
        F.col("max_win_typed").alias("max_win"),
        F.col("max_multiplier_typed").alias("max_multiplier"),
        F.col("release_year_typed").alias("release_year"),
        F.col("mobile_compatible_typed").alias("mobile_compatible"),
    )


def risk_tiers(messages: DataFrame) -> DataFrame:
    """Every message once with its typed rtp, volatility text and risk tier (no filters)."""
    decoded = decode_messages(messages)
    rtp = lenient_double("rtp")
    return decoded.select(
        "kafka_partition", "kafka_offset", rtp.alias("rtp"), "volatility",
        risk_tier(rtp, F.col("volatility")).alias("risk_tier"),
    )


def detail_rows(messages: DataFrame) -> DataFrame:
    """The detail table computed as one batch: the stream job's rows, however it was batched."""
    return enrich(messages).distinct().select(*DETAIL_COLUMNS)


# ---- reports over the detail and aggregate tables ------------------------------------------


def processed_count(detail: DataFrame) -> DataFrame:
    """One row: the number of detail rows (0 when there are none)."""
    return detail.agg(F.count(F.lit(1)).alias("processed"))


def count_by_tier(detail: DataFrame) -> DataFrame:
    """Detail rows per risk tier present."""
    return detail.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("rows"))


def tier_share(detail: DataFrame) -> DataFrame:
    """Detail rows per risk tier and the tier's exact share of all rows (half up, two places)."""
    per = count_by_tier(detail)
    # The total is a scalar subquery over the per-tier counts, so the detail rows are
    # aggregated once and the subquery reuses that exchange.
    total = per.select(F.sum("rows")).scalar()
    return per.withColumn("pct", percent_half_up(F.col("rows"), total))


def casino_tier_counts(detail: DataFrame) -> DataFrame:
    """Detail rows per casino (as stored: case and spaces matter) and risk tier."""
    return detail.groupBy("casino", "risk_tier").agg(F.count(F.lit(1)).alias("rows"))


def category_aggregate(detail: DataFrame) -> DataFrame:
    """Rows, mean rtp (NaN if any is NaN) and mean non-NULL max_win per game category."""
    return detail.groupBy("game_category").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("rtp").alias("avg_rtp"),
        F.avg("max_win").alias("avg_max_win"),
    )


def latest_batch_rows(batch_agg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest rows of the per-batch table (a distributed top-k, no global sort)."""
    return batch_agg.select(*CATEGORY_BATCH_COLUMNS).orderBy(
        F.desc("batch_id"), F.asc("game_category")
    ).limit(k)


# ---- producer side: ticks and messages ------------------------------------------------------


def replay_ticks(catalog: DataFrame, cycles: int = 3, per_tick: int = 50, with_fields: bool = False) -> DataFrame:
    """Cut the catalog (ordered by ``line_no``) into ticks of ``per_tick`` messages over
    ``cycles`` passes: message ``g = cycle * N + rank``, ``tick = g div per_tick``,
    ``i = g mod per_tick``; a tick may straddle two passes."""
    if cycles < 0 or per_tick < 1:
        raise ValueError("cycles must be >= 0 and per_tick >= 1")
    cols = ["line_no", *GAME_FIELDS] if with_fields else ["line_no"]
    ranked = ordinal_within(catalog.select(*cols), [], ["line_no"], "_s", "_n")
    passes = ranked.select("*", F.explode(F.sequence(F.lit(0), F.lit(cycles - 1))).alias("_cycle")) if cycles > 0 \
        else ranked.where(F.lit(False)).withColumn("_cycle", F.lit(0))
    g = F.col("_cycle").cast("bigint") * F.col("_n") + F.col("_s")
    out = passes.select(
        "*",
        F.floor(g / F.lit(per_tick)).cast("bigint").alias("tick"),
        F.pmod(g, F.lit(per_tick)).cast("int").alias("i"),
    )
    return out.select("tick", "i", message_key("tick", "i").alias("key"), *cols)


def catalog_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The game CSV file as catalog rows: ``line_no`` (the header is line 1) and the 20 fields.

    The file must start with the 20-field header (else ``MissingHeader``); empty fields are
    NULL. A folder of files counts as one file, in the order of their names. Lines are numbered in file order:
    the scan's row ids follow each file, and ``ordinal_within`` turns them into dense positions without
    gathering the rows in one task.
    """
    rows = read_csv_strings(spark, path, GAME_FIELDS).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_order")
    )
    numbered = ordinal_within(rows, [], ["_file", "_order"], "_rank")
    return numbered.select((F.col("_rank") + F.lit(2)).alias("line_no"), *GAME_FIELDS)


def catalog_messages(catalog: DataFrame, cycles: int = 1, per_tick: int = 50) -> DataFrame:
    """The producer's messages: ``tick, i, key, line_no`` and the JSON ``value`` of the line."""
    ticks = replay_ticks(catalog, cycles, per_tick, with_fields=True)
    return ticks.select("tick", "i", "key", "line_no", encode_game_json(*GAME_FIELDS).alias("value"))


# ---- jobs over a folder of input tables -------------------------------------------------


def run_decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(read_table(spark, root, "game_messages"))


def run_typed_game_fields(spark: SparkSession, root: str) -> DataFrame:
    return typed_game_fields(read_table(spark, root, "game_messages"))


def run_risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    return risk_tiers(read_table(spark, root, "game_messages"))


def run_stream_batch_equivalence(spark: SparkSession, root: str) -> DataFrame:
    return detail_rows(read_table(spark, root, "game_messages"))


def run_replay_ticks(spark: SparkSession, root: str) -> DataFrame:
    return replay_ticks(read_table(spark, root, "game_catalog"))


# ---- the same results stated in SQL (DuckDB dialect), for tests --------------------------

REPLAY_TICKS_SQL = """
WITH r AS (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS s, count(*) OVER () AS n FROM game_catalog),
     g AS (SELECT line_no, c.cycle * n + s AS g FROM r, (SELECT unnest([0, 1, 2]) AS cycle) c)
SELECT CAST(g // 50 AS BIGINT) AS tick, CAST(g % 50 AS INTEGER) AS i,
       CAST(g // 50 AS VARCHAR) || '-' || CAST(g % 50 AS VARCHAR) AS key, line_no
FROM g
"""

# White space stripped at both ends, written out for RE2 (whose \s is ASCII only).
_SQL_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')"


def _sql_double(field: str) -> str:
    s = _sql_strip(field)
    return (
        f"CASE WHEN {s} = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _sql_int(field: str) -> str:
    s = _sql_strip(field)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _sql_tier(rtp: str, volatility: str) -> str:
    v = f"lower({_sql_strip(f'coalesce({volatility}, {chr(39)}{chr(39)})')})"
    return (
        f"CASE WHEN {rtp} IS NULL THEN 'unknown' WHEN {rtp} < 95 THEN 'high' "
        f"WHEN {rtp} >= 97 AND NOT isnan({rtp}) AND {v} IN ('low', 'very low') THEN 'low' "
        f"WHEN {v} IN ('high', 'very high') THEN 'high' ELSE 'medium' END"
    )


# Every message once, decoded: the 20 fields (NULL unless the value is a UTF-8 JSON object).
DECODED_CTE = (
    "m AS (SELECT DISTINCT \"value\", topic, \"partition\", \"offset\" FROM game_messages), "
    "t AS (SELECT *, TRY(decode(\"value\")) AS txt FROM m), "
    "j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' "
    "THEN txt::JSON END AS js FROM t), "
    "d AS (SELECT "
    + ", ".join(f"json_extract_string(js, '$.{f}') AS {f}" for f in GAME_FIELDS)
    + ", \"offset\" AS kafka_offset, \"partition\" AS kafka_partition FROM j)"
)

TYPED_CTE = (
    DECODED_CTE
    + ", y AS (SELECT *, "
    + f"{_sql_double('rtp')} AS rtp_d, {_sql_double('min_bet')} AS min_bet_d, "
    + f"{_sql_double('max_win')} AS max_win_d, {_sql_double('max_multiplier')} AS max_multiplier_d, "
    + f"{_sql_int('release_year')} AS release_year_i, mobile_compatible IN ('True', 'true', '1') AS mobile_b FROM d)"
)

DETAIL_CTE = (
    TYPED_CTE
    + ", detail AS (SELECT casino, game, provider, rtp_d AS rtp, volatility, jackpot, game_type, game_category, "
    + "min_bet_d AS min_bet, max_win_d AS max_win, release_year_i AS release_year, mobile_b AS mobile_compatible, "
    + f"max_multiplier_d AS max_multiplier, {_sql_tier('rtp_d', 'volatility')} AS risk_tier, kafka_offset, kafka_partition "
    + "FROM y WHERE casino IS NOT NULL AND rtp_d >= 96.0 AND game_category IS NOT NULL)"
)

DECODE_MESSAGES_SQL = "WITH " + DECODED_CTE + " SELECT * FROM d"

TYPED_GAME_FIELDS_SQL = (
    "WITH " + TYPED_CTE + " SELECT kafka_partition, kafka_offset, rtp_d AS rtp, min_bet_d AS min_bet, "
    "max_win_d AS max_win, max_multiplier_d AS max_multiplier, release_year_i AS release_year, "
    "mobile_b AS mobile_compatible FROM y"
)

RISK_TIERS_SQL = (
    "WITH " + TYPED_CTE + " SELECT kafka_partition, kafka_offset, rtp_d AS rtp, volatility, "
    + _sql_tier("rtp_d", "volatility") + " AS risk_tier FROM y"
)

DETAIL_ROWS_SQL = "WITH " + DETAIL_CTE + " SELECT * FROM detail"

REJECTS_SQL = (
    "WITH " + TYPED_CTE + ", e AS (SELECT DISTINCT \"partition\" AS kafka_partition, \"offset\" AS kafka_offset, \"key\", \"value\", "
    "\"timestamp\" FROM game_messages), readable AS (SELECT \"partition\" AS p, \"offset\" AS o FROM j WHERE js IS NOT NULL) "
    "SELECT kafka_partition, kafka_offset, CASE WHEN o IS NULL THEN 'unreadable' WHEN casino IS NULL THEN 'no casino' "
    "WHEN rtp_d IS NULL THEN 'no rtp' WHEN rtp_d < 96.0 THEN 'low rtp' ELSE 'no category' END AS reason, \"key\", \"value\", \"timestamp\" "
    "FROM y JOIN e USING (kafka_partition, kafka_offset) LEFT JOIN readable ON p = kafka_partition AND o = kafka_offset "
    "WHERE casino IS NULL OR rtp_d IS NULL OR rtp_d < 96.0 OR game_category IS NULL"
)

_BARE_RTP = f"regexp_replace({_sql_strip('rtp')}, '{_SQL_SPACE}*%$', '')"

REJECT_REPLAY_SQL = (
    "WITH " + TYPED_CTE + f", b AS (SELECT * REPLACE ({_BARE_RTP} AS rtp) FROM y WHERE casino IS NOT NULL AND rtp_d IS NULL), "
    "c AS (SELECT * REPLACE (CASE WHEN regexp_full_match(rtp, '[^,.]*,[^,.]*') THEN replace(rtp, ',', '.') ELSE rtp END AS rtp) FROM b), "
    f"r AS (SELECT * REPLACE ({_sql_double('rtp')} AS rtp) FROM c) "
    "SELECT casino, game, provider, rtp, volatility, jackpot, game_type, game_category, min_bet_d AS min_bet, max_win_d AS max_win, "
    "release_year_i AS release_year, mobile_b AS mobile_compatible, max_multiplier_d AS max_multiplier, "
    + _sql_tier("rtp", "volatility") + " AS risk_tier, kafka_offset, kafka_partition FROM r WHERE rtp >= 96.0 AND game_category IS NOT NULL"
)

CURRENT_OFFERS_SQL = (
    "WITH " + TYPED_CTE + ", e AS (SELECT DISTINCT \"partition\" AS kafka_partition, \"offset\" AS kafka_offset, \"timestamp\" AS ts FROM game_messages), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY casino, game ORDER BY ts DESC, kafka_partition DESC, kafka_offset DESC) AS place, "
    "count(*) OVER g AS messages, min(ts) OVER g AS first_seen, max(ts) OVER g AS last_seen FROM y JOIN e USING (kafka_partition, kafka_offset) "
    "WHERE casino IS NOT NULL AND game IS NOT NULL WINDOW g AS (PARTITION BY casino, game)) "
    "SELECT casino, game, provider, rtp_d AS rtp, volatility, jackpot, game_type, game_category, min_bet_d AS min_bet, max_win_d AS max_win, "
    "release_year_i AS release_year, mobile_b AS mobile_compatible, max_multiplier_d AS max_multiplier, "
    + _sql_tier("rtp_d", "volatility") + " AS risk_tier, kafka_offset, kafka_partition, messages, first_seen, last_seen FROM k WHERE place = 1"
)

CATEGORY_HOURS_SQL = (
    "WITH " + DETAIL_CTE + ", e AS (SELECT DISTINCT \"partition\" AS kafka_partition, \"offset\" AS kafka_offset, \"timestamp\" AS ts FROM game_messages) "
    "SELECT date_trunc('hour', ts) AS hour_start, game_category, count(*) AS event_count, avg(rtp) AS avg_rtp, avg(max_win) AS avg_max_win "
    "FROM detail JOIN e USING (kafka_partition, kafka_offset) GROUP BY ALL"
)

PROCESSED_COUNT_SQL = "WITH " + DETAIL_CTE + " SELECT count(*) AS processed FROM detail"

COUNT_BY_TIER_SQL = "WITH " + DETAIL_CTE + " SELECT risk_tier, count(*) AS rows FROM detail GROUP BY risk_tier"

TIER_SHARE_SQL = (
    "WITH " + DETAIL_CTE + ", c AS (SELECT risk_tier, count(*) AS rows FROM detail GROUP BY risk_tier), "
    "n AS (SELECT count(*) AS total FROM detail) "
    "SELECT risk_tier, rows, CAST(CAST((20000 * rows + total) // (2 * total) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS pct "
    "FROM c, n"
)

CASINO_TIER_COUNTS_SQL = (
    "WITH " + DETAIL_CTE + " SELECT casino, risk_tier, count(*) AS rows FROM detail GROUP BY casino, risk_tier"
)

CATEGORY_TOTALS_SQL = (
    "WITH " + DETAIL_CTE + " SELECT game_category, count(*) AS event_count, avg(rtp) AS avg_rtp, "
    "avg(max_win) AS avg_max_win FROM detail GROUP BY game_category"
)
