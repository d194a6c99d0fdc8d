"""Declared schemas of the three workloads. Types are never inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 text fields of a game record, in the order of the game CSV header.
GAME_FIELDS = [
    "casino", "game", "provider", "rtp", "volatility", "jackpot", "country_availability",
    "min_bet", "max_win", "game_type", "game_category", "license_jurisdiction", "release_year",
    "currency", "mobile_compatible", "free_spins_feature", "bonus_buy_available",
    "max_multiplier", "languages", "last_updated",
]

GAME_PAYLOAD = T.StructType([T.StructField(f, T.StringType(), True) for f in GAME_FIELDS])

# The envelope a message source delivers (the standard Kafka source columns).
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Columns of the game detail table, in sink order.
DETAIL_COLUMNS = [
    "casino", "game", "provider", "rtp", "volatility", "jackpot", "game_type", "game_category",
    "min_bet", "max_win", "release_year", "mobile_compatible", "max_multiplier", "risk_tier",
    "kafka_offset", "kafka_partition",
]

CATEGORY_BATCH_COLUMNS = ["batch_id", "game_category", "event_count", "avg_rtp", "avg_max_win"]

# CRM star: column DDL of each table, its primary key and its required columns.
CRM_DDL = {
    "accounts": (
        "account STRING, sector STRING, year_established INT, revenue DECIMAL(14,2), "
        "employees INT, office_location STRING, subsidiary_of STRING"
    ),
    "products": "product STRING, series STRING, sales_price DECIMAL(14,2)",
    "sales_teams": "sales_agent STRING, manager STRING, regional_office STRING",
    "opportunities": (
        "opportunity_id STRING, sales_agent STRING, product STRING, account STRING, "
        "deal_stage STRING, engage_date DATE, close_date DATE, close_value DECIMAL(14,2)"
    ),
}

CRM_KEYS = {
    "accounts": "account",
    "products": "product",
    "sales_teams": "sales_agent",
    "opportunities": "opportunity_id",
}

CRM_REQUIRED = {
    "accounts": ["account", "sector"],
    "products": ["product", "series", "sales_price"],
    "sales_teams": ["sales_agent", "manager", "regional_office"],
    "opportunities": ["opportunity_id", "sales_agent", "product", "deal_stage"],
}

CRM_TABLES = ["accounts", "products", "sales_teams", "opportunities"]


def crm_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(CRM_DDL[table])
