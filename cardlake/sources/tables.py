"""Raw feeds of the warehouse and their declared schemas.

Every feed is read with an explicit schema (never inferred), so a drifting
file fails loudly instead of silently changing types.  Feeds are addressed by
name inside a source folder holding one Parquet dataset per feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The five load times at which every feed arrives (UTC midnight).
DEFAULT_LOAD_TIMES: tuple[dt.datetime, ...] = tuple(
    dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in range(2016, 2021)
)

CARD_TXNS_DDL = (
    "id BIGINT, date TIMESTAMP, client_id BIGINT, card_id BIGINT, amount STRING, "
    "use_chip STRING, merchant_id BIGINT, merchant_city STRING, merchant_state STRING, "
    "zip STRING, mcc INT, errors STRING, landed_at TIMESTAMP"
)
USER_DUMPS_DDL = (
    "id BIGINT, current_age INT, retirement_age INT, birth_year INT, birth_month INT, "
    "gender STRING, address STRING, latitude DOUBLE, longitude DOUBLE, "
    "per_capita_income STRING, yearly_income STRING, total_debt STRING, "
    "credit_score INT, num_credit_cards INT, created_at TIMESTAMP, dump_ts TIMESTAMP"
)
CARD_DUMPS_DDL = (
    "id BIGINT, client_id BIGINT, card_brand STRING, card_type STRING, card_number STRING, "
    "expires STRING, has_chip STRING, num_cards_issued INT, credit_limit STRING, "
    "acct_open_date STRING, year_pin_last_changed INT, card_on_dark_web STRING, dump_ts TIMESTAMP"
)
MCC_REF_DDL = "key STRING, value STRING, dump_ts TIMESTAMP"
FRAUD_FLAGS_DDL = "transaction_id BIGINT, is_fraud STRING"
LANDING_FILES_DDL = "path STRING, body STRING, landed_at TIMESTAMP"

SOURCE_DDL: dict[str, str] = {
    "card_txns": CARD_TXNS_DDL,
    "user_dumps": USER_DUMPS_DDL,
    "card_dumps": CARD_DUMPS_DDL,
    "mcc_ref": MCC_REF_DDL,
    "fraud_flags": FRAUD_FLAGS_DDL,
    "landing_files": LANDING_FILES_DDL,
}


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema, from every file in its folder and the folders below.

    Dates, months and years are UTC throughout, so the session time zone is
    set to UTC here, before any job builds an expression on the feed.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(source_schema(name)).option("recursiveFileLookup", "true").parquet(
        source_path(source_dir, name))
