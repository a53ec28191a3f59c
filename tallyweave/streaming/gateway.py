"""Live views of the gateway's actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweave.feeds import CHECKOUT
from tallyweave.functions.money import CAPTURE, REFUND, signed_totals, total
from tallyweave.functions.text import recon_key
from tallyweave.functions.times import (
    UNDATED,
    format_date,
    floor_to_hour,
    parse_timestamp,
    to_period,
)
from tallyweave.plans.checkout import PAYMENT_KEY, gateway_actions, is_approved_action
from tallyweave.sources.store import Changes, TableStore, append, upsert
from tallyweave.streaming.repeats import PERIOD_COLUMN, deduplicate_against_store
from tallyweave.streaming.runner import read_feed_stream, start_merge_query
from tallyweave.workspace import materialize

HOURLY_SETTLEMENT_TABLE = "hourly_settlement"
QUARANTINE_TABLE = "quarantine"
SEEN_ACTIONS_TABLE = "seen_actions"
PAYMENTS_TABLE = "payments"
_HOUR_KEY = ("hour_start", "currency_symbol")
_HOUR_AMOUNTS = ("capture_amount", "refund_amount", "net_amount")


def start_hourly_settlement(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep capture and refund totals per clock hour and currency.

    A row whose cells have all been seen before is a re-export and is ignored; only its digest is
    remembered. A late row counts in its own hour, and one without a readable time is quarantined.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CHECKOUT.cells)), 256))
    rows = read_feed_stream(spark, CHECKOUT, inbox).withColumns(
        {"digest": digest, PERIOD_COLUMN: to_period(parse_timestamp("action_date_utc"))}
    )
    return start_merge_query(rows, output, _merge_hourly_settlement, every)


def start_payment_recon(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep each payment's captured and refunded amounts current, in whatever order actions come."""
    money_in, money_out, _ = signed_totals("settlement_amount")
    captured = F.col("capture_amount") > 0
    refunded = F.col("refund_amount") > 0
    state = (
        F.when(captured & refunded, "captured_and_refunded")
        .when(captured, "captured")
        .when(refunded, "refunded")
        .otherwise("unsettled")
    )
    key = recon_key(*PAYMENT_KEY, format_date(F.max("action_date_utc")))
    payments = (
        gateway_actions(read_feed_stream(spark, CHECKOUT, inbox))
        .groupBy(*PAYMENT_KEY)
        .agg(key.alias("recon_key"), money_in, money_out)
        .withColumn("payment_state", state)
    )
    return start_merge_query(
        payments,
        output,
        lambda _, changed: {PAYMENTS_TABLE: upsert(changed, PAYMENT_KEY)},
        every,
    )


def _merge_hourly_settlement(store: TableStore, batch: DataFrame) -> Changes:
    raw = materialize(
        deduplicate_against_store(store, SEEN_ACTIONS_TABLE, batch, ["digest"]),
        "new-actions",
    )
    capture = is_approved_action(CAPTURE)
    refund = is_approved_action(REFUND)
    additions = (
        gateway_actions(raw)
        .filter((capture | refund) & F.col("action_date_utc").isNotNull())
        .groupBy(
            floor_to_hour("action_date_utc").alias("hour_start"), "currency_symbol"
        )
        .agg(
            F.count("*").alias("action_count"),
            total("amount", capture).alias("capture_amount"),
            total("amount", refund).alias("refund_amount"),
            total("settlement_amount").alias("net_amount"),
        )
    )
    hours = (
        additions.unionByName(store.read_matching(HOURLY_SETTLEMENT_TABLE, additions))
        .groupBy(*_HOUR_KEY)
        .agg(
            F.sum("action_count").alias("action_count"),
            *(total(name).alias(name) for name in _HOUR_AMOUNTS),
        )
    )
    return {
        HOURLY_SETTLEMENT_TABLE: upsert(hours, _HOUR_KEY),
        QUARANTINE_TABLE: append(
            raw.filter(F.col(PERIOD_COLUMN) == UNDATED).drop("digest", PERIOD_COLUMN)
        ),
        SEEN_ACTIONS_TABLE: append(
            raw.select("digest", PERIOD_COLUMN), partition_by=[PERIOD_COLUMN]
        ),
    }
