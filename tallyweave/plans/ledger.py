"""The common ledger: a union of all four sources with a shared schema and match key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyweave.feeds import FeedExports
from tallyweave.functions.labels import map_labels
from tallyweave.functions.money import NET_MONEY_TYPE, or_zero, to_amount
from tallyweave.functions.text import or_empty, strip_text
from tallyweave.operators.rows import union_all
from tallyweave.plans.checkout import clean_checkout, gateway_actions
from tallyweave.plans.cms import clean_cms
from tallyweave.plans.gl import clean_gl
from tallyweave.plans.transactions import clean_transactions


class Source(NamedTuple):
    """A source's report labels and the mapping from its cleaned columns to the ledger schema."""

    report_name: str
    group: str
    reference: str
    date: str
    amount: str

    @property
    def slug(self) -> str:
        """The lowercase source identifier used in column names."""
        return self.group.lower()

    @property
    def flag_column(self) -> str:
        """The name of the 0/1 column indicating whether a key is present in this source."""
        return f"in_{self.slug}"

    @property
    def amount_column(self) -> str:
        """The name of the column containing this source's total amount per key or day."""
        return f"{self.slug}_amount"

    def owns_row(self) -> Column:
        """Return a predicate matching ledger rows from this source."""
        return F.col("report_group") == self.group


# Sources with their report labels, in the order used by match status descriptions.
GL_SOURCE = Source("GL / Account", "GL", "reference", "transaction_date", "amount")
CHECKOUT_SOURCE = Source(
    "Checkout", "Checkout", "reference", "action_date", "settlement_amount"
)
TXN_SOURCE = Source(
    "CKO Transaction", "Transactions", "contract_number", "created_date", "amount"
)
CMS_SOURCE = Source(
    "CMS Posted", "CMS", "target_number", "transaction_date", "settl_amount"
)
SOURCES = (GL_SOURCE, CHECKOUT_SOURCE, TXN_SOURCE, CMS_SOURCE)

_PASSTHROUGH_COLUMNS = ("row_id", "exported_at", "recon_key")


def to_ledger_schema(
    cleaned: DataFrame, source: Source, also: Sequence[str] = ()
) -> DataFrame:
    """Map a cleaned table to the ledger schema, keeping any identifier and ``also`` columns."""
    is_decimal = isinstance(cleaned.schema[source.amount].dataType, DecimalType)
    amount = (or_zero if is_decimal else to_amount)(source.amount)
    return cleaned.select(
        *(name for name in (*_PASSTHROUGH_COLUMNS, *also) if name in cleaned.columns),
        F.lit(source.report_name).alias("report_name"),
        F.col(source.reference).alias("reference"),
        F.col(source.date).alias("transaction_date"),
        amount.cast(NET_MONEY_TYPE).alias("amount"),
    )


def union_sources(*ledgers: DataFrame) -> DataFrame:
    """Union sources that conform to the ledger schema, without deduplicating."""
    return union_all(ledgers)


def with_match_key(
    ledger: DataFrame, sources: Sequence[Source] = SOURCES, trim: bool = True
) -> DataFrame:
    """Add ``report_group`` and the ``match_key`` used to match rows across sources."""
    group_by_report_name = {source.report_name: source.group for source in sources}
    match_key = strip_text("reference") if trim else or_empty("reference")
    return ledger.withColumns(
        {
            "report_group": map_labels("report_name", group_by_report_name),
            "match_key": match_key,
        }
    )


def build_ledger(
    tables: Sequence[DataFrame],
    sources: Sequence[Source] = SOURCES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build the ledger from one cleaned table per source. References must already be trimmed."""
    conformed = [
        to_ledger_schema(*pair, also) for pair in zip(tables, sources, strict=True)
    ]
    return with_match_key(union_sources(*conformed), sources, trim=False)


def common_ledger(exports: FeedExports) -> DataFrame:
    """Union all four cleaned sources, with per-source recon keys and a cross-source match key."""
    return _build_ledger_with_actions(exports, clean_checkout(exports.checkout))


def ledger_entries(exports: FeedExports) -> DataFrame:
    """Build ``common_ledger`` without ``recon_key`` to avoid shuffling the gateway rows."""
    return _build_ledger_with_actions(exports, gateway_actions(exports.checkout)).drop(
        "recon_key"
    )


def _build_ledger_with_actions(exports: FeedExports, actions: DataFrame) -> DataFrame:
    return build_ledger(
        [
            clean_gl(exports.gl),
            actions,
            clean_transactions(exports.txn),
            clean_cms(exports.cms),
        ]
    )
