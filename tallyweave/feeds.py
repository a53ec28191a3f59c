"""Feed definitions and export file layouts for the four reconciled source systems."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Feed:
    """File layout of one source system's export.

    Attributes:
        name: Short name, as used in the ``feed`` column of input files.
        headers: Mapping of required file headers to column names.
        sheet: Name or index of the workbook sheet; ``None`` for tab-separated text.
        header_row: 1-based row number of the sheet's header.
        no_break_headers: Whether headers may contain non-breaking spaces.
        iso_times: Columns that contain ISO timestamps.
        details: Columns that are not required for presence matching.
    """

    name: str
    headers: Mapping[str, str]
    sheet: str | int | None = None
    header_row: int = 1
    no_break_headers: bool = False
    iso_times: tuple[str, ...] = ()
    details: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """Name of the feed's raw table."""
        return f"{self.name}_raw"

    @property
    def cells(self) -> list[str]:
        """Names of the exported columns, in the export's usual order."""
        return list(self.headers.values())


# Headers, sheet names and header rows as exported by the four source systems.
GL = Feed(
    name="gl",
    headers={
        "Account": "account",
        "Description": "description",
        "Invoice Description": "invoice_description",
        "Debit": "debit",
        "Credit": "credit",
        "GL Date": "gl_date",
        "Source.": "journal_source",
    },
    sheet=0,
    header_row=24,
    no_break_headers=True,
    iso_times=("gl_date",),
    details=("journal_source",),
)
CHECKOUT = Feed(
    name="checkout",
    headers={
        "Action ID": "action_id",
        "Payment ID": "payment_id",
        "Reference": "reference",
        "Action Type": "action_type",
        "Response Description": "response_description",
        "Payment Method Name": "payment_method_name",
        "Currency Symbol": "currency_symbol",
        "Amount": "amount",
        "Action Date UTC": "action_date_utc",
    },
    sheet="in",
    iso_times=("action_date_utc",),
    details=("action_id", "payment_method_name", "currency_symbol"),
)
TXN = Feed(
    name="txn",
    headers={
        "ContractNumber": "contract_number",
        "RRNAuth": "rrn_auth",
        "RRNCapt": "rrn_capt",
        "WAY4Ref": "way4_ref",
        "IsWAY4Posted": "is_way4_posted",
        "Payment Type": "payment_type",
        "Amount": "amount",
        "Created": "created",
    },
    sheet="CKO Transactions",
    iso_times=("created",),
    details=("rrn_auth", "is_way4_posted", "payment_type"),
)
CMS = Feed(
    name="cms",
    headers={
        "TARGET_NUMBER": "target_number",
        "SETTL_AMOUNT": "settl_amount",
        "TRANS_DATE": "trans_date",
        "TRANS_TYPE": "trans_type",
    },
)
FEEDS = (GL, CHECKOUT, TXN, CMS)


class FeedExports(NamedTuple):
    """One raw DataFrame per feed, in the order of ``FEEDS``."""

    gl: DataFrame
    checkout: DataFrame
    txn: DataFrame
    cms: DataFrame


class FeedPaths(NamedTuple):
    """One path per feed, in the order of ``FEEDS``."""

    gl: str
    checkout: str
    txn: str
    cms: str
