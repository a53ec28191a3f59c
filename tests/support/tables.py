"""Raw table builders for tests. All contracts, payments and malformed values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweave.feeds import CHECKOUT, CMS, FEEDS, GL, TXN

EXPORTED_AT = datetime(2025, 1, 31, 6)
A, B, C, D = (f"401-T-8000000{n}" for n in (1, 2, 3, 4))

_TIME = pa.timestamp("us")
_ID = pa.int64()
_TEXT = pa.string()
FILES_SCHEMA = pa.schema(
    dict(
        file_id=_ID,
        exported_at=_TIME,
        feed=_TEXT,
        file_name=_TEXT,
        file_bytes=pa.binary(),
    )
)
_REVIEWS_SCHEMA = pa.schema(
    dict(
        review_id=_ID,
        opened_at=_TIME,
        gl_row_id=_ID,
        txn_row_id=_ID,
        verdict=pa.int32(),
    )
)


def make_raw_table(feed, rows):
    """Build an Arrow table from row dicts. Row IDs start at 1 and omitted cells are null."""
    schema = pa.schema(
        {"row_id": _ID, "exported_at": _TIME, **dict.fromkeys(feed.cells, _TEXT)}
    )
    records = [
        {"row_id": row_id, "exported_at": EXPORTED_AT, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_files_table(files, first_id=1):
    """Build an Arrow table of export files from (feed, bytes) pairs."""
    rows = [
        dict(
            zip(
                FILES_SCHEMA.names,
                (file_id, EXPORTED_AT, feed, f"file {file_id}", content),
            )
        )
        for file_id, (feed, content) in enumerate(files, start=first_id)
    ]
    return pa.Table.from_pylist(rows, FILES_SCHEMA)


def write_folder(data_dir, files=(), reviews=(), **rows_by_feed):
    """Write Parquet tables to ``data_dir`` and return its path. Rows are passed by feed name."""
    tables = {
        feed.table: make_raw_table(feed, rows_by_feed.get(feed.name, ()))
        for feed in FEEDS
    }
    tables["export_files"] = make_files_table(files)
    tables["match_reviews"] = pa.Table.from_pylist(list(reviews), _REVIEWS_SCHEMA)
    Path(data_dir).mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def write_to_inbox(inbox, table):
    """Atomically add a Parquet file to a stream's input directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / "_draft")
    (inbox / "_draft").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def parse_rows(feed, *lines):
    """Parse semicolon-delimited lines into row dicts, treating empty cells as null."""
    return [
        dict(zip(feed.cells, (cell or None for cell in line.split(";"))))
        for line in lines
    ]


def worked_example():
    """Return a four-payment dataset that is small enough to reconcile by hand."""
    return {
        "gl": parse_rows(
            GL,
            f"1100;{A}::pay;;100;;2024-08-29;TASHEEL",
            f"1100;{A}::again;;999;;2024-08-29;Manual",
            f"1100;{B}::refund;;;40;2024-08-30;Spreadsheet",
            ";;;;;;",
            ";;Total;1099;40;;",
        ),
        "checkout": parse_rows(
            CHECKOUT,
            f"act1;p1;{A};Authorisation;Approved;Card;USD;100;2024-08-29 10:00:00",
            f"act2;p1;{A};Capture;Approved;Card;USD;100;2024-08-30 10:00:00",
            f"act3;p2;{B};Refund;Approved;Card;USD;40;2024-08-31 10:00:00",
            f"act4;p3;{C};Capture;Declined;Wallet;USD;70;2024-08-31 11:00:00",
        ),
        "txn": parse_rows(
            TXN,
            f"{A};001;011;{A};1;Instalment;100;2024-08-29 16:49:28",
            f"{D};001;012;;0;Instalment;25;bad date",
        ),
        "cms": parse_rows(
            CMS, f"{A};1,146.00;23/08/24 2:23;Payment", f"{A};;24/08/24 9:05;Reversal"
        ),
    }


def make_edge_case_rows(seed, size=150):
    """Generate low-cardinality rows so that keys, amounts and timestamps often collide.

    The data is skewed towards one contract and one duplicated row. File order is independent of
    export order, and the timestamps include New York's spring DST gap.
    """
    rng = random.Random(seed)
    contracts = [f"519-K-235668{n}" for n in range(10, 50)]
    blanks = [None, "", " ", "\xa0"]

    def sample_with_noise(*values):
        value = rng.choice(values)
        variants = [
            rng.choice(blanks),
            f"\u2003{value}\t",
            value.lower(),
            f"{value}\u200b",
        ]
        return value if rng.random() < 0.85 else rng.choice(variants)

    def random_contract():
        return sample_with_noise(
            contracts[0], *rng.sample(contracts, 5), "519K2356681", "Straße|1"
        )

    def random_amount():
        edge_cases = [
            None,
            "-",
            "0",
            "1e2",
            "2,480.00",
            " 100.005 ",
            "99.99",
            "100.01",
            "30000",
            "inf",
        ]
        return rng.choice(["100", "100.00", "40", "60", "-40", rng.choice(edge_cases)])

    def random_timestamp():
        days = rng.choice([0, 0, 0, 0, 3, 14, 23, -40, 60])
        seconds = rng.choice([0, 0, 30, 600, 601, 3600])
        return datetime(2025, 3, 9, 2, 10) + timedelta(days, seconds)

    def random_iso_timestamp():
        ts = random_timestamp()
        edge_cases = [
            None,
            "pending",
            "2025-02-30",
            f"{ts:%Y-%m-%d}",
            f"{ts.isoformat()}.25+04:00",
        ]
        return str(ts) if rng.random() < 0.8 else rng.choice(edge_cases)

    def random_day_first_timestamp():
        ts = random_timestamp()
        formatted = f"{ts.day}/{ts:%m/%y} {ts.hour}:{ts.minute}"
        return sample_with_noise(*[formatted] * 10, "31/02/25 1:00", "5/3/95 7:41")

    def random_rrn():
        return sample_with_noise(
            "000000000000", *(f"{rng.randrange(300):012}" for _ in range(3)), "7"
        )

    def make_gl_row():
        memo = rng.choice(["", "::receipt", '::a "b",\\c\r\nd', f"::{contracts[1]}"])
        prefix = rng.choice(["", "", "", "Rev\xa0", "🧾 ", "٥١٩-k-٢ "])
        contract = random_contract()
        footer = rng.choice([None] * 9 + ["Total", "Total "])
        credit = rng.choice([None, None, "0", random_amount()])
        source = sample_with_noise("TASHEEL", "Spreadsheet", "Payables")
        description = contract and prefix + contract + memo
        return [
            sample_with_noise("11", "12"),
            description,
            footer,
            random_amount(),
            credit,
            random_iso_timestamp(),
            source,
        ]

    def make_checkout_row():
        ids = [
            sample_with_noise(f"a{rng.randrange(size)}"),
            sample_with_noise(f"p{rng.randrange(size // 2)}"),
        ]
        action_type = sample_with_noise("Capture", "Capture", "Refund", "Authorisation")
        attributes = [
            sample_with_noise(*["Approved"] * 5, "Declined"),
            sample_with_noise("Card", "محفظة"),
            sample_with_noise("USD"),
        ]
        return [
            *ids,
            random_contract(),
            action_type,
            *attributes,
            random_amount(),
            random_iso_timestamp(),
        ]

    def make_txn_row():
        status = rng.choice(["1", "1", "1", "1.0", "0", None, "2", "Y"])
        txn_type = sample_with_noise("Instalment", "Refund")
        return [
            random_contract(),
            random_rrn(),
            random_rrn(),
            random_contract(),
            status,
            txn_type,
            random_amount(),
            random_iso_timestamp(),
        ]

    def make_cms_row():
        amount = rng.choice([random_amount(), random_amount(), '"1,00.00"\xa0'])
        return [
            random_contract(),
            amount,
            random_day_first_timestamp(),
            sample_with_noise("Payment", "Fee"),
        ]

    rows_by_feed = {}
    for feed, make_row in zip(
        FEEDS, (make_gl_row, make_checkout_row, make_txn_row, make_cms_row)
    ):
        rows = [make_row() for _ in range(size)] + [make_row()] * (size // 8) + [[]]
        row_ids = rng.sample(range(-50, 10 * size), len(rows))
        rows_by_feed[feed.name] = [
            {
                "row_id": row_id,
                "exported_at": datetime(
                    2025, rng.choice([3, 4]), rng.choice([1, 9]), 2, 30
                ),
                **dict(zip(feed.cells, row)),
            }
            for row_id, row in zip(row_ids, rows)
        ]
    return rows_by_feed
