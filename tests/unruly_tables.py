"""Synthetic test tables covering the edge cases that the schemas allow.

Every fact table is skewed: one dealer has over a third of the rows, mostly exact duplicates of a single row.
Nulls are frequent, IDs are not unique, and dates and amounts include boundary values for every cutoff and threshold.
"""

import random
import zipfile
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.periods import midnight
from forecourt.schemas import DECLARED_TABLES, LANDING_COLUMNS, stored_columns
from forecourt.sources.tables import LANDING_HISTORY, LANDING_TABLE
from tests.support import make_zip

HOT_DEALER = 1
NUM_DEALERS = 120

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# Reporting cutoffs, month ends, and two daylight saving time transitions in the test session's time zone.
EDGE_DAYS = [
    date.fromisoformat(day)
    for day in "2023-09-03 2023-12-15 2024-01-01 2024-01-30 2024-02-29 2024-03-15 2024-04-07 2024-04-15 "
    "2024-05-15 2024-05-31 2024-06-15".split()
]
AMOUNTS = [
    -20.5,
    0.0,
    0.1,
    0.2,
    269.99,
    270.0,
    324.99,
    325.0,
    349.99,
    350.0,
    499.99,
    500.0,
    1234.56,
]
REALM_NAMES = ["bikes", "campers", "trucks", "machines", "boats"]

_BILLING_HEADER = (
    "invoice_no,dealer_id,invoice_amount,invoice_date,payment_due_date,payment_date\n"
)


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_dealer_id():
        return maybe_null(
            HOT_DEALER if rng.random() < 0.2 else rng.randrange(NUM_DEALERS + 10)
        )

    def random_date():
        if rng.random() < 0.5:
            return rng.choice(EDGE_DAYS) + timedelta(days=rng.choice([-1, 0, 0, 1]))
        return date(2023, 3, 1) + timedelta(days=rng.randrange(520))

    def random_timestamp():
        minutes = rng.choice([0, 0, 30, 60, 90, 720])
        microseconds = rng.choice([0, 0, 1, -1])
        return midnight(random_date()) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def add_audit_timestamps(rows):
        timestamps = [
            datetime(2024, 6, 12) - timedelta(days=days_ago)
            for days_ago in range(0, 400, 5)
        ]
        return [(*row, rng.choice(timestamps), rng.choice(timestamps)) for row in rows]

    def make_fact_rows(base_count, make_values, duplicate_values):
        rows = add_audit_timestamps(
            (rng.randrange(base_count), random_dealer_id(), *make_values())
            for _ in range(base_count)
        )
        rows += rng.sample(rows, base_count // 10) + add_audit_timestamps(
            [(7, HOT_DEALER, *duplicate_values)]
        ) * (base_count // 2)
        rng.shuffle(rows)
        return rows

    def make_invoice_values():
        due_at = random_timestamp()
        paid_at = due_at + timedelta(
            days=rng.choice([-1, 0, 30, 31, 31, 45]),
            microseconds=rng.choice([0, -1, 1]),
        )
        return (
            maybe_null(rng.choice(AMOUNTS)),
            maybe_null(random_date()),
            maybe_null(due_at),
            maybe_null(paid_at),
        )

    def make_hit_values():
        visitor_id = rng.randrange(6)
        ad_id = rng.randrange(1100)
        return (
            maybe_null(random_timestamp()),
            maybe_null(random_date()),
            maybe_null(random_date()),
            maybe_null(visitor_id),
            maybe_null(ad_id),
            maybe_null(random_text()),
        )

    def random_text():
        return rng.choice(["", "NA", "null", " padded ", 'a,"b"\n', "広告 🚚"])

    def choose_parent_id(dealer_id):
        cyclic_parents = {50: 52, 51: 50, 52: 51, 60: 60}
        ids_leading_to_cycle = range(20, 50)
        chain_ids = range(71, 110)
        if dealer_id in cyclic_parents:
            return cyclic_parents[dealer_id]
        if dealer_id in ids_leading_to_cycle or dealer_id in chain_ids:
            return dealer_id + 1 if dealer_id in ids_leading_to_cycle else dealer_id - 1
        return rng.choice([None, None, 999, 70, rng.randrange(NUM_DEALERS)])

    def make_dealer_row(dealer_id):
        realm = (
            "bikes"
            if dealer_id == HOT_DEALER
            else maybe_null(rng.choice([*REALM_NAMES, " Bikes ", "", "trucks\t"]))
        )
        category = maybe_null(
            rng.choice(["gold", "outlet", "OUTLET", "", "café", "cafe\u0301"])
        )
        signup_date = random_date() - timedelta(days=rng.choice([0, 400, 400]))
        return (
            dealer_id,
            maybe_null(random_text()),
            realm,
            category,
            choose_parent_id(dealer_id),
            maybe_null(signup_date),
            rng.choice([None, random_date()]),
        )

    recent_date = date(2024, 4, 1)
    recent_ts = datetime(2024, 4, 1, 12)
    tables = {
        "ads_data": make_fact_rows(
            1000,
            lambda: (
                maybe_null(rng.choice([-1, 0, 1, 5, 6, 250])),
                maybe_null(random_date()),
            ),
            (9, recent_date),
        ),
        "dealer_activity": make_fact_rows(
            1000,
            lambda: (
                maybe_null(rng.choice([0, 60, 2**32])),
                maybe_null(rng.randrange(4)),
                maybe_null(random_date()),
            ),
            (5, 1, recent_date),
        ),
        "billing_data": make_fact_rows(
            1000, make_invoice_values, (300.0, recent_date, recent_ts, None)
        ),
        "omniture_data": make_fact_rows(
            2000, make_hit_values, (recent_ts, recent_date, recent_date, 3, 7, "/")
        ),
        "co_op_data": make_fact_rows(
            400,
            lambda: (
                maybe_null(random_date()),
                maybe_null(rng.choice(AMOUNTS)),
                maybe_null(random_text()),
            ),
            (recent_date, 1.1, ""),
        ),
        "dealer_master": add_audit_timestamps(map(make_dealer_row, range(NUM_DEALERS))),
        "realm_type": add_audit_timestamps(enumerate(REALM_NAMES, start=1)),
        "category": add_audit_timestamps(
            enumerate(["gold", "outlet", "outlet", None, "café"], start=1)
        ),
        "dealer_rep_manager_mapping": add_audit_timestamps(
            (
                random_dealer_id(),
                maybe_null(rng.randrange(5)),
                maybe_null(rng.randrange(4)),
                maybe_null(random_date()),
            )
            for _ in range(300)
        ),
        "rep_master": add_audit_timestamps(enumerate(["Rep", "Rep", None, ""])),
        "manager_master": add_audit_timestamps(enumerate(["North", "South", None])),
        LANDING_TABLE: _build_faulty_deliveries(),
        LANDING_HISTORY: _build_nightly_deliveries(),
    }
    for table_name, rows in tables.items():
        write_table(output_dir, table_name, rows)
    return str(output_dir)


def write_empty_tables(output_dir):
    for table_name in [*DECLARED_TABLES, LANDING_TABLE, LANDING_HISTORY]:
        write_table(output_dir, table_name, [])
    return str(output_dir)


def write_table(output_dir, table_name, rows):
    pq.write_table(arrow_table(table_name, rows), f"{output_dir}/{table_name}.parquet")


def arrow_table(table_name, rows):
    columns = (
        stored_columns(table_name) if table_name in DECLARED_TABLES else LANDING_COLUMNS
    )
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _build_faulty_deliveries():
    """Build landing rows with intentionally malformed or corrupt archives covering every failure mode."""
    invoice_csv = "".join(
        f"{n},{n % 9},{n % 700}.50,2024-06-0{n % 9 + 1},2024-06-20,2024-07-25 08:00:00\n"
        for n in range(1500)
    )
    uncompressed_zip = make_zip(
        ("ads_data.csv", "ad_id\n12345\n"), compression=zipfile.ZIP_STORED
    )
    base_zip = make_zip(
        ("docs/", ""),
        ("docs/readme.txt", "not a table"),
        ("ads_data.CSV", "ad_id\n1\n"),
        (
            "ads_data.csv",
            "\ufeffphoto_count,ad_id,create_date\r\n+07,1,0001-01-01\r\n\r\nNA,2,2024-04-01\r\n3,3,2023-09-03",
        ),
        ("ads_data.csv.csv", "ad_id,dealer_id\n-9223372036854775808,1\n4\n"),
        (
            "billing_data.csv",
            'invoice_amount,invoice_no\n1e2,7\n"2.5",7\n,8\n-3,5000\n',
        ),
        ("billing_data.csv", "dealer_id,invoice_amount\n2,1\n"),
        ("category.csv", "id,name\n"),
        (
            "co_op_data.csv",
            f'id,remark\n1,"a,""b""\r\n\n c"\n2,5" wheel\\\n3,None\n4,"NA"\n5, \n6,a\rb\n7,"{"x," * 30000}"\n',
        ),
    )
    archives_by_key = {
        "a/plain.zip": base_zip,
        "a/plain again é.zip": base_zip,
        "a//bulk.zip": make_zip(
            ("billing_data.csv", _BILLING_HEADER + invoice_csv),
            (
                "billing_data.csv",
                _BILLING_HEADER
                + invoice_csv
                + "1,1,1.,2024-02-30,2024-01-01 24:00:00,\n",
            ),
            (
                "billing_data.csv",
                _BILLING_HEADER + "x,1,1,,,\n" + invoice_csv + '"cut off\n',
            ),
            ("billing_data.csv", (_BILLING_HEADER + invoice_csv).encode() + b"\xff\n"),
        ),
        "b/lookups.zip": make_zip(
            (
                "dealer_master.csv",
                "dealer_id,realm_name\n1,campers\n2,bikes\n2,bikes\n125,trucks\n",
            ),
            ("dealer_master.csv", "realm_name\nmachines\n"),
            ("realm_type.csv", "id,name\n4,trucks\n"),
            ("realm_type.csv", "id\n2\n"),
        ),
        "b/faults.zip": make_zip(
            ("ads_data.csv", ""),
            ("ads_data.csv", "\n\r\n"),
            ("ads_data.csv", "ad_id,ad_id\n1,1\n"),
            ("ads_data.csv", "ad_id,\n1,1\n"),
            ("ads_data.csv", "ad_id,created_at\n1,1\n"),
            ("ads_data.csv", "ad_id\n1\n1,\n"),
            ("ads_data.csv", "AD_ID, dealer_id,photo_count\n1,1,x\n"),
            (
                "ads_data.csv",
                "ad_id,create_date\n9223372036854775808,2024-1-1\n"
                ' 1,0000-01-01\n\u0661,\n"1\n",2024-01-01 00:00:00\n1.0\n',
            ),
            ("always_fails.csv", ""),
        ),
        "c/new.zip": make_zip(
            (
                "leads.csv",
                "id,rate,flag,zone,day,a.b `c`\n001,1,TRUE,7,2024-01-01,x\n2,1e-3,false,Z,2024-01-02,y\nx,,,,,\n",
            ),
            (
                "leads.csv",
                "ID,id,Created_At,huge,fields\n1,2,true,9223372036854775808,3\n",
            ),
            ("leads.csv", "unused\n"),
            ("Leads.csv", "id\n1\n"),
            ("../../leads.csv", "id\n1\n"),
            ("/leads/*.csv", "id\n1\n"),
            (".csv", "id\n1\n"),
            ("only_header.csv", "id,text"),
        ),
        "c/checksum.zip": uncompressed_zip.replace(b"12345", b"12346"),
        "c/cut off.zip": base_zip[: len(base_zip) // 2],
        "c/no entries.zip": make_zip(),
        "c/no bytes.zip": b"",
        "c/UPPER.ZIP": base_zip,
        "c/folder/": b"",
    }
    return [
        (key, datetime(2024, 6, 14, len(key) % 3), content)
        for key, content in archives_by_key.items()
    ]


def _build_nightly_deliveries():
    """Build landing rows for four nightly loads (one empty), plus an archive that misses the final cutoff."""
    invoice_zip = make_zip(
        ("billing_data.csv", "invoice_no,dealer_id,invoice_amount\n9000,125,10\n")
    )
    archives_by_arrival_time = {
        "2024-06-14 23:59:59": [
            make_zip(
                ("leads.csv", "zone,hot\n007,TRUE\n7,true\n"),
                (
                    "dealer_master.csv",
                    "dealer_id,realm_name\n125,bikes\n1,boats\n1,bikes\n",
                ),
            ),
            invoice_zip,
        ],
        "2024-06-15 00:00:00": [
            make_zip(
                ("leads.csv", "zone,cost ${usd}\n1.5,1\n"),
                ("dealer_master.csv", "dealer_id,dealer_name\n125,New\n"),
                ("dealer_master.csv", "dealer_id,realm_name\n125,trucks\n"),
            ),
            b"",
        ],
        "2024-06-17 12:00:00": [
            make_zip(("leads.csv", "hot,zone\nmaybe,A1\n"), ("unused.csv", "id")),
            invoice_zip,
        ],
        "2024-06-18 00:00:00": [invoice_zip],
    }
    return [
        (f"{arrival_time}/_{index}.zip", datetime.fromisoformat(arrival_time), content)
        for arrival_time, archives in archives_by_arrival_time.items()
        for index, content in enumerate(archives)
    ]
