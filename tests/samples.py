"""Small test datasets. All users, payments and files are synthetic, and the invalid values are intentional."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.schema import TABLE_SCHEMAS

NAN = float("nan")
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

# a: file order differs from date order, and the last amount is null. b: registered after the cutoff, and paid exactly
# 30 days before it. c: only in the labels table. d: invalid dates, a duplicate payment, two logs on one day. z: no label.
FOUR_USER_CSVS = {
    "churn_labels": "msno,is_churn\na,0\nb,1\nc,1\nd,0\n",
    "members": """msno,city,bd,gender,registered_via,registration_init_time
a,1,28,male,7,20160228
b,5,-3,,9,20170310
d,13,101,female,3,20170231
z,1,100,male,7,20150101
""",
    "payments": """seq,msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,is_auto_renew,\
transaction_date,membership_expire_date,is_cancel
1,a,41,30,149,149,1,20170228,20170330,0
2,a,41,90,400,,0,20161201,20170301,1
3,a,41,30,149,149,1,20170301,20170401,0
4,b,38,30,99,129,0,20170129,20170228,0
5,d,40,30,149,100,1,20170130,20170301,0
6,d,40,30,149,100,1,20170130,20170301,0
7,d,40,7,0,0,0,20170231,20170310,0
8,z,41,30,149,149,1,20170101,20170131,0
""",
    "user_logs": """msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs
a,20170301,1,0,0,0,1,2,100
a,20170310,0,1,0,0,3,4,200
a,20170311,0,0,1,0,1,2,300
a,20170324,0,0,0,,2,2,400
b,20170323,0,0,0,0,0,0,0
d,20170301,0,0,0,0,0,0,0
d,20170331,1,0,0,0,3,4,600
d,20170331,0,0,0,0,4,4,300
z,20170331,1,1,1,1,1,5,50
""",
}

TEN_SCORE_ROWS = [
    ("m", f"u{index}", label, score)
    for index, (label, score) in enumerate(
        [
            (1, 0.9),
            (0, 0.8),
            (1, 0.8),
            (1, 0.5),
            (0, 0.5),
            (0, 0.4),
            (0, 0.3),
            (1, 0.2),
            (0, 0.1),
            (0, 0.1),
        ]
    )
]

EDGE_CASE_STRINGS = [
    " padded ",
    "comma, inside",
    'a "quote"',
    '"',
    "back\\slash\\",
    "line\nbreak",
    "windows\r\nbreak",
    "return\ronly",
    "#hash",
    "null",
    "msno",
    "\t",
    "é",
    "e\u0301",
    "～",
    "\U0001f3b5",
    "long" * 2_000,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for a few dozen users, covering the edge cases that the table schemas allow."""
    rng = random.Random(seed)
    users = [f"user{index}" for index in range(40)] + [
        "USER1",
        "user1 ",
        *EDGE_CASE_STRINGS,
    ]
    labels = [(user, int(rng.random() < 0.3)) for user in users[5:]]
    invalid_dates = [
        None,
        0,
        -1,
        170301,
        20170229,
        20171301,
        20170100,
        201703011,
        INT_MAX,
        INT_MIN,
    ]
    outlier_dates = [19691231, 19700101, 20160229, 20361130]

    def weighted_choice(common: Sequence, rare: Sequence):
        return rng.choice(rare if rng.random() < 0.2 else common)

    def random_key():
        return (
            "user7"
            if rng.random() < 1 / 3
            else weighted_choice(users[:30] + users[40:], [None, "", "stranger"])
        )

    def random_date(months: Sequence[int]):
        return weighted_choice(
            [month * 100 + rng.randint(1, 28) for month in months],
            invalid_dates + outlier_dates + [20170228],
        )

    def random_int(common: Sequence[int]):
        return weighted_choice(common, [None, None, 0, -5, 40_000, INT_MAX, INT_MIN])

    def random_play_count():
        return weighted_choice(range(30), [None, None, None, 0, INT_MAX])

    def random_flag():
        return weighted_choice([0, 0, 1], [None])

    ages = [0, 17, 18, 100, 101]
    genders = [None, "", "male", "unknown", *EDGE_CASE_STRINGS]
    members = [
        (
            user,
            random_int([1, 2]),
            random_int(ages),
            rng.choice(genders),
            random_int([3, 7]),
            random_date([201201, 201703]),
        )
        for user in users[:-4]
    ]
    payments = [
        (
            random_key(),
            random_int([41]),
            random_int([7, 30, 90]),
            random_int([99, 149]),
            random_int([0, 99, 149]),
            random_flag(),
        )
        + (
            random_date([201610, 201612, 201701, 201702, 201703]),
            random_date([201703]),
            random_flag(),
        )
        for _ in range(250)
    ]
    payments += [
        *payments[:20],
        ("user31", *[None] * 5, 20170101, None, None),
        ("user32", 1, 30, 9, 9, 1, 0, 0, 1),
    ]
    seqs = rng.sample(range(-(2**40), 2**40), len(payments))
    logs = [
        (
            random_key(),
            random_date([201702, 201703, 201703]),
            *[random_play_count() for _ in range(6)],
        )
        + (
            weighted_choice(
                [rng.randrange(90_000_000) / 1_024], [None, NAN, 0.0, -12.5, 2.0**40]
            ),
        )
        for _ in range(600)
    ]
    logs += (
        logs[:25]
        + [("user33", 20170305, 1, 1, 1, 1, 1, 1, 86_399.875)] * 3
        + [("user34", *[None] * 8)] * 2
    )
    scores = [
        ("champion", user, label, rng.choice([rng.random(), 0.5, 0.3000001, 0.3]))
        for user, label in labels
    ]
    scores += [("legacy", user, label, 0.25) for user, label in labels[:21]]
    scores += [("no churners, é", user, 0, rng.random()) for user in users[:11]]
    scores += [("Champion", "user7", 1, 1.0)]
    return {
        "churn_labels": labels,
        "members": members,
        "payments": [
            (seq, *payment) for seq, payment in zip(seqs, payments, strict=True)
        ],
        "user_logs": logs,
        "model_scores": scores,
    }


def _build_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is either an input table name or a DDL string."""
    struct_type = (
        TABLE_SCHEMAS[schema] if schema in TABLE_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_build_arrow_table(rows, struct_type), struct_type)


def write_rows(path: Path, rows: Iterable[Sequence], table_name: str) -> None:
    """Write rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def write_parquet_tables(
    directory: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write each table as a Parquet file in ``directory`` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(directory / f"{table_name}.parquet", rows, table_name)
    return str(directory)


def write_csv_files(directory: Path, contents: Mapping[str, str]) -> str:
    """Write each string verbatim to a CSV file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)
