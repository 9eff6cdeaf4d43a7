"""Synthetic input tables covering edge cases. All accounts, amounts and malformed lines are fictitious."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.model import FeatureScale, ModelBundle, TreeNode
from ledgersift.schemas import FEATURES, TABLES

LEDGER_SCHEMA = (
    "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string"
)

# The last two keys sort differently by code point than by UTF-16 code unit.
EDGE_CASE_KEYS = [
    "",
    " a1",
    "a1 ",
    "A1",
    "007",
    "7",
    "1e3",
    "it's",
    'say "x", y',
    "null",
    "x" * 339,
    "ａ１",
    "\U0001f4b0",
]
INVALID_TIMES = [
    None,
    "",
    "24:00:00",
    "23:60:00",
    "23:59:60",
    "02:30",
    " 3:15:00",
    "3:15:00\n",
    "3:15:00.5",
    "０３:15:00",
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -250.0, 500_000.0]

EDGE_CASE_TRANSFER_FILES = [
    "from_acct,to_acct,txn_amt,txn_date,txn_time\na1,a2,17.5,3,01:02:03\n\na1,a2,17.5,3,01:02:03\n \n,,,,\n",
    '\ufefftxn_date,memo,txn_time,to_acct,from_acct,txn_amt\r\n17.0,"x, ""y"" \\",9:5:3,"a,3",007,+1.5e3\r\n\r\n4,m',
    '"from_acct","to_acct","txn_amt","txn_date","txn_time"\n'
    '"NA","","1,250.00"," 5 ","n/a"\n"""q"""," a2 ",".75","1.5",x\n',
    "from_acct,to_acct,txn_amt,txn_date,txn_time\na3,a1,inf,2147483648,None\na3,a1,1e999,-2147483648,\na3,a1,1,2,3,4\n"
    "a4,a1,$300,1e2,nan\na4,a1,5d,0x10,N/A\nfrom_acct,to_acct,txn_amt,txn_date,txn_time\na5,a1,7.,５,NULL\n",
    "FROM_ACCT,to_acct,txn_amt,txn_time\na1,a2,1,01:00:00\n",
    "\nfrom_acct,to_acct,txn_amt,txn_date,txn_time\n",
    "from_acct,to_acct,txn_amt,txn_date,txn_time",
    "",
]
EDGE_CASE_ACCOUNT_LIST_FILES = [
    'acct\na1\n\n""\n a3\nNaN\na1,x\n',
    "label,acct\r\n1,007\r\n0\r\n",
    "\ufeff",
    "ACCT\na1\n",
]


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the schema of the input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables and return the directory. Omitted tables are empty, except for one default saved model."""
    tables.setdefault("saved_models", [model_row(make_random_model(trees=4))])
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write tables with nulls, duplicates, ties, boundary values and key skew (one sender has a third of the rows)."""
    rng = random.Random(seed)
    transfers = make_edge_case_transfers(rng)
    accounts = sorted(
        {row[col_idx] for row in transfers for col_idx in (0, 1)} - {None}
    ) + [None, "stranger"]
    core_accounts = [
        acct for acct in accounts if not (acct or "").startswith(("chain", "island"))
    ]
    flagged_accounts = [*rng.choices(core_accounts, k=25), "chain0", None, "stranger"]
    csv_contents = [("transfers", text) for text in EDGE_CASE_TRANSFER_FILES]
    csv_contents += itertools.product(
        ["alerts", "score_list", "other"], EDGE_CASE_ACCOUNT_LIST_FILES
    )
    models = [
        make_random_model(8, model_id=9, seed=seed),
        make_random_model(130, depth=2, model_id=2, seed=seed + 1),
    ]
    return write_tables(
        data_dir,
        transfers=transfers,
        alerts=[
            (acct, rng.choice([None, -1, 20, 30, 31, 61])) for acct in flagged_accounts
        ],
        score_list=[
            (acct,) for acct in [*rng.choices(accounts, k=60), None, None, *["a1"] * 30]
        ],
        csv_files=[
            (file_id, kind, file_id, text)
            for file_id, (kind, text) in enumerate(csv_contents)
        ],
        saved_models=map(model_row, models),
    )


def write_learnable_tables(data_dir: Path, seed: int = 1) -> str:
    """Write edge-case transfers plus senders with two flagged segments, such that no single feature detects both."""
    rng = random.Random(seed)
    transfers = make_edge_case_transfers(rng)
    alerts = [("a1", None), ("a1", 3), (None, 3), ("shop2", 40), (" a1", 50)]
    for i in range(1_200):
        acct = f"customer{i}"
        segment = rng.choices(["usual", "tiny sums", "huge sums"], [88, 6, 6])[0]
        base_amount = {"usual": 5_000, "tiny sums": 50, "huge sums": 50_000}[
            segment
        ] * rng.uniform(0.5, 2)
        for _ in range(rng.randint(2, 6)):
            day = rng.randint(1, 31)
            txn_time = f"{rng.randrange(24)}:30:00"
            amount = round(base_amount * rng.uniform(1, 2), 2)
            transfers.append(
                (acct, f"shop{rng.randrange(15)}", amount, day, txn_time, "LCY", day)
            )
        if segment != "usual" and rng.random() < 0.9:
            alerts.append((acct, rng.randint(10, 50)))
    models = [model_row(make_random_model(8, seed=seed))]
    return write_tables(
        data_dir, transfers=transfers, alerts=alerts, saved_models=models
    )


def make_edge_case_transfers(rng: random.Random) -> list[tuple]:
    """Generate ``transfers`` rows, concentrated in a few days and minutes so windows and runs contain many rows."""
    senders = [f"a{i}" for i in range(60)] + EDGE_CASE_KEYS + [None]
    recipients = senders + [f"shop{i}" for i in range(15)]

    def make_transfer(
        sender: str | None, recipient: str | None, days: Sequence[int | None]
    ) -> tuple:
        day = rng.choice(days)
        typical_amount = rng.choice([rng.randrange(4_000) / 4, 200_000.25, 600_000.0])
        hour = rng.choice([0, 0, 5, 6, 21, 22, 23, 23])
        minute = rng.choice([0, 10, 20, 50, 59])
        txn_time = f"{hour}:{minute}:0{rng.randrange(2)}"
        return (
            sender,
            recipient,
            rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.15 else typical_amount,
            day,
            rng.choice(INVALID_TIMES) if rng.random() < 0.1 else txn_time,
            rng.choice(["LCY", "LCY", " lcy ", "usd", "USD ", "JPY", "", " ", None]),
            min((day or 0) + rng.choice([0, 0, 1, 2, 30]), 61),
        )

    days = [None, -1, 0, 1, 2, 7, 8, 30, 31, 32, 60, 61]
    rows = [
        make_transfer(rng.choice(senders), rng.choice(recipients), days)
        for _ in range(500)
    ]
    rows += [
        make_transfer("payout", rng.choice(recipients), [None, -1, 0, 0, 30])
        for _ in range(320)
    ]
    rows += [make_transfer("recruiter", f"fresh{i}", [40]) for i in range(22)]
    rows += [make_transfer(f"chain{i + 1}", f"chain{i}", days) for i in range(6)]
    rows += [
        make_transfer(*edge, days)
        for edge in (("island1", "island2"), ("island3", "island3"), (None, "island4"))
    ]
    rows += [
        ("blank", None, None, None, None, None, 5),
        make_transfer("shop1", "a1", [61]),
    ]
    return rows + rng.choices(rows, k=40)


def make_random_model(
    trees: int, depth: int = 4, model_id: int = 1, seed: int = 0
) -> ModelBundle:
    """Build a random model with shuffled nodes. No tree splits on ``txn_amt_std``, and the second is a single leaf."""
    rng = random.Random(seed)
    split_features = [name for name in FEATURES if name != "txn_amt_std"]
    nodes: list[TreeNode] = []

    def build_subtree(tree_id: int, node_id: int, remaining_depth: int) -> float:
        if not remaining_depth or (node_id and rng.random() < 0.2):
            value = rng.randrange(-4096, 4096) / 8192
            cover = float(rng.randrange(1, 50))
            nodes.append(
                TreeNode(tree_id, node_id, None, None, None, None, None, value, cover)
            )
            return cover
        left, right = 2 * node_id + 1, 2 * node_id + 2
        cover = build_subtree(tree_id, left, remaining_depth - 1) + build_subtree(
            tree_id, right, remaining_depth - 1
        )
        split_value = rng.randrange(-4, 5) / 4
        nodes.append(
            TreeNode(
                tree_id,
                node_id,
                rng.choice(split_features),
                split_value,
                left,
                right,
                rng.random(),
                None,
                cover,
            )
        )
        return cover

    for tree_id in range(1, trees + 1):
        build_subtree(tree_id, 0, 0 if tree_id == 2 else depth)
    typical_values = (250_000.0, 500_000.0, 250_000.0, 4.0, 0.5, 0.125, 4.0, 4.0)
    scaler = [
        FeatureScale(name, scale, scale, scale)
        for name, scale in zip(FEATURES, typical_values)
    ]
    rng.shuffle(scaler)
    rng.shuffle(nodes)
    return ModelBundle(
        tuple(scaler),
        tuple(nodes),
        base_margin=-0.125,
        threshold=0.55,
        model_id=model_id,
    )


def model_row(bundle: ModelBundle) -> tuple:
    """Convert a model bundle to a row of the ``saved_models`` table."""
    scaler, nodes = (
        [entry._asdict() for entry in entries]
        for entries in (bundle.scaler, bundle.nodes)
    )
    return (
        bundle.model_id,
        datetime(2024, 1, 1, tzinfo=UTC),
        bundle.threshold,
        bundle.base_margin,
        scaler,
        nodes,
    )
