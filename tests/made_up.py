"""Small synthetic test tables with deliberately corrupted names, dates and scores."""

import csv
import io
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from matchform.boosting.forest import Forest
from matchform.sources.tables import SCHEMAS

CLUBS = ["Ash", "Birch", "Cedar", "Örn", "𠮷 Town", "Ａ Town", 'The "Herons", Upper']
# "A|B" vs "C" and "A" vs "B|C" are distinct matches whose match keys collide.
EDGE_CASE_NAMES = [
    " Ash",
    "Ash ",
    "ash",
    "Brich",
    "O\u0308rn",
    "",
    "A|B",
    "C",
    "A",
    "B|C",
    None,
]
HOT_TEAM = "Guests"
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "TBC",
        "31/02/2021",
        "04/13/2021",
        " 1/1/2021",
        "1/1/2021\n",
        "1/1/202",
    ),
    *(
        "٣/٤/٢٠٢١",
        "31/12/1677",
        "1/1/1678",
        "2261-12-31",
        "2262-1-1",
        "1/1/69",
        "1/1/68",
    ),
]
EDGE_CASE_GOALS = [None, -1, 40, 2**31 - 1, -(2**31)]
_FIRST_DAY = date(2021, 6, 1)
_DAYS = [
    _FIRST_DAY + timedelta(130 * i + offset)
    for i in range(11)
    for offset in (0, 1, 14, 15)
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, edge_case_rate: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _random_match(rng: random.Random) -> tuple:
    day = rng.choice(_DAYS)
    if rng.random() < 0.1:
        return _DAYS[20], "Ash", HOT_TEAM
    if rng.random() < 0.04:
        return (rng.choice(_DAYS[:3]), *rng.choice([("A|B", "C"), ("A", "B|C")]))
    away = HOT_TEAM if rng.random() < 0.3 else rng.choice(CLUBS)
    return day, rng.choice(CLUBS), away


def _random_line(rng: random.Random) -> dict:
    day, home, away = _random_match(rng)
    date_strings = [
        f"{day:%d/%m/%Y}",
        f"{day.day}/{day.month}/{day:%y}",
        f"{day:%Y-%m}-{day.day}",
    ]
    fthg, ftag = rng.randrange(4), rng.randrange(3)
    edge_case_odds = [None, 0.0, 1.0, float("inf"), float("nan")]
    return {
        "match_date": _maybe_edge_case(rng, rng.choice(date_strings), EDGE_CASE_DATES),
        "home_team": _maybe_edge_case(rng, home, EDGE_CASE_NAMES),
        "away_team": _maybe_edge_case(rng, away, EDGE_CASE_NAMES),
        "fthg": _maybe_edge_case(rng, fthg, EDGE_CASE_GOALS, 0.04),
        "ftag": _maybe_edge_case(rng, ftag, EDGE_CASE_GOALS, 0.04),
        "ftr": _maybe_edge_case(
            rng, "DHA"[(fthg > ftag) - (fthg < ftag)], [None, "h", "", "A"]
        ),
        "competition": _maybe_edge_case(
            rng, rng.choice(["North", "South", "FRIENDLY"]), [None, ""]
        ),
        "season": _maybe_edge_case(rng, str(day.year), [None, ""]),
        "source_file": "Train1.csv",
        **{
            f"odds_{outcome}": _maybe_edge_case(
                rng, rng.choice([2.0, 2.5, 4.0]), edge_case_odds
            )
            for outcome in "hda"
        },
    }


def _with_ids(rng: random.Random, id_column: str, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-(2**61), 2**61), len(rows))
    return [{id_column: row_id, **row} for row_id, row in zip(ids, rows)]


def _random_message(rng: random.Random) -> dict:
    sent_at = datetime(2024, 10, 26, 22) + timedelta(minutes=30 * rng.randrange(12))
    delay = timedelta(seconds=rng.choice([-2.5, 0.25, 3600, 3600.000001, 1e6]))
    kind = _maybe_edge_case(rng, "result", ["void", "void", "halftime", None], 0.3)
    return {
        **_random_line(rng),
        "sent_at": sent_at,
        "received_at": sent_at + delay,
        "kind": kind,
    }


def _random_forecast(rng: random.Random) -> dict:
    day, home, away = _random_match(rng)
    lead_time = timedelta(hours=rng.choice([-1, 0, 1, 1, 30, 50]))
    return {
        "issued_at": datetime.combine(day, time()) - lead_time,
        "model_name": rng.choice(["short", "long", ""]),
        **{"match_day": day, "home_team": home, "away_team": away},
        **{
            f"prob_{outcome}": rng.choice([0.0, 0.2, 0.3, 0.3, 0.4, 0.7, 1.0])
            for outcome in "hda"
        },
    }


def make_random_forest(
    rng: random.Random, num_rounds: int, num_features: int, depth: int = 4
) -> Forest:
    """Build random unbalanced trees. Some are a single leaf, and some have a separate branch for nulls."""

    def build_subtree(nodes: list, remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf": rng.uniform(-0.3, 0.3)})
        if remaining_depth and rng.random() < 0.85:
            left_child = build_subtree(nodes, remaining_depth - 1)
            right_child = build_subtree(nodes, remaining_depth - 1)
            null_child = (
                build_subtree(nodes, remaining_depth - 1)
                if rng.random() < 0.3
                else rng.choice([left_child, right_child])
            )
            nodes[node_index] = {
                "feature": rng.randrange(num_features),
                "threshold": rng.choice([0.0, 0.4, 1.0, 1.2, 1.5, 2.0]),
                **{
                    "if_less": left_child,
                    "if_not_less": right_child,
                    "if_null": null_child,
                },
            }
        return node_index

    trees = [[] for _ in range(3 * num_rounds)]
    for nodes in trees:
        build_subtree(nodes, depth)
    return Forest.from_nodes(trees)


def _as_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the input table ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[t]) for column, t in columns)
    )
