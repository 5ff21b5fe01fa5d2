"""Generate a small league dataset with frequent and varied data quality issues.

All data is synthetic, including the deliberately malformed JSON.
"""

import copy
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from hooplake.schemas import PERCENTAGES, SUMMED_STATS, VALUE_COLUMNS
from tests.samples import (
    day,
    listing,
    midnight,
    make_page_body,
    request_log,
    make_snapshot,
    stat,
)

TEAM_NAMES = {
    1: ["Quorvane Wayfarers"],
    2: ["Lakeside Owls", "Lakeside Herons"],
    9: ["Lakeside Herons", "League Overall"],
    10: ["Hill|2023", "2023"],
    11: ["Hill", "Ｗide"],
    5_000_000_000: ["😀 Smilers", "quorvane wayfarers "],
}
LAST_NAMES = [
    "Oskelde",
    "Oskelde",
    "Zed",
    "placeholder",
    "",
    "O'Neil|x",
    "é",
    "é",
    "😀",
    "Ｗ",
    None,
]
LOAD_TIMESTAMPS = [
    datetime(2023, 11, 5, 7, 45),
    datetime(2023, 11, 5, 8, 15),
    datetime(2023, 11, 30, 23, 59, 59, 999_999),
    datetime(2023, 12, 1),
    datetime(2023, 12, 17, 5, 9, 30, 575_130),
]
RAW_MINUTES = [
    "07",
    " 7 ",
    "12.7",
    "34:12",
    "",
    "DNP",
    None,
    "-3",
    "+4",
    ".5",
    "1e1",
    "7\n",
    "99999999999",
    "٣",
]
RAW_PERCENTAGES = [0.285, 0.005, 999.995, 9999.0, -0.001, 1e-7, None]
MALFORMED_ARRAYS = [
    "",
    "[",
    '[{"id": 1},',
    '{"id": 1}',
    '[{"id": 1}] x',
    '[{"id": 1}][]',
    "[{'id': 1}]",
    "null",
]
NON_OBJECT_ARRAYS = ["[1]", "[null]", '["{}"]', '[{"id": 1}, 2]', '[[{"id": 1}]]']
MALFORMED_PAGES = [
    None,
    "",
    "<html>",
    '{"data": [{"id": 1}]',
    '{"data": {}}',
    '{"data": null}',
    '[{"data": []}]',
    '{"data": []}}',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    current_season_records = [
        record for record in records if record["game"]["season"] == 2023
    ]
    return {
        "stat_history": _generate_history(rng, records),
        "stat_records": [
            row
            for n in (1, 2, 4, 7)
            for row in make_snapshot(n, *_generate_daily_stats(rng, records, n))
        ],
        "player_records": [
            row
            for n in (1, 2, 3, 4, 7)
            for row in make_snapshot(n, *_generate_daily_players(rng, n))
        ],
        "landing_files": _generate_files(rng, current_season_records),
        "api_pages": _generate_pages(rng, current_season_records),
    }


def _generate_records(rng: random.Random) -> list[dict]:
    teams, records = list(TEAM_NAMES), []
    for game in range(1, 81):
        home, visitor = rng.sample(teams, 2) if game % 3 else (1, rng.choice(teams[1:]))
        season = (2020, 2022, 2023, 2023)[game % 4]
        game_info = {
            "id": game,
            "season": season,
            "date": f"{season}-11-{rng.randint(1, 9):02}"
            + rng.choice(["", "T00:00:00.000Z"]),
            "postseason": game % 7 == 0,
            "status": "Final",
            "home_team_id": home,
            "home_team_score": rng.randint(20, 32),
            "visitor_team_id": visitor,
            "visitor_team_score": rng.randint(20, 30),
        }
        for team in (home, visitor):
            for player in range(3 * teams.index(team), 3 * teams.index(team) + 3):
                shots = {
                    "fgm": rng.randint(2, 9),
                    "ftm": rng.randint(0, 5),
                    "fg3a": rng.randint(2, 7),
                }
                record = stat(
                    len(records) + 1,
                    player,
                    **shots,
                    pts=2 * shots["fgm"] + 2 + shots["ftm"],
                )
                record |= {
                    name: rng.randint(0, 6)
                    for name in ("ast", "blk", "stl", "turnover", "dreb")
                }
                record |= {
                    "reb": record["dreb"] + 1,
                    "min": str(rng.randint(0, 35)),
                    "fg_pct": 0.5,
                    "game": game_info,
                }
                record["player"] |= {
                    "first_name": "Tavrin" if player < 2 else None,
                    "last_name": LAST_NAMES[player % 11],
                }
                record["team"] = {
                    "id": team,
                    "full_name": TEAM_NAMES[team][0],
                    "conference": [None, "", "  ", "East"][team % 4],
                    "division": [None, "North", "South"][team % 3],
                }
                records.append(record)
    return records


def _generate_history(rng: random.Random, records: list[dict]) -> list[dict]:
    rows_by_id_and_load = {}
    for record in records:
        flattened = {
            f"{entity}_{name}": value
            for entity in ("game", "player", "team")
            for name, value in record[entity].items()
        }
        flattened |= record | {"min": int(record["min"]), "fg_pct": Decimal("0.50")}
        flattened["team_full_name_current"] = flattened["team_full_name"]
        for load_timestamp in rng.sample(LOAD_TIMESTAMPS, rng.choice([1, 1, 2, 3])):
            row = {name: flattened.get(name) for name in VALUE_COLUMNS} | {
                "ingestion_date": load_timestamp
            }
            while rng.random() < 0.4:
                row |= _pick_edge_case_overrides(rng, record["team"]["id"])
            row |= {
                name: str(row[name])
                for name in VALUE_COLUMNS
                if name.endswith("id") and row[name] is not None
            }
            rows_by_id_and_load[row["id"], load_timestamp] = row
            if rng.random() < 0.05:
                conflicting_row = row | {
                    "id": rng.choice([None, str(rng.randint(1000, 1100))]),
                    "pts": 1,
                }
                rows_by_id_and_load[conflicting_row["id"], load_timestamp] = (
                    conflicting_row
                )
    rows = list(rows_by_id_and_load.values())
    rng.shuffle(rows)
    return rows


def _pick_edge_case_overrides(rng: random.Random, team: int) -> dict:
    nullable_columns = [name for name in VALUE_COLUMNS if name != "player_id"]
    return rng.choice(
        [
            {rng.choice(nullable_columns): None},
            {rng.choice(["game_id", "game_season", "team_id", "team_full_name"]): None},
            dict.fromkeys(SUMMED_STATS),
            {rng.choice(SUMMED_STATS): rng.choice([-1, 0, 40])},
            {"fta": 2**31 - 1, "ftm": 2**31 - 1, "game_season": None},
            {"team_full_name": rng.choice(TEAM_NAMES[team])},
            {"team_full_name_current": rng.choice(TEAM_NAMES[team])},
            {"game_status": rng.choice(["Halftime", "final"])},
            {"game_home_team_score": rng.randint(20, 32)},
            {"game_visitor_team_id": team},
            {
                "game_date": rng.choice(
                    ["2023-02-30", "2023-1-5", "soon", "", "2024-06-01"]
                )
            },
        ]
    )


def _generate_daily_stats(
    rng: random.Random, records: list[dict], day_number: int
) -> list[dict]:
    """Generate one day's stat records. Day 2 also includes older seasons and conflicting records for the same ID."""
    daily_records = []
    for original in records:
        if rng.random() < 0.15 or (
            original["game"]["season"] != 2023 and day_number != 2
        ):
            continue
        record = copy.deepcopy(original)
        if rng.random() < 0.3:
            record |= rng.choice(
                [
                    {"min": rng.choice(RAW_MINUTES)},
                    {rng.choice(PERCENTAGES): rng.choice(RAW_PERCENTAGES)},
                    {"ast": 3, "blk": None},
                    {"ast": None, "blk": 3},
                    {"pts": 2**31},
                    {rng.choice(["game", "player", "team"]): rng.choice([None, {}])},
                ]
            )
        daily_records += [record] * rng.choice([1, 1, 1, 2, 3])
        if day_number == 2 and rng.random() < 0.05:
            daily_records.append(record | rng.choice([{"id": None}, {"stl": 9}]))
    return daily_records + [records[2] | {"id": None}] * (day_number == 4)


def _generate_daily_players(rng: random.Random, day_number: int) -> list[dict]:
    teams = list(TEAM_NAMES)
    daily_records = [listing(None)]
    for player in range(20):
        for _ in range(rng.choice([0, *[1] * 8, 2 if day_number == 2 else 1])):
            team = (
                teams[player // 3 % 6]
                if rng.random() < 0.9
                else rng.choice([None, *teams])
            )
            record = {"id": player, "last_name": LAST_NAMES[player % 11]}
            daily_records += [
                record
                | {"team": team and {"id": team, "full_name": TEAM_NAMES[team][0]}}
            ] * rng.randint(1, 2)
    return daily_records


def _add_schema_drift(rng: random.Random, records: list[dict]) -> list[dict]:
    schema_changes = [
        {"min": 12},
        {"extra": {"a.b": {"deep": [1], "none": {}}, "": True}},
        {"ID": 5},
        {"pts": "many"},
    ]
    unique_records = [record for record in records if records.count(record) == 1]
    records_to_modify = [
        record for record in unique_records if record["id"] and record["id"] % 20 == 0
    ]
    return [
        record | rng.choice(schema_changes) if record in records_to_modify else record
        for record in records
    ]


def _generate_files(rng: random.Random, records: list[dict]) -> list[dict]:
    files = {
        "processed/old-season2023.json": (0, json.dumps(records[:2])),
        "lone-season2023.json": (9, json.dumps(records[:2])),
    }
    for n in (1, 2, 4):
        stats = _add_schema_drift(rng, _generate_daily_stats(rng, records, n))
        names = [
            f"a-season2023-{n}.json",
            f"_b season+%41:é[{n}].json.gz",
            f".json-season-{n}",
        ]
        for index, name in enumerate(names):
            files[name] = (
                n,
                json.dumps(
                    stats[index::3], indent=index or None, ensure_ascii=index == 0
                ),
            )
        files[f"a-player-{n}.json"] = (n, json.dumps(_generate_daily_players(rng, n)))
        files[f"A-SEASON2023-{n}.JSON"] = (n, json.dumps(stats[:2]))
        files[f"player-season-{n}.json"] = (n, '[{"id": 777}]')
        files[f"season-notes-{n}.txt"] = (n, "no JSON")
    for name in (
        "/rooted-season.json",
        "key=value/season.json",
        "upload-season.json._COPYING_",
    ):
        files[name] = (9, json.dumps(records[:1]))
    for index, text in enumerate([*MALFORMED_ARRAYS, *NON_OBJECT_ARRAYS, "[]", "[{}]"]):
        files[f"odd{index}-season2023.json"] = (1, text)
    return [
        {
            "file_path": path,
            "modified_at": midnight(n) + timedelta(hours=rng.choice([0, 23])),
            "content": content,
        }
        for path, (n, content) in files.items()
    ]


def _generate_pages(rng: random.Random, records: list[dict]) -> list[dict]:
    requests = []
    for n in (1, 2, 4):
        stats = _add_schema_drift(rng, _generate_daily_stats(rng, records, n))
        pages = [make_page_body(stats[start::3], 3) for start in (0, 0, 1, 2)]
        requests += [
            {"run_date": day(n), "run_no": 2, "page": page, "body": body}
            for page, body in enumerate(pages)
        ]
        requests.append(
            {"run_date": day(n), "body": make_page_body([stat(1, pts=99)], 3)}
        )
        requests.append(
            {"run_date": day(n), "page": 2, "http_status": 429, "body": pages[2]}
        )
        requests.append(
            {
                "run_date": day(n),
                "endpoint": "players",
                "season": None,
                "body": make_page_body(_generate_daily_players(rng, n)),
            }
        )
    edge_case_pages = [
        make_page_body([], total) for total in (0, -1, 5, "2", 2.5, None)
    ] + ['{"data": [null, 5, "a\\nb", [1], {}]}']
    for body in 5 * [*MALFORMED_PAGES, *edge_case_pages]:
        requests.append(
            {
                "feed": rng.choice(['b"e}/ta', "", "Alpha"]),
                "endpoint": rng.choice(["stats", "players", "teams"]),
                "season": rng.choice([None, 2023]),
                "run_no": rng.randint(1, 2),
                "page": rng.randint(0, 3),
                "http_status": rng.choice([200, 200, 200, 399, 400, None]),
                "requested_at": datetime(2024, 4, 7, 3, 15, rng.randint(0, 59)),
                "body": body,
            }
        )
    return request_log(*requests)
