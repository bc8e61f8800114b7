"""Synthetic test rows, sampled from small value sets so that ties, nulls and duplicates are common."""

import json
import random
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from boardsift.board import DEFAULT_BOARD
from boardsift.schemas import POSTING_FIELDS, TABLE_SCHEMAS
from tests.support import (
    CRITERION,
    DESCRIPTION,
    OTHER_WALL,
    WALL,
    day,
    detail,
    record,
    search,
    make_upload,
    write_tables,
)

KEYWORDS = ["cook", "Cook", "", "é/+ %", "sous cook"]
LINKS = [
    "/cook-00000001",
    "/cook-10000002",
    "/sous-cook-10000002",
    "/Cook-10000003",
    "/cook-login-10000004",
    "/cook",
    "/é/+-%-١٢٣٤٥٦٧٨",
    "/cook-10000005-10000006",
    "/other-10000007",
    "",
]
FIELD_VALUES = {
    "company": [None, "", " \n", "Acme", "acme\t", "Ａcme", "🚀"],
    "job_title": [None, "", "Sous Cook", "c++ c# c++ c#"],
    "level": [None, "", "Director"],
    "industry1": [None, "Food"],
    "industry2": [None, "", "Inns"],
    "descriptions": [
        None,
        "",
        "Cook a.b\n•SQL cook\nSQL cook",
        "EXPERIENCE aab\r\nNoSQL Degree\n",
    ],
    "degree": [None, "", "PHD or Master", "a degree"],
    "experience": [None, "", "100 years 3-100 yrs 2 to 4 YEARS 07+ yr", "120-5 years"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_record() -> dict:
        job_id = pick([None, "1", "01", "10000002", *map(str, range(20, 80))])
        fields = {name: pick(options) for name, options in FIELD_VALUES.items()}
        day_offset = pick([-9, -8, -7, -4, 0, 1, 2, 3, 6, 20, 155, 158, 159])
        return record(
            job_id, day_offset, keyword=pick(KEYWORDS), link=pick(LINKS), **fields
        )

    def random_detail_html() -> str:
        labels = [*DEFAULT_BOARD.criterion_labels, "\n Industries ", "Pay"]
        criteria = (
            pick(["", f"<h3>{pick(labels)}</h3>"])
            + f'<span class="{CRITERION}{pick(["", "", " new"])}">{pick(["", " a ", "b"])}</span>'
            for _ in range(pick([0, 0, 1, 5]))
        )
        blocks = rng.choices(
            ["<br>", "<p>a degree", "<UL><li>experience</UL>", "\n", "<!---->"],
            k=pick([0, 1, 3]),
        )
        return "".join(
            [
                pick(["", "<title></title>", "<title>A hiring B</title>"]),
                pick(["", "<h1>B</h1>"]),
                pick(
                    [
                        "",
                        f'<div class="{DESCRIPTION}{pick(["", " new"])}">{"".join(blocks)}</div>',
                    ]
                ),
                *criteria,
            ]
        )

    def random_capture() -> dict:
        run_date = day(pick([0, 1]))
        # One time range crosses midnight, and the other overlaps the hour skipped by daylight saving.
        start = datetime.combine(run_date, pick([time(23, 50), time(1, 50)]))
        captured_at = start + timedelta(
            minutes=pick([0, 5, 9, 10, 11, 20, 26]), microseconds=pick([0, 0, 999])
        )
        delay = pick(
            [
                timedelta(0),
                timedelta(microseconds=-1500),
                timedelta(hours=6),
                timedelta(days=2),
            ]
        )
        common_fields = {
            "run_date": run_date,
            "keyword": pick([*KEYWORDS, "unlisted"]),
            "captured_at": captured_at,
            "stored_at": captured_at + delay,
            "attempt": pick([-1, 0, 0, 1, 1, 2, 3]),
        }
        if rng.random() < 0.2:
            hrefs = (
                pick(LINKS) + pick(["", "?cook", "?login"])
                for _ in range(pick([0, 3, 6]))
            )
            capture = search(
                *hrefs,
                page_seq=pick([None, 0, 0, 3, 70_000]),
                url=pick("abcd"),
                **common_fields,
            )
        else:
            capture = detail(
                pick(LINKS),
                random_detail_html(),
                kind=pick(["detail"] * 9 + ["Search"]),
                **common_fields,
            )
        return capture | {
            "html": pick([capture["html"]] * 4 + [WALL, WALL, OTHER_WALL, None, ""])
        }

    def random_upload() -> dict:
        records = {
            idx: random_record() for idx in rng.sample(range(12), pick([1, 2, 5]))
        }
        entries = {
            idx: {
                name: row[name] for name in POSTING_FIELDS if row.get(name) is not None
            }
            for idx, row in records.items()
        }
        body = json.dumps(entries, default=str)
        key = f"{pick(['_a', 'a:b/c', ''])}/job-run-{pick([20240309, 20240310, 20240231])}-{pick(KEYWORDS)}.json"
        return make_upload(
            pick([body] * 6 + [body[:-1], "null", "{}", ""]),
            key,
            at=pick([0, 1, 300_000]),
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    return {
        "searches": [{"keyword": keyword, "pages": 0} for keyword in KEYWORDS],
        "watch_terms": [
            {"term": term, "topic": pick(["skill", None])}
            for term in ("", "a.b", "ab", "b\n", "•", "cook")
        ],
        "captures": add_duplicates([random_capture() for _ in range(450)]),
        "past_postings": add_duplicates([random_record() for _ in range(500)]),
        "run_files": [random_upload() for _ in range(80)],
        "sheet_rows": [
            random_record()
            | {"sheet_id": -sheet, "sheet_date": day(sheet % 2), "row_no": row_no}
            for sheet in range(1, 6)
            for row_no in range(60)
        ],
    }


def write_tables_with_edge_cases(
    data_root: Path, output_dir: Path, seed: int = 0
) -> str:
    """Write the input tables (the variant with extra nulls, if present) with edge-case rows appended."""
    source_dir = data_root / ("odd" if (data_root / "odd").exists() else "sf0.01")
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    for name, rows in generate_edge_case_tables(seed).items():
        tables[name] += [
            row | {key: -row[key] for key in ("capture_id", "upload_id") if key in row}
            for row in rows
        ]
    return write_tables(output_dir, **tables)
