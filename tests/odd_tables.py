"""Generate small input tables with a high share of edge-case values. All data is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from dockledger.functions.periods import MONTH_NAMES
from dockledger.plans.dashboard.jobs import MAIN_SITE
from tests.support import write_tables

EDGE_CASE_DATES = (
    *(
        None,
        "",
        " ",
        "TBD",
        "45570",
        "2024-02-30",
        "0999-01-01",
        "13/1/2024",
        "2024-1-5 24:00",
    ),
    *(
        "1000-01-01",
        "1582-10-10",
        "9999-12-31",
        "\u30002024-2-29\n",
        "2025-12-31T23:30:00-08:00",
    ),
    *(
        "1/2/2025 7:05",
        "01/02/2025",
        "2025-01-02T00:00Z",
        "2025-01-02 10:00:00.5",
        "1/2/2025T7:05",
    ),
)
SITES = (
    *(MAIN_SITE, f" {MAIN_SITE}\xa0", MAIN_SITE.replace("Center", "Centre")),
    *(
        "North",
        "north",
        "NORTH",
        "Nort",
        "Clinic 1",
        "Clinic 2",
        "Clinic  1",
        "Clinic",
        "X",
    ),
    *(
        "Cl\u00ednica",
        "Cli\u0301nica",
        "\uff21 wing",
        "\U0001f3e5 wing",
        'a/b="c"\\',
        "ALL",
    ),
    *(None, "", "\t", "nan"),
)
CLASSES = (
    *["Biohazard"] * 5,
    "Landfill",
    "Sharps",
    "biohazard",
    " Biohazard",
    "ALL",
    "",
    None,
)
EDGE_CASE_WEIGHTS = (
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-3",
        "-2.5",
        "+75",
        ".5",
        "120.",
        "1e3",
        "1e999",
        "\x1f7\x85",
    ),
    *("1,200", "12,5", "-1,200.5", "12 lbs", "3LB", "2.5  Kg", "1,200 lb"),
    *("NaN", "inf", "5d", "１２"),
)
YEARS = (
    *["2024", "2025"] * 12,
    "2024.0",
    " 2025\xa0",
    "2024.0.0",
    "FY24",
    "1e3",
    "0000",
    "",
    None,
)
MONTHS = (
    *MONTH_NAMES * 5,
    " May ",
    "may",
    "MAY",
    "Oct",
    "oct",
    "10",
    "01",
    "13",
    "Sept",
    "",
    None,
)
EDGE_CASE_HOURS = (None, "", "0", "-1.5", "1:45", "cancelled", " 2 ")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    choose = rng.choice

    def maybe_inject_edge_case(edge_cases: tuple, default: str) -> str | None:
        return choose(edge_cases) if rng.random() < 0.25 else default

    def generate_timestamp() -> datetime:
        return datetime(2026, 7, 1) + timedelta(days=30 * rng.randint(-9, 2))

    def generate_manifest_values() -> tuple:
        date_str = f"{rng.randint(2023, 2026)}-{rng.randint(1, 12)}-{rng.randint(1, 2)}"
        return (
            maybe_inject_edge_case(EDGE_CASE_DATES, date_str),
            choose(SITES),
            choose(CLASSES),
            maybe_inject_edge_case(EDGE_CASE_WEIGHTS, str(rng.randint(1, 60) / 4)),
            maybe_inject_edge_case(
                (None, "", " M1", "pending"), f"M{rng.randint(1, 300)}"
            ),
            choose((None, "Acme", " Acme", "Bolt")),
            choose((None, "Cart", "Cart", "Cart ")),
            choose((None, None, "", "red bags", 'said "wet"\nagain')),
        )

    def generate_log_rows(
        row_count: int, edge_cases: tuple, *extra_column_values: tuple
    ) -> list[tuple]:
        return [
            (
                row_id,
                choose(
                    (
                        "North",
                        "North",
                        "North",
                        "north",
                        "X",
                        "nan",
                        f"Annex {row_id % 9}",
                    )
                ),
                generate_timestamp(),
                choose(YEARS),
                choose(MONTHS),
                maybe_inject_edge_case(edge_cases, str(rng.randint(1, 400) / 4)),
                *map(choose, extra_column_values),
            )
            for row_id in range(row_count)
        ]

    row_pool = [generate_manifest_values() for _ in range(900)]
    row_pool += (
        [(*row[:-1], "copy") for row in row_pool[:100]]
        + [(None,) * 8] * 20
        + [row_pool[0]] * 10
    )
    manifest_rows = [
        (
            delivery_id,
            row_no,
            *(choose(row_pool) if delivery_id % 3 else generate_manifest_values()),
        )
        for delivery_id in range(-2, 60)
        for row_no in range(2, 2 + rng.randint(0, 45))
    ]
    filter_options = [
        (None, "ALL", "ALL", "unknown", *labels) for labels in (SITES, CLASSES)
    ]
    return write_tables(
        output_dir,
        manifest_rows=rng.sample(manifest_rows * 2, len(manifest_rows) * 3 // 2),
        deliveries=[
            (
                delivery_id,
                f"dock/{rng.randint(1, 20)}.xlsx",
                generate_timestamp(),
                rng.random() < 0.2,
            )
            for delivery_id in range(3, 66)
        ],
        biowaste_log=generate_log_rows(900, EDGE_CASE_WEIGHTS),
        or_cases=generate_log_rows(
            1200, EDGE_CASE_HOURS, (None, "Eyes", " Eyes", "Hips", "hips")
        ),
        filter_choices=[
            (choice_id, *map(choose, filter_options)) for choice_id in range(300)
        ],
        workbooks=[
            (path, generate_timestamp(), b"?" * size)
            for size, path in enumerate(
                (
                    "a.xlsx",
                    "inbox/.xls",
                    "inbox/a.XLSX",
                    "inbox/old/a.xlsx",
                    "inbox/a.xlsx\n",
                )
                + (
                    "surgery/a.xls",
                    "surgery/a.xlsx",
                    "/inbox/a.xlsx",
                    "inboxes/a.xlsx",
                    "inbox/",
                )
            )
        ],
    )
