"""A small synthetic dataset with every kind of dirty data its key constraints allow. All names and values are fake."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metrogauge.sources.dataset import SCHEMAS
from metrogauge.sources.wage_files import TYPED_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

METROS = [
    (10010, "Alder", "TX"),
    (10020, "Alder", None),
    (10030, "alder ", "TX-OK"),
    (10040, "St. Éire d’Or", ""),
    (10050, "Alder", "TX (a note)"),
    (10060, "\U0001d538sh", "-X"),
    (10070, "Ａsh", "all"),
    (1234560, "", "TX"),
    (10085, 'Birch, "Upper"', "unknown"),
    (70, "Never Reported", "tx"),
    (-10, "Negative", "TX"),
]
REPORTING_CODES = [code for code, _, _ in METROS[:-2]] + [20010, 20020, 20030, 20040]
YEARS = range(2013, 2027)
SERIES = [
    (40, 0, "10"),
    (41, 5, "10"),
    (41, 1, "10"),
    (44, 5, "11"),
    (44, 5, "31-33"),
    (44, 5, ""),
    (44, 1, "11"),
]
SERIES += [(48, 5, "111110"), (48, 5, "111110 "), (48, 2, "a"), (48, 2, "B")]
NUMBER_TEXTS = [
    "12",
    "7.0",
    "-3",
    "",
    "n/a",
    " 5",
    "5\t",
    "1.5",
    "1e3",
    "+4",
    "9" * 17,
    "9" * 19,
    "007",
    "٣",
    "4.00",
]
BAD_TOKENS = ["1,2", "-1", "1.5", ".", "9" * 19, "", "²"]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (field, ARROW_TYPES[dtype])
            for field, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table of a dataset as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class FuzzRandom(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def mostly(self, default, *edge_cases, probability: float = 0.04):
        return self.choice(edge_cases) if self.chance(probability) else default

    def moment(self, year: int) -> datetime:
        """Pick a timestamp from a small set so that arrival and request times often tie."""
        return datetime(year, self.choice([1, 7, 10]), 1) - timedelta(
            microseconds=self.choice([0, 0, 1])
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.sample(rows, len(rows) // 15)


def generate_fuzz_tables(seed: int) -> dict[str, list[tuple]]:
    rng = FuzzRandom(seed)
    tables = {
        "metros": list(METROS),
        "metro_list_lines": _generate_metro_list_lines(),
        "price_index": [(2016, 0.0), (2017, -1.0)]
        + [(y, y - 1900.3) for y in (2014, 2015, *range(2019, 2025))],
        "wage_rows": rng.with_copies(list(_generate_wage_rows(rng))),
        "wage_files": _generate_wage_files(rng),
        "permit_rows": rng.with_copies(list(_generate_permit_rows(rng))),
        "permit_report_lines": list(_generate_report_lines(rng)),
        "permit_sheet_rows": list(_generate_sheet_rows(rng)),
        "staged_permits": list(_generate_staged_permits(rng)),
        "run_requests": list(_generate_requests(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"permit_files": list(_generate_permit_files(rng))}


def _generate_metro_list_lines() -> list[tuple]:
    lines = [
        "1,Header that looks like data,TX",
        "10010,Alder,TX",
        "10010,Second,TX",
        " 10020 ,Alder,",
        "",
        ",,",
    ]
    lines += [
        '10030,"alder ",TX',
        '10085,"Birch, ""Upper""",unknown',
        '"10040",,""',
        "10050,Alder",
        "C1,Bad,TX",
    ]
    lines += [
        "10060,Too,Many,TX",
        "30010,New,NM",
        "30010,New,NM",
        "-10,Signed,TX",
        "9" * 19 + ",Long,TX",
        "\t7,Tab,TX",
    ]
    return [(3 * index + 2, line) for index, line in enumerate(lines)]


def _generate_wage_rows(rng: FuzzRandom):
    for code, year, quarter in itertools.product(REPORTING_CODES, YEARS, range(6)):
        if rng.chance(0.04 if 1 <= quarter <= 4 else 0.9) or (code, year) in [
            (10020, 2015),
            (10030, 2018),
        ]:
            continue
        fetched_at = rng.moment(year + rng.choice([0, 1, 1, 3]))
        sectors = [rng.randrange(10**10) for _ in range(4)]
        amounts = [
            sum(sectors),
            sum(sectors[:3]),
            sectors[3],
            *sectors,
            *(rng.randrange(10**6) for _ in range(4)),
        ]
        series_wages = list(zip(SERIES, amounts)) + [
            (rng.choice(SERIES), 1) for _ in range(rng.choice([0, 0, 2]))
        ]
        series_wages = rng.sample(series_wages, rng.mostly(len(series_wages), 1, 5))
        for row_no, (series, wages) in zip(
            itertools.count(rng.choice([-2, 1, 60]), 2), series_wages
        ):
            keys = [
                rng.mostly(value, None, probability=0.01)
                for value in (series[1], series[2], series[0])
            ]
            counts = [
                rng.mostly(rng.randrange(1, 5000), None, 0, -1, probability=0.01)
                for _ in range(5)
            ]
            disclosure = rng.mostly(None, "N", "n", "")
            wages = rng.mostly(wages, None, 0, -wages * 5)
            yield code, year, quarter, row_no, *keys, disclosure, *counts[
                :4
            ], wages, counts[4], fetched_at


def _generate_permit_rows(rng: FuzzRandom):
    aliases = {
        10010: "Bridge, TX",
        20010: " BRIDGE, tx",
        20020: "Town 20010",
        10050: "town 20020",
        20030: "ÉTÉ",
    }
    for year, month in itertools.product([2008, *YEARS], range(14)):
        if rng.chance(0.01 if 1 <= month <= 12 else 0.8) or (year, month) in [
            (2013, 2),
            (2025, 8),
            (2019, 11),
        ]:
            continue
        codes = [
            code
            for code in REPORTING_CODES
            if not rng.chance(0.25 if code in (10010, 10050) else 0.02)
        ]
        codes = (
            [None] if (year, month) == (2013, 3) else [*codes, None, rng.choice(codes)]
        )
        for row_no, code in enumerate(rng.sample(codes, len(codes))):
            if (code, year) in [
                (10010, 2018),
                (10040, 2015),
                (10060, 2020),
                (10060, 2021),
                (20020, 2026),
            ]:
                continue
            units_by_size = [
                0 if (code, year) == (10030, 2017) else rng.randrange(20)
                for _ in range(4)
            ]
            total = rng.mostly(
                sum(units_by_size),
                None,
                0,
                -sum(units_by_size),
                10 * sum(units_by_size),
            )
            name = rng.mostly(
                f"Town {code}",
                None,
                "",
                "  ",
                f"TOWN {code} ",
                f"\tTown {code}",
                aliases.get(code),
            )
            csa = rng.mostly(
                {10010: 999, 10020: 2, 10070: None}.get(code, 1), None, None, 3
            )
            units_by_size = [rng.mostly(units, None) for units in units_by_size]
            yield year, month, row_no, csa, code, name, total, *units_by_size, 1, rng.mostly(
                99.5, None
            ), rng.moment(
                year + 1
            )


def _generate_wage_csv(rng: FuzzRandom) -> str:
    header = rng.sample(
        [*TYPED_COLUMNS, "note", "year", "", "own_code"],
        rng.mostly(14, 12, probability=0.3),
    )
    rows = [
        [
            rng.mostly(name, name.upper(), f" {name}", probability=0.02)
            for name in header
        ]
    ]
    for level, owner, industry in rng.choices(
        SERIES + SERIES[:1] * 3, k=rng.choice([0, 1, 8, 14])
    ):
        overrides = {
            "agglvl_code": str(level),
            "own_code": str(owner),
            "industry_code": industry,
            "note": 'a, "b"\r',
        }
        fields = [
            rng.mostly(overrides.get(name, rng.choice(NUMBER_TEXTS)), "", '"', ",")
            for name in header
        ]
        rows.append(
            rng.mostly(fields, fields[:5], [*fields, "more"], [" "], probability=0.15)
        )

    def maybe_quote(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"\r') or rng.chance(0.3)
            else field
        )

    newline = rng.choice(["\n", "\r\n"])
    text = "".join(
        rng.mostly("", newline, probability=0.2)
        + ",".join(map(maybe_quote, row))
        + newline
        for row in rows
    )
    return rng.mostly(
        text,
        "",
        newline,
        "\r",
        "<html>\n</html>",
        text.rstrip(),
        text.rstrip(),
        probability=0.3,
    )


def _generate_wage_files(rng: FuzzRandom) -> list[tuple]:
    area_periods = itertools.product(
        [1001, 1002, 1003, 2001, 123456, 7], [2015, 2018, 2019, 2027], range(1, 5)
    )
    file_names = [
        f"C{area:04d}_{year}_{quarter}.csv" for area, year, quarter in area_periods
    ]
    file_names += ["C01001_2019_1.csv", "C1001_2019_5.csv", "c1001_2019_1.csv"]
    file_names += ["C1004_2019_1.csv\n", "x/C1004_2019_2.csv", ""]
    return [
        (file_name, rng.moment(2026), _generate_wage_csv(rng))
        for file_name in file_names
    ]


def _generate_permit_paths(prefix: str, extension: str, months: list[int]) -> list[str]:
    paths = [
        f"{volume}{prefix}{month}.{extension}"
        for month in months
        for volume in ("v2/", "v10/")
    ]
    return [
        *paths,
        paths[0].removeprefix("v2/"),
        f"{paths[0]}.tmp",
        paths[0].upper(),
        paths[0].replace("/", "/x"),
    ]


def _generate_report_lines(rng: FuzzRandom):
    for path in _generate_permit_paths(
        "tb3u", "txt", [201501, 200812, 200901, 201302, 201303, 201910, 201911, 201513]
    ):
        lines = ["* banner", "1 banner"] * 5 + [""]
        for _ in range(rng.choice([0, 14, 14, 14])):
            code = rng.choice(REPORTING_CODES)
            codes = rng.mostly(
                f"999 {code}"[-9:],
                "10010",
                "1 2 3",
                "9\t+1002",
                "9x 10010",
                probability=0.2,
            ).ljust(10)
            tokens = [rng.mostly(str(rng.randrange(99)), *BAD_TOKENS) for _ in range(6)]
            data = rng.choice([" ", "\t", "\x0b "]).join(
                [*tokens, rng.choice(["100", "97.5", "5.", ".5", "1..2"])]
            )
            name = rng.choice(
                ["Cañada, NM", "", ' "Q" \\', "\xa0x\x85", "W" * 39, "\U0001d538, a\rb"]
            )
            full_line = (codes + name).ljust(49) + data
            tail = rng.choice(["  End, GA", ""]).ljust(49) + data
            head = codes + name + rng.choice(["", "-Long" * 9])
            lines += rng.choice(
                [[full_line]] * 4
                + [[head, tail], [head, " \x0c", tail], [head], [full_line, tail]]
            )
            lines += rng.mostly(
                [], ["\t* note"], [head, "  Middle-", tail], probability=0.1
            )
        yield from (
            (path, line_no + line_no // 14 * 20, line)
            for line_no, line in enumerate(lines, 1)
        )


def _generate_sheet_rows(rng: FuzzRandom):
    extra_cols = [
        "CSA",
        "Total",
        " Total",
        None,
        "",
        "NaN",
        "total",
        "Total_year_to_date",
        "year",
        "a.`b`",
        "source_row",
    ]
    numbers = NUMBER_TEXTS[:6] * 3 + NUMBER_TEXTS
    for path in _generate_permit_paths(
        "cbsamonthly_", "xls", [202401, 201910, 201911, 202402, 202404, 202508, 202400]
    ):
        header = [
            rng.mostly("CBSA", "cbsa", "\tCBSA ", "Code", probability=0.3),
            "Name",
            "Total",
        ]
        header += rng.sample(extra_cols, rng.randrange(len(extra_cols)))
        rng.shuffle(header)
        rows = [
            rng.choice([[], [None], ["Homes by CBSA", ""]])
            for _ in range(rng.choice([0, 3, 6, 8]))
        ] + [header]
        for code in rng.choices(REPORTING_CODES, k=rng.choice([0, 15, 15, 15])):
            name = rng.choice(
                [
                    " Padded ",
                    'A "b", c',
                    "Two\nlines\r\n",
                    "",
                    None,
                    " ",
                    "\\",
                    "#",
                    "null",
                ]
            )
            overrides = {
                "CBSA": rng.mostly(
                    f"{code}.0", f" {code}", f"{code}*", None, probability=0.3
                ),
                "Name": name,
            }
            cells = [
                overrides.get((col_name or "").strip(), rng.choice(numbers))
                for col_name in header
            ]
            rows.append(
                rng.mostly(
                    cells, [], cells[:2], [*cells, "1"], header, probability=0.15
                )
            )
        yield from (
            (path, row_no + row_no // 12, cells) for row_no, cells in enumerate(rows)
        )


def _generate_permit_files(rng: FuzzRandom):
    extra_cols = [
        "CSA",
        "Total",
        "total",
        "2 Unit",
        "2 Units",
        "1 Unit",
        "nan",
        "",
        " Name",
        "Total_year_to_date",
    ]
    paths = [
        f"{volume}CBSA_2020_{month:02d}.csv"
        for volume in ("", "v1/", "x")
        for month in range(14)
    ]
    for path in [*paths, "CBSA_2020_01.csv.tmp", "cbsa_2020_01.csv"]:
        header = [
            "CBSA",
            rng.mostly("Name", "name", probability=0.2),
            "Total",
            *rng.sample(extra_cols, 6),
        ]
        rng.shuffle(header)
        rows = [
            rng.choices([*NUMBER_TEXTS, 'a, "b"'], k=rng.choice([0, 1, 9, 9, 11]))
            for _ in range(5)
        ]
        lines = [
            ",".join('"' + field.replace('"', '""') + '"' for field in row)
            for row in [header, *rows]
        ]
        yield path, rng.mostly(
            rng.choice(["\n", "\r\n"]).join([*lines, ",,,"]),
            "",
            lines[0],
            probability=0.2,
        )


def _generate_staged_permits(rng: FuzzRandom):
    for stage_id in rng.sample(range(-5, 1000), 300):
        code = rng.choice([10010, 10010, 10020, 10040, 70, 20010])
        year = rng.choice([2015, 2015, 2018, 2024, 2025])
        month = rng.choice([1, 1, 1, 2, 12, 0, 13])
        quarter = rng.mostly((month + 2) // 3, 3)
        area = rng.choice(["Alder", None])
        total = rng.choice([5, 5, 0, None, 40, -900])
        batch_no = rng.randrange(4)
        staged_at = rng.moment(year + rng.randrange(4))
        yield stage_id, batch_no, staged_at, area, code, year, quarter, month, total


def _generate_requests(rng: FuzzRandom):
    codes = [code for code, _, _ in METROS] + [10010] * 4 + [20010, None]
    years = [*YEARS, 2015, 2015, 1900, -1, None]
    for request_id in rng.sample(range(1000), 40):
        filters = [
            rng.mostly(rng.choices(values, k=rng.randrange(7)), None, [None])
            for values in (codes, years)
        ]
        yield request_id, rng.moment(rng.choice([2016, 2017, 2019, 2026])), *filters
