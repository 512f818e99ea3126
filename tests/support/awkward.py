"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, and the malformed lines, pages and files are intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.tables import write_table
from yieldframe.functions.agronomy import HECTARES_PER_ACRE, RATING_LABELS
from yieldframe.sources.panel_csv import PANEL_HEADER

STATE_CODES = {
    "IL": 11,
    "IN": 12,
    "IA": 13,
    "KS": 14,
    "MN": 21,
    "MO": 23,
    "NE": 25,
    "OH": 33,
    "US": 110,
}
# County 99 appears in the data but is missing from the counties table.
COUNTY_STATES = {county: ("IA", "IL", "KS")[county % 3] for county in range(1, 13)} | {
    99: "IA"
}
YEARS = range(1986, 2026)
EDGE_CASE_VALUES = [
    "(D)",
    "   (D)",
    "",
    None,
    "1d",
    "nan",
    "Infinity",
    "1e999",
    "0x1p3",
    "\xa04.5e1\t",
    "+40.",
    "4 0",
]
HEADER = ",".join(PANEL_HEADER)


def make_climate_line(state_code: int, year: int, readings) -> str:
    return f"{state_code:03d}002{year}" + "".join(
        f"{reading:7.2f}" for reading in readings
    )


def make_survey_record(
    statistic: str,
    unit: str | None,
    level: str,
    year,
    period: str | None = "YEAR",
    **fields,
) -> dict:
    return {
        "source_desc": "SURVEY",
        "sector_desc": "CROPS",
        "group_desc": "FIELD CROPS",
        "commodity_desc": "SOYBEANS",
        "statisticcat_desc": statistic,
        "agg_level_desc": level,
        "year": year,
        "reference_period_desc": period,
        "unit_desc": unit,
        **fields,
    }


def _generate_readings(location, year: int, element: str) -> list[float]:
    location_rng = random.Random(f"{location}{element}")
    noise_rng = random.Random(f"{location}{year}{element}")
    if element == "temperature":
        return [
            50
            - 25 * math.cos(month / 2)
            + location_rng.gauss(0, 2)
            + noise_rng.gauss(0, 2)
            for month in range(12)
        ]
    return [
        round(location_rng.uniform(1, 2) + noise_rng.uniform(0, 4), 1)
        for _ in range(12)
    ]


def _yield(location, year: int) -> float:
    temp_ja, prec_ja = (
        sum(_generate_readings(location, year, element)[6:8]) / 2
        for element in ("temperature", "precipitation")
    )
    return (
        95
        + 0.5 * (year - 1987)
        - 0.9 * temp_ja
        + 2.5 * prec_ja
        + random.Random(f"{location}{year}").gauss(0, 2)
    )


def _maybe_corrupt_value(
    rng: random.Random, text: str, probability: float = 0.04
) -> str | None:
    return rng.choice(EDGE_CASE_VALUES) if rng.random() < probability else text


def _generate_ratings(rng: random.Random, location, year: int):
    """Generate a season's ratings as (week, period, unit, value), with missing weeks and inconsistent formatting."""
    for week in (week for week in range(22, 38) if rng.random() > 0.08):
        for label in RATING_LABELS:
            period_variants = [
                f"WEEK # {week}",
                f"WEEK #0{week} (REV 2)",
                "SEASON",
                None,
                "WEEK #99999999999",
            ]
            unit_variants = [
                f"\tPCT {label}\xa0",
                label,
                f"PCT PCT {label}",
                f"PCT {label.lower()}",
                "PCT NOT RATED",
                None,
            ]
            share = (
                _yield(location, year) - 0.5 * (year - 1987) if label == "GOOD" else 10
            ) + rng.randint(0, 9)
            yield (
                week,
                rng.choice(period_variants) if rng.random() < 0.03 else f"WEEK #{week}",
                rng.choice(unit_variants) if rng.random() < 0.04 else f"PCT {label}",
                _maybe_corrupt_value(rng, f"{share:.0f}"),
            )


def climate_lines(rng: random.Random) -> list[dict]:
    rows = []

    def add_row(element, county, line, day_offset=0):
        released_at = datetime(2025, 1, 1) + timedelta(days=day_offset)
        rows.append(
            {
                "element": element,
                "county_id": county,
                "released_at": released_at,
                "line": line,
            }
        )

    for location, state in [
        *((state, state) for state in STATE_CODES),
        *COUNTY_STATES.items(),
    ]:
        county = None if location == state else location
        for year in YEARS:
            for element, missing_sentinel in (
                ("temperature", -99.9),
                ("precipitation", -9.99),
            ):
                # County 5 has the same weather every year, and county 6 has missing summer readings in some years.
                readings = _generate_readings(
                    location, 2000 if location == 5 else year, element
                )
                if location == 6 and year % 5 < 3:
                    readings[5 + year % 5 :] = [missing_sentinel] * (7 - year % 5)
                if county is None or rng.random() > 0.03:
                    add_row(
                        element,
                        county,
                        make_climate_line(STATE_CODES[state], year, readings),
                    )
                if county in (1, 2) and rng.random() < 0.3:
                    revised = [reading + 0.5 for reading in readings[:9]] + [
                        missing_sentinel
                    ] * 3
                    add_row(
                        element,
                        county,
                        make_climate_line(STATE_CODES[state], year, revised),
                        rng.choice([-1, 0, 1]),
                    )

    valid = make_climate_line(13, 2001, range(1, 13))
    for line in [
        *(
            None,
            "",
            " \xa0\t",
            "013",
            "<html>",
            "A" + valid[1:],
            valid[:8] + "x" + valid[9:],
            valid[:10],
            valid[:-7],
        ),
        *(
            f"\xa0{valid}\r",
            valid.replace("   ", "\t"),
            valid.replace("  ", "\xa0"),
            valid + " note" * 1000,
        ),
        *(
            valid[:3] + "x y" + valid[6:],
            valid[:10] + valid[10:].lstrip(),
            valid + "x",
            valid + "\n",
        ),
        *(
            valid.replace("3.00", token)
            for token in (
                "3e0",
                "+3.",
                ".3",
                "3,0",
                "nan",
                "3d",
                "1e999",
                "-1e999",
                "9" * 400,
            )
        ),
        *(f"{code}{valid[3:]}" for code in ("000", "050", "051", "104", "250")),
    ]:
        add_row("precipitation", 3, line, day_offset=5)
    add_row("wind", 3, valid)
    rng.shuffle(rows)
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows, start=1)]


def survey_pages(rng: random.Random) -> list[dict]:
    bodies = []
    for state in STATE_CODES:
        level = "NATIONAL" if state == "US" else "STATE"
        records = []
        for year in YEARS:
            key_fields = {
                "level": level,
                "year": rng.choice([year, str(year)]),
                "state_alpha": state,
            }
            records.append(
                make_survey_record(
                    "YIELD",
                    "BU / ACRE",
                    **key_fields,
                    Value=_maybe_corrupt_value(rng, f"{_yield(state, year):.1f}", 0.01),
                )
            )
            if year % 4 == 0:
                records.append(
                    make_survey_record(
                        "YIELD",
                        "BU / ACRE",
                        **key_fields,
                        period="YEAR - AUG FORECAST",
                        Value="44",
                    )
                )
            if rng.random() > 0.03:
                records.append(
                    make_survey_record(
                        "AREA HARVESTED",
                        "ACRES",
                        **key_fields,
                        Value=_maybe_corrupt_value(
                            rng, f"{rng.randint(10**6, 10**7):,}"
                        ),
                    )
                )
            if rng.random() > 0.02:
                for _, period, unit, value in _generate_ratings(rng, state, year):
                    records.append(
                        make_survey_record(
                            "CONDITION", unit, **key_fields, period=period, Value=value
                        )
                    )
        rng.shuffle(records)
        bodies += [
            json.dumps({"data": records[:900]}, indent=1),
            json.dumps({"note": [1], "data": records[850:]}),
        ]

    record = make_survey_record(
        "YIELD", "BU / ACRE", "STATE", 2001, state_alpha="IA", Value="50"
    )
    page = json.dumps({"data": [record]})
    bodies += [
        None,
        "",
        "null",
        "<html>",
        "{}",
        f"[{page}]",
        page[:-1],
        page + "}",
        page + " x",
        page.replace('"', "'"),
    ]
    bodies += [
        json.dumps({"data": data})
        for data in (
            [],
            None,
            "",
            record,
            [record, None],
            [1, record, record],
            [[record]],
            [{}],
        )
    ]
    bodies += [
        json.dumps(
            {
                "data": [
                    record | {"year": year}
                    for year in (2001.0, " 2001", "n/a", None, 10**12, "02001")
                ]
            }
        )
    ]
    bodies += [
        page.replace("Value", "value"),
        page.replace("YIELD", r"\u0059IELD").replace("ACRE", r"\u0041CRE"),
    ]
    rows = [
        {"request_id": request_id, "page_no": 1, "http_status": 200, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    # Refetches of earlier pages: failed, empty, duplicate, and successful after a failure.
    rows += [
        rows[0] | {"http_status": 206},
        rows[1] | {"body": '{"data": []}'},
        rows[2],
        rows[18] | {"body": page},
    ]
    return [
        {"page_id": page_id, "fetched_at": datetime(2026, 1, 1 + page_id // 20), **row}
        for page_id, row in enumerate(rows, start=1)
    ]


def survey_records(rng: random.Random) -> list[dict]:
    rows = []
    for county, state in COUNTY_STATES.items():
        for year in YEARS:
            key_fields = {
                "level": "COUNTY",
                "year": year,
                "county_id": county,
                "state_alpha": state,
            }
            # County 7 has a constant yield, county 8 never publishes one, and county 9 does so in only three years.
            withheld = county == 8 or (county == 9 and year % 12)
            yield_value = (
                "(D)"
                if withheld
                else (
                    "40.1"
                    if county == 7
                    else _maybe_corrupt_value(rng, f"{_yield(county, year):.1f}")
                )
            )
            estimates = [
                make_survey_record(
                    "YIELD", "BU / ACRE", **key_fields, value=yield_value
                ),
                make_survey_record(
                    "AREA HARVESTED",
                    "ACRES",
                    **key_fields,
                    value=_maybe_corrupt_value(rng, f"{rng.randint(0, 9) * 11000:,}"),
                ),
                make_survey_record(
                    "YIELD",
                    "BU / ACRE",
                    **key_fields,
                    period="YEAR - SEP FORECAST",
                    value=_maybe_corrupt_value(rng, "45"),
                ),
                make_survey_record(
                    "YIELD",
                    "BU / ACRE",
                    **key_fields,
                    commodity_desc="CORN",
                    value="150",
                ),
                make_survey_record(
                    "AREA HARVESTED",
                    "ACRES",
                    **key_fields,
                    commodity_desc="CORN",
                    value="1,000",
                ),
                make_survey_record(
                    "YIELD", "BU / ACRE", **key_fields, source_desc="CENSUS", value="99"
                ),
            ]
            for estimate in (estimate for estimate in estimates if rng.random() > 0.04):
                rows.append(estimate | {"load_time": datetime(year + 1, 2, 2)})
                if county < 4 and rng.random() < 0.15:
                    revised = {
                        "value": _maybe_corrupt_value(rng, "47", 0.3),
                        "load_time": datetime(year + 1, 2, rng.randint(1, 3)),
                    }
                    rows.append(estimate | revised)
            # County 1 has three observers. County 10 reports a constant rating in only two weeks.
            for _ in range({1: 3, 2: 1, 7: 1, 10: 1, 99: year % 2}.get(county, 0)):
                for week, period, unit, value in _generate_ratings(rng, county, year):
                    if county == 10 and week not in (23, 29):
                        continue
                    week_ending = date.fromisocalendar(year, week, 7)
                    load_time = datetime.combine(
                        week_ending, datetime.min.time()
                    ) + timedelta(rng.choice([1] * 20 + [7, 8, 500]))
                    time_fields = {"week_ending": week_ending, "load_time": load_time}
                    rating = make_survey_record(
                        "CONDITION",
                        unit,
                        **key_fields,
                        period=period,
                        value="20" if county == 10 else value,
                    )
                    null_fields = (
                        {rng.choice(["county_id", "year", "week_ending"]): None}
                        if rng.random() < 0.01
                        else {}
                    )
                    rows.append(rating | time_fields | null_fields)
    rng.shuffle(rows)
    rows = [
        {"record_id": record_id, **row} for record_id, row in enumerate(rows, start=1)
    ]
    return rows + rng.sample(rows, 400)


def _generate_season(rng: random.Random, year: int, **overrides) -> dict:
    season = {
        "year": year,
        "trend": year - 1987.0,
        "jun_shortfall": round(rng.uniform(1, 3), 2) if rng.random() < 0.12 else 0.0,
        "temp_ja": round(rng.gauss(73, 2), 2),
        "prec_ja": round(rng.uniform(2, 6), 2),
        "dummy_2003": float(year == 2003),
        "acres_harvested": rng.choice([0.0, 80.0, 160.0, 640.0]),
    } | overrides
    weather_effect = (
        -season["temp_ja"]
        - 2 * season["jun_shortfall"]
        + 7 * season["prec_ja"]
        - 0.6 * season["prec_ja"] ** 2
    )
    yield_bu_acre = (95 + 0.5 * season["trend"] + weather_effect + rng.gauss(0, 3)) / (
        2 if rng.random() < 0.03 else 1
    )
    derived = {
        "prec_ja_sq": season["prec_ja"] ** 2,
        "harvest_ha": season["acres_harvested"] * HECTARES_PER_ACRE,
    }
    return {"yield_bu_acre": round(yield_bu_acre, 1), **derived, **season}


def farm_panel(rng: random.Random) -> list[dict]:
    def make_farm(years=YEARS[:-1], **overrides):
        return [_generate_season(rng, year, **overrides) for year in years]

    def make_farm_with_2020_overrides(**overrides):
        return [
            season | (overrides if season["year"] == 2020 else {})
            for season in make_farm()
        ]

    typical_farms = [make_farm() for _ in range(14)]
    for season in rng.sample(
        [season for seasons in typical_farms for season in seasons], 60
    ):
        invalid_value = rng.choice([None, math.nan, math.inf, -math.inf])
        season[rng.choice([name for name in season if name != "year"])] = invalid_value
    edge_case_farms = [
        *(
            make_farm(range(2020 - length, 2023))
            for length in (0, 1, 2, 4, 5, 6, 7, 8, 14, 15)
        ),
        make_farm(range(1988, 2012)),
        make_farm(yield_bu_acre=41.3),
        make_farm(temp_ja=72.1, state="NE"),
        make_farm(jun_shortfall=0.0),
        make_farm([*range(1990, 2012), *range(2013, 2024)], jun_shortfall=0.0)
        + make_farm([2012], jun_shortfall=2.5),
        make_farm([*range(1990, 2003), *range(2004, 2024)], jun_shortfall=0.0)
        + make_farm([2003], jun_shortfall=2.5),
        [
            season | {"yield_bu_acre": 30 + season["trend"] / 2}
            for season in make_farm()
        ],
        *(
            make_farm_with_2020_overrides(**{name: None})
            for name in ("yield_bu_acre", "dummy_2003", "prec_ja_sq", "temp_ja")
        ),
        [season | {"year": None} for season in make_farm(range(2000, 2003))],
        make_farm([2005], state="MN"),
        # These farms have no years in common with the farms above.
        *(
            make_farm(range(1950, 1955)),
            make_farm(range(1953, 1958)),
            make_farm([1960]),
        ),
    ]
    rows = []
    for farm_id, seasons in enumerate(typical_farms + edge_case_farms, start=1):
        county = (1, 1, 2, 4, 7, 99, None)[farm_id % 7]
        state = COUNTY_STATES.get(county, " ")
        for season in seasons:
            raw_state = rng.choice([state] * 20 + [f"\xa0{state.lower()} ", None])
            rows.append(
                {"farm_id": farm_id, "county_id": county, "state": raw_state, **season}
            )
    rng.shuffle(rows)
    rows += [
        row | {"yield_bu_acre": 1.0, "county_id": 3, "state": "oh"}
        for row in rng.sample(rows, 40)
    ]
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def panel_uploads(rng: random.Random) -> list[dict]:
    def make_line(year, state="IA", yield_bu_acre="51.5"):
        return f"{state},{year},{yield_bu_acre},33,0,73.5,4,16,0,100,40.5"

    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    bodies = [
        *(
            None,
            "",
            " \n\r\n",
            HEADER,
            HEADER + "\r\n\r\n",
            HEADER.lower() + "\n" + make_line(2020),
            "state,x\nIA,1",
        ),
        "\n".join(
            [
                HEADER,
                *(
                    make_line(year)
                    for year in (
                        2020,
                        "2020.0",
                        "2020.5",
                        "n/a",
                        "2.021e3",
                        -1,
                        10000,
                        2025,
                    )
                ),
            ]
        ),
        "\r\n".join(
            [
                "",
                reverse_fields(HEADER),
                reverse_fields(make_line(2020, " ia\xa0", "NaN")),
                "  ",
                reverse_fields(make_line(2025, "", "(D)")),
                "",
            ]
        ),
        f'"note",{HEADER},year\n"wet, ""very""",{make_line(2019)},1900\n"",{make_line(2025, yield_bu_acre=" 7 ")},1\n,IA,2018',
        f',{HEADER}\n0,"I,A","2017","1,000",{make_line(0).split(",", 3)[3]}',
        HEADER
        + "\n"
        + make_line(2020, yield_bu_acre="60")
        + "\n"
        + make_line(2020, yield_bu_acre="61"),
    ]
    rows = [
        {"farm_id": farm_id, "body": body}
        for farm_id in (1, 2, 15, 1000)
        for body in bodies
    ]
    return [
        {
            "upload_id": upload_id,
            "received_at": datetime(2026, 1, rng.randint(1, 3)),
            **row,
        }
        for upload_id, row in enumerate(rows, start=1)
    ]


def write_edge_case_tables(folder: Path) -> None:
    write_table(
        folder,
        "state_codes",
        [{"state": state, "state_code": code} for state, code in STATE_CODES.items()],
    )
    counties = [
        {
            "county_id": county,
            "county_name": "Twin",
            "state": state,
            "district_id": county % 6 or None,
        }
        for county, state in COUNTY_STATES.items()
        if county != 99
    ]
    write_table(folder, "counties", counties)
    for build_rows in (
        climate_lines,
        survey_pages,
        survey_records,
        farm_panel,
        panel_uploads,
    ):
        write_table(folder, build_rows.__name__, build_rows(random.Random(7)))
