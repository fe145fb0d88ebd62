"""A small test fleet with a high rate of edge cases. All data is synthetic, including the corrupted text.

Sunny periods occur at any hour, so outages and frozen sensors span midnight. The dates cross a month boundary,
and the feeds cover the start of daylight saving time in some time zones.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from heliofleet.tables import (
    GENERATION,
    GENERATION_FEED,
    INVERTERS,
    PLANT_FILES,
    PLANTS,
    WEATHER,
    WEATHER_FEED,
    Table,
)
from tests.helpers import write_tables

BIG, SMALL, OVERCAST, NO_WEATHER, UNLISTED, NO_INVERTERS, NEW, CLASHING, DARK = range(
    2**40, 2**40 + 9
)
STORED_INVERTERS = {
    BIG: ["a", "A", "a ", "Ä", "b", "c", "逆变器", "\U0001f506"],
    SMALL: ["d", "e"],
    OVERCAST: ["f"],
    NO_WEATHER: ["g"],
    UNLISTED: ["h"],
    NO_INVERTERS: [],
}
DELIVERED_INVERTERS = {
    BIG: ["a", "b", "i"],
    NEW: ["j", 'k,"1"'],
    CLASHING: ["l", "d", "stray"],
    DARK: ["m"],
    NO_INVERTERS: [],
}
STORED_DAYS = [
    datetime(2024, 2, 28) + timedelta(days=day) for day in (0, 1, 2, 3, 9, 10)
]
DELIVERED_DAYS = [datetime(2024, 3, 9), datetime(2024, 3, 10)]
EDGE_CASE_CELLS = ["NA", "N/A", "ERR", "--", " 1.5e-1 ", "Infinity", "1d", "+.5"]
BAD_TIMES = [
    None,
    "",
    "2024-03-1",
    "30-02-2024 10:00",
    "2024-03-10T09:15:00",
    "2024-03-10 09:15:00 ",
    "x" * 300,
]


def write_edge_case_fleet(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    generation, weather = _generate_telemetry(
        rng,
        {**STORED_INVERTERS, SMALL: [*STORED_INVERTERS[SMALL], "stray"]},
        STORED_DAYS,
    )
    new_generation, new_weather = _generate_telemetry(
        rng, DELIVERED_INVERTERS, DELIVERED_DAYS
    )
    generation_feed = _build_feed(
        rng, new_generation + [row for row in generation if row[2] == "c"][-40:]
    )
    weather_feed = _build_feed(rng, new_weather)
    generation_feed.append((10**9, "9-3-2024 12:00", CLASHING, "m", 1.0, 1.0, 1.0, 1.0))
    # Simulate loggers whose clocks were reset.
    for minute in range(0, 60, 15):
        generation.append(
            (datetime(1, 1, 1, 0, minute), SMALL, "d", 0.0, 0.0, 0.0, 0.0)
        )
        weather.append((datetime(1, 1, 1, 0, minute), SMALL, 10.0, 20.0, 0.37))
    generation_feed.append(
        (10**9 + 1, "10-10-1582 12:00", NEW, "j", 31.0, 3.0, 1.0, 1.0)
    )
    weather_feed.append((10**9, "1582-10-10 12:00:00", NEW, 10.0, 20.0, 0.37))
    files = [
        *_build_csv_exports(rng, generation_feed, GENERATION_FEED, "Generation_Data"),
        *_build_csv_exports(rng, weather_feed, WEATHER_FEED, "Weather_Sensor_Data"),
        ("Plant_77_Weather_Sensor_Data.csv", "DATE_TIME,PLANT_ID\n"),
        ("Plant_78_Generation_Data.csv", ""),
        ("Plant_1_Generation_Data.csv.tmp", "DATE_TIME\nleft over"),
    ]
    rng.shuffle(generation_feed)
    return write_tables(
        output_dir,
        {
            PLANTS: [(plant,) for plant in STORED_INVERTERS if plant != UNLISTED],
            INVERTERS: [
                ("spare", BIG),
                *(
                    (name, plant)
                    for plant, names in STORED_INVERTERS.items()
                    for name in names
                ),
            ],
            GENERATION: [(time, *rest) for time, _, *rest in generation],
            WEATHER: weather,
            GENERATION_FEED: generation_feed,
            WEATHER_FEED: weather_feed,
            PLANT_FILES: files,
        },
    )


def _generate_boolean_runs(
    rng: random.Random, n: int, start_prob: float, stop_prob: float
) -> list[bool]:
    """Generate ``n`` booleans with random runs of consecutive True values."""
    state, states = False, []
    for _ in range(n):
        state = rng.random() >= stop_prob if state else rng.random() < start_prob
        states.append(state)
    return states


def _generate_telemetry(
    rng: random.Random, inverters_by_plant: dict[int, list[str]], days: list[datetime]
) -> tuple[list, list]:
    def maybe_null(value: float) -> float | None:
        return value if rng.random() > 0.04 else None

    grid = [day + timedelta(minutes=15 * slot) for day in days for slot in range(96)]
    times = sorted(
        grid
        + [
            time + timedelta(seconds=rng.choice([1, 61, 899]))
            for time in rng.sample(grid, 20)
        ]
    )
    generation, weather = [], []
    for plant, inverters in inverters_by_plant.items():
        peak = 0.6 if plant in (OVERCAST, DARK) else 1.1
        sunny, frozen, offline, tripped = (
            _generate_boolean_runs(rng, len(times), prob, 0.1)
            for prob in (0.2, 0.02, 0.01, 0.01)
        )
        irradiations = [
            (
                rng.uniform(0.11, peak)
                if is_sunny
                else rng.choice([0, 0, 0, -0.002, 0.001, 0.1, 0.6])
            )
            for is_sunny in sunny
        ]
        for time, irradiation, is_frozen, is_offline in zip(
            times, irradiations, frozen, offline
        ):
            module_temp = (
                15 + 30 * irradiation + rng.random()
                if rng.random() > 0.03
                else rng.choice([-99.9, 275, 327.6])
            )
            if plant != NO_WEATHER and not is_offline and rng.random() > 0.03:
                ambient_temp = 12.5 if is_frozen else maybe_null(rng.uniform(5, 20))
                weather.append(
                    (
                        time,
                        plant,
                        ambient_temp,
                        maybe_null(module_temp),
                        maybe_null(irradiation),
                    )
                )
        for inverter_index, inverter in enumerate(inverters):
            efficiency = rng.uniform(0.7, 1)
            total_yield = 1000.0
            faulted = _generate_boolean_runs(rng, len(times), 0.02, 0.25)
            missing = _generate_boolean_runs(rng, len(times), 0.005, 0.03)
            for slot, (time, irradiation) in enumerate(zip(times, irradiations)):
                is_down = faulted[slot] or (tripped[slot] and inverter_index % 2 == 0)
                power = (
                    0
                    if is_down
                    else (irradiation or rng.choice([0, 0, 1e-3, -1e-3]))
                    * 500
                    * efficiency
                    * rng.uniform(0.9, 1)
                )
                power = min(power, 300.123) if inverter_index == 1 else power
                power = (
                    power * 0.4
                    if inverter_index == 3 and time.hour % 6 in (0, 5)
                    else power
                )
                total_yield = total_yield + power / 4 if rng.random() > 0.01 else 0
                dc_power = (
                    0
                    if plant == DARK
                    else power / rng.uniform(0.96, 0.99) * (10 if plant == NEW else 1)
                )
                if not missing[slot] and rng.random() > 0.02:
                    generation.append(
                        (
                            time,
                            plant,
                            inverter,
                            *map(
                                maybe_null, (dc_power, power, rng.random(), total_yield)
                            ),
                        )
                    )
    return generation, weather


def _build_feed(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Build a raw feed with out-of-order arrivals, conflicting duplicates and invalid records."""
    duplicates = [
        (*row[:-1], rng.choice([row[-1], 0.5, None]))
        for row in rng.choices(rows, k=len(rows) // 5)
    ]
    arrivals = sorted(
        rows + duplicates,
        key=lambda row: row[0] + timedelta(hours=rng.choice([0] * 8 + [1, 30])),
    )
    feed = []
    for index, (time, *values) in enumerate(arrivals):
        formatted_times = [
            f"{time}",
            f"{time:%d-%m-%Y %H:%M}",
            f"{time.day}-{time.month}-{time.year} {time.hour}:{time.minute}",
        ]
        date_time = rng.choice(formatted_times if rng.random() > 0.03 else BAD_TIMES)
        values = [
            (
                value
                if rng.random() > 0.02
                else math.nan if isinstance(value, float) else None
            )
            for value in values
        ]
        feed.append((3 * index - 50, date_time, *values))
    return feed


def _build_csv_exports(
    rng: random.Random, feed: list[tuple], table: Table, suffix: str
) -> list[tuple[str, str]]:
    """Split the feed round-robin into CSV files with varying column order, quoting and line endings."""
    files = []
    for part, file_number in enumerate(["2", "10", "010"]):
        columns = [name.upper() for name in table.columns[1:]]
        header = rng.sample(
            columns[: len(columns) - part % 2] + ["NOTE"], len(columns) + 1 - part % 2
        )
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            quoting=csv.QUOTE_ALL if part == 2 else csv.QUOTE_MINIMAL,
            lineterminator="\r\n" if part else "\n",
        )
        buffer.write(["", "\N{BYTE ORDER MARK}", "\r\n"][part])
        writer.writeheader()
        for row in feed[part::3]:
            cells = dict(
                zip(columns, row[1:]), NOTE=rng.choice(["", 'said "ok", left', "7"])
            )
            if rng.random() < 0.05:
                cells[rng.choice(columns[-3:])] = rng.choice(EDGE_CASE_CELLS)
            writer.writerow(cells)
            if rng.random() < 0.02:
                buffer.write(
                    rng.choice(
                        [
                            "\n",
                            " \n",
                            ",".join(header) + "\n",
                            "1,2,3,4,5,6,7,8,9,10\n",
                            "# 5\n",
                        ]
                    )
                )
        files.append(
            (f"Plant_{file_number}_{suffix}.csv", buffer.getvalue() + "2024-03")
        )
    return files
