"""SQL expressions that derive calendar fields and time buckets from timestamps.

Timestamps have no time zone. ``date_format`` and ``timestampdiff`` would convert them through the session time
zone and shift values near a daylight saving transition, so neither is used on them.
"""

from ampatlas.functions.numbers import flag

MICROSECONDS_PER_MINUTE = 60_000_000

# Hours in each period of the day, and months in each season.
DAY_PERIODS = {
    "madrugada": range(0, 7),
    "manha_cedo": range(7, 9),
    "laboral": range(9, 18),
    "noite": range(18, 22),
    "noite_tardia": range(22, 24),
}
DAY_PERIOD_HOURS = {
    name: f"{hours.start:02}:00 to {hours.stop:02}:00"
    for name, hours in DAY_PERIODS.items()
}
REST_PERIODS = ("madrugada", "noite", "noite_tardia")
SEASONS = {
    "inverno": (12, 1, 2),
    "primavera": (3, 4, 5),
    "verao": (6, 7, 8),
    "outono": (9, 10, 11),
}


def _case_when_in(value: str, buckets: dict) -> str:
    cases = " ".join(
        f"WHEN {value} IN {tuple(members)} THEN '{name}'"
        for name, members in buckets.items()
    )
    return f"CASE {cases} END"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def microseconds_between(start: str, end: str) -> str:
    """Return elapsed microseconds, exact up to 100 days. Scales first because intervals cast to whole seconds."""
    return f"bigint(({end} - {start}) * 1000000)"


def total_minutes(microseconds: str) -> str:
    """Sum a microsecond column as minutes. Whole and fractional seconds are summed separately to avoid overflow."""
    return f"(sum({microseconds} div 1000000) / 60 + sum({microseconds} % 1000000) / {MICROSECONDS_PER_MINUTE})"


def time_of_day(timestamp: str) -> str:
    """Format a timestamp's time of day as ``HH:mm:ss``."""
    return f"left(substring_index(string({timestamp}), ' ', -1), 8)"


def time_features(day: str, hour: str) -> dict[str, str]:
    """Return feature expressions for a date and an hour, keyed by column name. Sunday is day 0."""
    return {
        "day_of_week": f"dayofweek({day}) - 1",
        "week_part": f"if(weekday({day}) >= 5, 'weekend', 'weekday')",
        "weekend": flag(f"weekday({day}) >= 5"),
        "daytime": flag(f"{hour} BETWEEN 7 AND 21"),
        "working_hours": flag(f"weekday({day}) < 5 AND {hour} BETWEEN 9 AND 17"),
        "day_period": _case_when_in(hour, DAY_PERIODS),
        "season": _case_when_in(f"month({day})", SEASONS),
    }
