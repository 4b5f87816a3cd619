"""DuckDB SQL that states what a query returns, for testing the Spark plans.

Each ``sql/<query>.sql`` file computes the query of that name over the raw
tables ``bookings``, ``hotel_weather_topic`` and ``weather_lines``, in terms
of the shared building blocks ``scan`` (the .avro rows with dates read),
``ordered`` and ``gaps`` (previous check-ins and gaps) and ``hotels`` (the
decoded topic). ``reference_sql(name)`` returns one self-contained statement.
"""

from __future__ import annotations

from importlib import resources

BUILDING_BLOCKS = ["scan", "ordered", "gaps", "hotels"]


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in BUILDING_BLOCKS)


def reference_sql(name: str) -> str:
    """The self-contained DuckDB statement for query ``name``."""
    ctes = ",\n".join(f"{b} AS (\n{_read(b)}\n)" for b in BUILDING_BLOCKS)
    return f"WITH {ctes}\n{_read(name)}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
