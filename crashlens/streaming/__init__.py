"""Structured Streaming jobs over a folder of arriving feed files."""

from crashlens.streaming.jobs import (
    casualties_by_make,
    male_deaths_by_crash,
    read_casualties_by_make,
    read_feed,
    read_male_fatal_crashes,
    start_casualties_by_make,
    start_male_fatal_crashes,
)

__all__ = [
    "casualties_by_make",
    "male_deaths_by_crash",
    "read_casualties_by_make",
    "read_feed",
    "read_male_fatal_crashes",
    "start_casualties_by_make",
    "start_male_fatal_crashes",
]
