"""Arithmetic on zone-less times."""

from __future__ import annotations

from pyspark.sql import Column


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, whatever the session's time zone.

    ``timestamp_diff`` reads zone-less times in the session's zone and so adds
    or drops an hour across a clock change; an interval does not.
    """
    return (later - earlier).cast("interval second").cast("bigint")
