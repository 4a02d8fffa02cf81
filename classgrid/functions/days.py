"""Weekday patterns: which days a section meets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classgrid.functions.text import col_

# Weekday letters in calendar order, Monday first: M T W R(Thursday) F S U(Sunday).
WEEK = "MTWRFSU"


def day_letters(days: Column | str) -> Column:
    """The days a pattern stands for, one array element per meeting.

    A pattern containing ``-`` is the inclusive run of ``MTWRFSU`` from its
    1st to its 3rd character; it gives no day when it is shorter than three
    characters, either end is not a weekday letter or the run goes backwards.
    Characters after the 3rd are ignored. Any other pattern gives one element
    per character as written, unchecked, so ``TBA`` is three days and ``MM``
    meets twice on Monday.
    """
    d = col_(days)
    week = F.lit(WEEK)
    first = F.instr(week, F.substr(d, F.lit(1), F.lit(1)))
    last = F.instr(week, F.substr(d, F.lit(3), F.lit(1)))
    run = F.when(
        (F.length(d) >= 3) & (first > 0) & (last >= first),
        F.substr(week, first, last - first + 1),
    ).otherwise(F.lit(""))
    pattern = F.when(d.contains("-"), run).otherwise(d)
    return F.regexp_extract_all(pattern, F.lit(r"(?s)(.)"), 1)
