"""The parser and field rules against a plain-Python statement of the same rules."""

from __future__ import annotations

import re

from builders import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from classgrid.functions.text import hall_of, is_int, room_of, room_rule
from classgrid.sources.lines import SCHEDULE_FIELDS, parse_schedule_lines

CONTROL = "".join(chr(c) for c in range(0x21))


def fields_of(value: str) -> list[str]:
    line = value[:-1] if value.endswith("\r") else value
    kept = line.rstrip(",")
    return [] if line and not kept else kept.split(",")


def pieces_of(text: str) -> list[str]:
    return text.rstrip(" ").split(" ")


def int_of(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return False
    return -(2**31) <= int(text) < 2**31


# Made-up lines from awkward characters: separators, padding, line ends, signs, digits, accents.
ALPHABET = [",", " ", "\t", "\r", "-", "+", "0", "7", "9", "A", "r", "R", "é", "x"]
line = st.lists(st.sampled_from(ALPHABET + [",,", "  ", "Oak 101", "ARR", "2147483648"]), max_size=25).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=60))
def test_parser_matches_rules(spark, texts):
    parsed = parse_schedule_lines(lines_df(spark, texts))
    got = parsed.select(
        "line_id", "n_fields", *SCHEDULE_FIELDS,
        hall_of("location").alias("hall"), room_of("location").alias("room"),
        room_rule("location").alias("has_room"), is_int("enrolled").alias("enrolled_is_int"),
    ).orderBy("line_id").collect()
    for text, row in zip(texts, got):
        fields = fields_of(text)
        assert row.n_fields == len(fields), repr(text)
        for i, name in enumerate(SCHEDULE_FIELDS):
            assert row[name] == (fields[i] if i < len(fields) else None), (repr(text), name)
        location = fields[2] if len(fields) > 2 else None
        if location is None:
            continue
        parts = pieces_of(location)
        assert row.hall == parts[0].strip(CONTROL)
        room = parts[1].strip(CONTROL) if len(parts) > 1 else None
        assert row.room == room
        assert row.has_room == (room is not None and room != "" and room.upper() != "ARR")
        enrolled = fields[7] if len(fields) > 7 else None
        assert row.enrolled_is_int == int_of(enrolled)


def test_trim_matches_python_strip(spark):
    from classgrid.functions.text import trim_text

    samples = ["\t a \r", "\x00x\x1f", "  ", "", "a ", " b"]
    got = spark.createDataFrame([(s,) for s in samples], "s string").select(trim_text("s").alias("t")).collect()
    assert [r.t for r in got] == [s.strip(CONTROL) for s in samples]


def test_int_rule_on_numbers(spark):
    samples = ["0", "-0", "+12", "0012", "2147483647", "-2147483648", "2147483648", "-2147483649", "1e3", "١٢"]
    got = spark.createDataFrame([(s,) for s in samples], "s string").select(is_int("s").alias("ok"))
    assert [r.ok for r in got.collect()] == [int_of(s) for s in samples]
