"""DuckDB SQL fragments stating the field rules, used by the reference SQL of each query.

The reference SQL is a second, independent statement of what each query
returns, run by DuckDB over the same tables; tests compare the Spark result
with it row for row. These helpers return SQL text for one expression.
"""

from __future__ import annotations

from classgrid.operators.cleaning import Profile


def trim(x: str) -> str:
    """Strip leading and trailing characters up to U+0020."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"


def pieces(x: str) -> str:
    """Split at single spaces with trailing empty pieces dropped."""
    return rf"string_split(regexp_replace({x}, ' +\z', ''), ' ')"


def piece(x: str, index: int) -> str:
    """0-based piece, null when missing."""
    return f"{pieces(x)}[{index + 1}]"


def has_piece(x: str, index: int) -> str:
    return f"coalesce(len({pieces(x)}) > {index}, false)"


def is_int(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND try_cast({x} AS INTEGER) IS NOT NULL, false)"


def to_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS INTEGER) END"


def room_rule(x: str) -> str:
    room = trim(piece(x, 1))
    return f"coalesce({room} <> '' AND upper({room}) <> 'ARR', false)"


def starts_any(x: str, prefixes) -> str:
    tests = " OR ".join(f"starts_with(upper({trim(x)}), '{p}')" for p in prefixes)
    return f"coalesce({tests}, false)"


def reason(p: Profile) -> str:
    """CASE expression naming the first rule of ``p`` a parsed line fails, else NULL."""
    lo, hi = p.fields
    whens = [
        (f"NOT coalesce(n_fields BETWEEN {lo} AND {hi}, false)", "fields"),
        (
            f"{starts_any('location', p.location_prefixes)} OR {starts_any('days', p.slot_prefixes)}"
            f" OR {starts_any('time_slot', p.slot_prefixes)}",
            "placeholder",
        ),
        (f"NOT {room_rule('location')}", "room"),
    ]
    if p.ints:
        whens.append((" OR ".join(f"NOT {is_int(c)}" for c in p.ints), "number"))
    if p.enrollment == "nonzero":
        whens.append((f"NOT coalesce({to_int('enrolled')} <> 0, false)", "enrollment"))
    elif p.enrollment == "nonnegative":
        whens.append((f"NOT coalesce({to_int('enrolled')} >= 0, false)", "enrollment"))
    if p.needs_year:
        whens.append((f"NOT {has_piece('semester', 1)}", "semester"))
    body = " ".join(f"WHEN {cond} THEN '{name}'" for cond, name in whens)
    return f"CASE {body} END"


def accepted(p: Profile) -> str:
    return f"({reason(p)}) IS NULL"


def parsed(table: str, fields: tuple[str, ...], name: str) -> str:
    """CTEs ``<name>_f`` and ``<name>``: the table's lines split into named fields and a count."""
    cols = ",\n         ".join(
        f"CASE WHEN only_commas THEN NULL ELSE string_split(kept, ',')[{i + 1}] END AS {f}"
        for i, f in enumerate(fields)
    )
    return rf"""{name}_f AS (
  SELECT line_id, file_name, line_no, arrived_at, value AS raw_value,
         regexp_replace(regexp_replace(value, '\r\z', ''), ',+\z', '') AS kept,
         regexp_full_match(regexp_replace(value, '\r\z', ''), ',+') AS only_commas
  FROM {table}
), {name} AS (
  SELECT line_id, file_name, line_no, arrived_at, raw_value,
         CASE WHEN only_commas THEN 0 ELSE len(string_split(kept, ',')) END AS n_fields,
         {cols}
  FROM {name}_f
)"""


def day_pattern(x: str) -> str:
    """The weekday letters a pattern stands for, as one string (ranges expanded)."""
    a = f"instr('MTWRFSU', substr({x}, 1, 1))"
    z = f"instr('MTWRFSU', substr({x}, 3, 1))"
    run = (
        f"CASE WHEN length({x}) >= 3 AND {a} > 0 AND {z} >= {a} "
        f"THEN substr('MTWRFSU', {a}, {z} - {a} + 1) ELSE '' END"
    )
    return f"CASE WHEN contains({x}, '-') THEN {run} ELSE {x} END"


def band(x: str, zero: str = "top") -> str:
    zero_band = "220-Inf" if zero == "top" else "000-019"
    return (
        f"CASE WHEN {x} < 0 THEN NULL WHEN {x} = 0 THEN '{zero_band}' WHEN {x} < 20 THEN '000-019' "
        f"WHEN {x} < 60 THEN '020-059' WHEN {x} < 100 THEN '060-099' WHEN {x} < 140 THEN '100-139' "
        f"WHEN {x} < 180 THEN '140-179' WHEN {x} < 220 THEN '180-219' ELSE '220-Inf' END"
    )


def extremes(source: str, by: str, value: str, label: str, avg_over: str = "distinct") -> str:
    """Per group of ``by``: min/max value with smallest label and truncated mean."""
    if avg_over == "distinct":
        mean = f"CAST(sum(DISTINCT {value}) // count(DISTINCT {value}) AS BIGINT)"
    else:
        mean = f"CAST(sum({value}) // count(*) AS BIGINT)"
    return f"""SELECT {by},
  CAST(min({value}) AS BIGINT) AS min_value,
  min({label}) FILTER (WHERE {value} = mn) AS min_label,
  CAST(max({value}) AS BIGINT) AS max_value,
  min({label}) FILTER (WHERE {value} = mx) AS max_label,
  {mean} AS avg_value
FROM (SELECT *, min({value}) OVER (PARTITION BY {by}) AS mn, max({value}) OVER (PARTITION BY {by}) AS mx FROM {source})
GROUP BY {by}"""
