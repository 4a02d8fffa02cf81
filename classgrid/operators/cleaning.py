"""Cleaning rules and the profiles the reports apply.

The five reports each filter lines differently: field-count limits,
placeholder prefixes, which numbers must parse and which enrollments count
all vary. One shared cleaner would change their results, so every report
names a profile, and a profile is data rather than code.

Every rule is a built-in column expression; validation adds one nullable
``reason`` column per profile, naming the first failed rule, in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgrid.functions.text import is_int, piece, pieces, room_rule, starts_with_any, to_int, trim_text


@dataclass(frozen=True)
class Profile:
    """Parameters of one cleaning profile; rules apply in the order of the fields.

    ``fields``: allowed field counts (inclusive range) [reason ``fields``].
    ``location_prefixes`` and ``slot_prefixes``: placeholder prefixes that the
    trimmed, upper-cased location, and days and time slot, must not start
    with [``placeholder``]. The room rule on the location [``room``].
    ``ints``: fields that must be Int [``number``]. ``enrollment``:
    ``'nonzero'`` or ``'nonnegative'`` [``enrollment``]. ``needs_year``: the
    semester must have a second piece [``semester``].
    """

    name: str
    fields: tuple[int, int]
    location_prefixes: tuple[str, ...]
    slot_prefixes: tuple[str, ...]
    ints: tuple[str, ...] = ()
    enrollment: str | None = None
    needs_year: bool = False


# Daily room usage report: 7 to 9 fields; placeholders UNKW, ARR, R25 (location) and UNKW, ARR.
P1 = Profile("P1", (7, 9), ("UNKW", "ARR", "R25"), ("UNKW", "ARR"))
# Seasonal time-slot report: as P1 with UNK in place of UNKW.
P2 = Profile("P2", (7, 9), ("UNK", "ARR", "R25"), ("UNK", "ARR"))
# Hall utilization report: exactly 9 fields, both numbers parse, enrollment not zero.
P3 = Profile(
    "P3", (9, 9), ("UNK", "ARR", "R25"), ("UNKW", "ARR"), ("enrolled", "capacity"), "nonzero"
)
# Department size report over the 11-field layout: 10 or 11 fields, enrollment zero or more.
P4 = Profile("P4", (10, 11), ("UNK", "ARR"), ("UNK", "ARR"), ("enrolled",), "nonnegative")
# Yearly size report: 8 or 9 fields, enrollment zero or more, semester names a year.
P5 = Profile("P5", (8, 9), ("UNK", "ARR"), ("UNK", "ARR"), ("enrolled",), "nonnegative", True)

SCHEDULE_PROFILES = (P1, P2, P3, P5)
DEPT_PROFILES = (P4,)
PROFILES = {p.name: p for p in (P1, P2, P3, P4, P5)}


def _profile(p: Profile | str) -> Profile:
    return PROFILES[p] if isinstance(p, str) else p


# Per-line inputs of the rules, computed once per line by :func:`with_rule_inputs`.
RULE_INPUTS = ("_loc", "_days", "_slot", "_room", "_enrolled", "_capacity", "_semester_pieces")


def with_rule_inputs(parsed: DataFrame) -> DataFrame:
    """Adds the normalized fields every rule reads: trimmed upper-case location,
    days and time slot, the trimmed room piece, both numbers as Int, and the
    number of semester pieces.

    They are produced by a one-element generator, so filters and the reason
    expressions of several profiles read them as columns instead of each
    carrying its own copy of the trims, splits and casts.
    """
    if "_loc" in parsed.columns:
        return parsed
    inputs = F.struct(
        F.upper(trim_text("location")).alias("_loc"),
        F.upper(trim_text("days")).alias("_days"),
        F.upper(trim_text("time_slot")).alias("_slot"),
        trim_text(piece("location", 1)).alias("_room"),
        to_int("enrolled").alias("_enrolled"),
        to_int("capacity").alias("_capacity"),
        F.size(pieces("semester")).alias("_semester_pieces"),
    )
    return parsed.select("*", F.inline(F.array(inputs)))


def _starts(name: str, prefixes: tuple[str, ...]) -> Column:
    test = F.lit(False)
    for p in prefixes:
        test = test | F.col(name).startswith(p)
    return F.coalesce(test, F.lit(False))


def fields_ok(p: Profile) -> Column:
    lo, hi = p.fields
    return F.coalesce(F.col("n_fields").between(lo, hi), F.lit(False))


def placeholder_ok(p: Profile) -> Column:
    return ~(
        _starts("_loc", p.location_prefixes) | _starts("_days", p.slot_prefixes) | _starts("_slot", p.slot_prefixes)
    )


def room_ok() -> Column:
    room = F.col("_room")
    return F.coalesce((room != "") & (F.upper(room) != "ARR"), F.lit(False))


def numbers_ok(p: Profile) -> Column:
    test = F.lit(True)
    for name in p.ints:
        test = test & F.col(f"_{name}").isNotNull()
    return test


def enrollment_ok(p: Profile) -> Column:
    e = F.col("_enrolled")
    if p.enrollment == "nonzero":
        return F.coalesce(e != 0, F.lit(False))
    if p.enrollment == "nonnegative":
        return F.coalesce(e >= 0, F.lit(False))
    return F.lit(True)


def reason(p: Profile | str) -> Column:
    """The first rule of the profile a line fails, or null when it passes.

    Reads the columns of :func:`with_rule_inputs`.
    """
    p = _profile(p)
    checks = [
        ("fields", fields_ok(p)),
        ("placeholder", placeholder_ok(p)),
        ("room", room_ok()),
    ]
    if p.ints:
        checks.append(("number", numbers_ok(p)))
    if p.enrollment:
        checks.append(("enrollment", enrollment_ok(p)))
    if p.needs_year:
        checks.append(("semester", F.coalesce(F.col("_semester_pieces") >= 2, F.lit(False))))
    out = None
    for name, ok in checks:
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def accepted(p: Profile | str) -> Column:
    """True when a line passes every rule of the profile (reads :func:`with_rule_inputs` columns)."""
    return reason(p).isNull()


def accept(parsed: DataFrame, p: Profile | str) -> DataFrame:
    """Parsed lines that pass the profile."""
    return with_rule_inputs(parsed).where(accepted(p)).drop(*RULE_INPUTS)


def with_reasons(parsed: DataFrame, profiles=SCHEDULE_PROFILES) -> DataFrame:
    """Adds ``reason_<profile>`` for each profile, computed in one projection."""
    judged = with_rule_inputs(parsed)
    return judged.select(*parsed.columns, *[reason(p).alias(f"reason_{p.name}") for p in profiles])


def rejections(parsed: DataFrame, profiles=SCHEDULE_PROFILES, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per rejected (line, profile) with the first failed rule."""
    return outcomes(parsed, profiles, keep).where(F.col("reason").isNotNull())


def outcomes(parsed: DataFrame, profiles=SCHEDULE_PROFILES, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per (line, profile); ``reason`` is null when the profile accepts the line."""
    verdicts = F.array(
        *[F.struct(F.lit(p.name).alias("profile"), reason(p).alias("reason")) for p in profiles]
    )
    return with_rule_inputs(parsed).select(*keep, F.inline(verdicts))


# The single-rule filters below are the building blocks the profiles combine,
# exposed for jobs that need just one of them.


def filter_field_count(parsed: DataFrame, lo: int, hi: int) -> DataFrame:
    """Lines whose field count (trailing empty fields excluded) lies in ``[lo, hi]``."""
    return parsed.where(F.col("n_fields").between(lo, hi))


def drop_placeholders(
    parsed: DataFrame,
    location_prefixes: tuple[str, ...] = P2.location_prefixes,
    slot_prefixes: tuple[str, ...] = P2.slot_prefixes,
) -> DataFrame:
    """Drops lines whose trimmed, upper-cased location, days or time slot starts with a placeholder prefix."""
    placeholder = (
        starts_with_any("location", location_prefixes)
        | starts_with_any("days", slot_prefixes)
        | starts_with_any("time_slot", slot_prefixes)
    )
    return parsed.where((F.col("n_fields") >= 5) & ~placeholder)


def require_room(parsed: DataFrame) -> DataFrame:
    """Lines whose location has a real room after the hall."""
    return parsed.where((F.col("n_fields") >= 3) & room_rule("location"))


def require_ints(parsed: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Lines whose given fields all parse as Int; those fields become ``int``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_int(c)
    out = parsed.where(cond)
    return out.select(*[to_int(c).alias(c) if c in cols else F.col(c) for c in out.columns])


def filter_enrollment(parsed: DataFrame, rule: str) -> DataFrame:
    """``'nonzero'`` keeps every parsed enrollment but 0; ``'nonnegative'`` keeps 0 and up."""
    e = to_int("enrolled")
    if rule == "nonzero":
        return parsed.where(F.coalesce(e != 0, F.lit(False)))
    if rule == "nonnegative":
        return parsed.where(F.coalesce(e >= 0, F.lit(False)))
    raise ValueError(f"rule must be 'nonzero' or 'nonnegative', not {rule!r}")


def min_support(df: DataFrame, count_col: str, n: int = 10) -> DataFrame:
    """Groups with at least ``n`` rows (a HAVING on an aggregated count)."""
    return df.where(F.col(count_col) >= n)
