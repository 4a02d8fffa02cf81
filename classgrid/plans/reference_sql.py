"""Reference SQL: what each query returns, stated in DuckDB SQL over the same tables.

Tables are visible to DuckDB as views named ``schedule_lines``, ``dept_lines``,
``rooms``, ``room_term_seats`` and ``terms``. Tests run these next to the Spark queries and
compare the results row for row; they are a test of the Spark plans, not a
second engine to run in production.
"""

from __future__ import annotations

from classgrid.operators.cleaning import P1, P2, P3, P4, P5, SCHEDULE_PROFILES
from classgrid.plans import sql_fragments as S
from classgrid.sources.lines import DEPT_FIELDS, SCHEDULE_FIELDS

_SCHED = S.parsed("schedule_lines", SCHEDULE_FIELDS, "sched")
_DEPT = S.parsed("dept_lines", DEPT_FIELDS, "dept")
_SCHED_COLS = ", ".join(SCHEDULE_FIELDS)
_DEPT_COLS = ", ".join(DEPT_FIELDS)
_SECTION = "semester, location, days, time_slot, course_name"
_HALL = S.trim(S.piece("location", 0))
_ROOM = S.trim(S.piece("location", 1))
_ENROLLED = S.to_int("enrolled")


def _sections(profile, name="sec") -> str:
    return f"""{name} AS (
  SELECT {_SECTION}, count(*) AS n_lines FROM sched WHERE {S.accepted(profile)} GROUP BY ALL
)"""


def _meeting_days(source="sec", name="mdays") -> str:
    return f"""{name} AS (
  SELECT {_SECTION}, day, count(*) AS n FROM (
    SELECT {_SECTION}, unnest(regexp_extract_all({S.day_pattern('days')}, '(?s).')) AS day FROM {source}
  ) GROUP BY ALL
)"""


_ROOM_DAY = f"""usage AS (
  SELECT semester, day, location, CAST(sum(n) AS BIGINT) AS meetings FROM mdays GROUP BY ALL
)"""

_SLOT = f"""WITH {_SCHED}, {_sections(P2)}, {_meeting_days()}, slots AS (
  SELECT semester, time_slot, CAST(sum(n) AS BIGINT) AS meetings FROM mdays GROUP BY ALL
)"""

_SEASON = f"""{_SLOT}, seasons AS (
  SELECT {S.piece('semester', 0)} AS season, time_slot, CAST(sum(meetings) AS BIGINT) AS meetings
  FROM slots WHERE time_slot <> '' GROUP BY ALL
)"""

_DAILY = f"WITH {_SCHED}, {_sections(P1)}, {_meeting_days()}, {_ROOM_DAY}"

_P3_ROOMS = f"""WITH {_SCHED}, p3 AS (
  SELECT {_HALL} AS hall, {_ROOM} AS room, {_ENROLLED} AS enrolled FROM sched WHERE {S.accepted(P3)}
), rooms_util AS (
  SELECT hall, room, count(*) AS n_lines, CAST(sum(enrolled) AS BIGINT) AS enrolled_sum,
         max(enrolled) AS enrolled_peak,
         CAST(sum(enrolled) * 100 // (greatest(max(enrolled), 1) * count(*)) AS BIGINT) AS utilization
  FROM p3 GROUP BY ALL HAVING count(*) >= 10
)"""


def _dept_shares(zero="top") -> str:
    return f"""WITH {_DEPT}, d4 AS (
  SELECT department, {S.band(_ENROLLED, zero)} AS band FROM dept WHERE {S.accepted(P4)}
), cnt AS (
  SELECT department, band, count(*) AS c FROM d4 GROUP BY ALL
), shares AS (
  SELECT department, band, c, CAST(c * 100 // sum(c) OVER (PARTITION BY department) AS BIGINT) AS pct FROM cnt
)"""


def _year_shares(zero="top") -> str:
    return f"""WITH {_SCHED}, y5 AS (
  SELECT {S.piece('semester', 1)} AS year, {S.band(_ENROLLED, zero)} AS band FROM sched WHERE {S.accepted(P5)}
), cnt AS (
  SELECT year, band, count(*) AS c FROM y5 GROUP BY ALL
), shares AS (
  SELECT year, band, c, CAST(c * 100 // sum(c) OVER (PARTITION BY year) AS BIGINT) AS pct FROM cnt
)"""


PARSE_SCHEDULE_LINES_SQL = f"WITH {_SCHED} SELECT line_id, n_fields, {_SCHED_COLS} FROM sched"

PARSE_DEPT_LINES_SQL = f"WITH {_DEPT} SELECT line_id, n_fields, {_DEPT_COLS} FROM dept"

KEEP_FIELD_COUNT_SQL = f"WITH {_SCHED} SELECT line_id, n_fields FROM sched WHERE n_fields BETWEEN 7 AND 9"

DROP_PLACEHOLDER_LINES_SQL = f"""WITH {_SCHED}
SELECT line_id, location, days, time_slot FROM sched
WHERE n_fields >= 5 AND NOT ({S.starts_any('location', ('UNK', 'ARR', 'R25'))}
  OR {S.starts_any('days', ('UNK', 'ARR'))} OR {S.starts_any('time_slot', ('UNK', 'ARR'))})"""

REQUIRE_ROOM_LINES_SQL = f"""WITH {_SCHED}
SELECT line_id, {_HALL} AS hall, {_ROOM} AS room FROM sched WHERE n_fields >= 3 AND {S.room_rule('location')}"""

REQUIRE_INT_FIELDS_SQL = f"""WITH {_SCHED}
SELECT line_id, {_ENROLLED} AS enrolled, {S.to_int('capacity')} AS capacity FROM sched
WHERE n_fields >= 9 AND {S.is_int('enrolled')} AND {S.is_int('capacity')}"""

NONZERO_ENROLLMENT_LINES_SQL = f"""WITH {_SCHED}
SELECT line_id, {_ENROLLED} AS enrolled FROM sched
WHERE n_fields >= 8 AND {S.is_int('enrolled')} AND {_ENROLLED} <> 0"""

NONNEGATIVE_ENROLLMENT_LINES_SQL = f"""WITH {_SCHED}
SELECT line_id, {_ENROLLED} AS enrolled FROM sched
WHERE n_fields >= 8 AND {S.is_int('enrolled')} AND {_ENROLLED} >= 0"""

ROOMS_WITH_MIN_SECTIONS_SQL = f"""WITH {_SCHED}
SELECT {_HALL} AS hall, {_ROOM} AS room, count(*) AS n_lines FROM sched
WHERE {S.accepted(P3)} GROUP BY ALL HAVING count(*) >= 10"""

SPLIT_LOCATIONS_SQL = f"""WITH {_SCHED}
SELECT line_id, {_HALL} AS hall, {_ROOM} AS room FROM sched WHERE n_fields >= 3 AND {S.has_piece('location', 1)}"""

SPLIT_SEMESTERS_SQL = f"""WITH {_SCHED}
SELECT line_id, {S.piece('semester', 0)} AS season, {S.piece('semester', 1)} AS year FROM sched
WHERE n_fields >= 2 AND {S.has_piece('semester', 1)}"""

SIZE_BAND_LINES_SQL = f"""WITH {_SCHED}
SELECT line_id, {_ENROLLED} AS enrolled, {S.band(_ENROLLED)} AS band FROM sched WHERE {S.accepted(P5)}"""

QUARANTINE_SCHEDULE_LINES_SQL = f"WITH {_SCHED} " + " UNION ALL ".join(
    f"SELECT line_id, '{p.name}' AS profile, reason FROM (SELECT line_id, {S.reason(p)} AS reason FROM sched) "
    "WHERE reason IS NOT NULL"
    for p in SCHEDULE_PROFILES
)

QUARANTINE_DEPT_LINES_SQL = f"""WITH {_DEPT}
SELECT line_id, 'P4' AS profile, reason FROM (SELECT line_id, {S.reason(P4)} AS reason FROM dept)
WHERE reason IS NOT NULL"""

BAD_ENROLLMENT_VALUES_SQL = f"""WITH {_SCHED}
SELECT enrolled, count(*) AS n_lines FROM sched WHERE n_fields >= 8 AND NOT {S.is_int('enrolled')} GROUP BY ALL"""

OVER_CAPACITY_SECTIONS_SQL = f"""WITH {_SCHED}
SELECT line_id, semester, location, course_name, {_ENROLLED} AS enrolled, {S.to_int('capacity')} AS capacity
FROM sched WHERE {S.accepted(P3)} AND {_ENROLLED} > {S.to_int('capacity')}"""

DISTINCT_SECTIONS_SQL = f"WITH {_SCHED}, {_sections(P1)} SELECT * FROM sec"

EXPAND_MEETING_DAYS_SQL = f"WITH {_SCHED}, {_sections(P1)}, {_meeting_days()} SELECT * FROM mdays"

ROOM_DAY_USAGE_SQL = f"{_DAILY} SELECT * FROM usage"

SLOT_USAGE_SQL = f"{_SLOT} SELECT * FROM slots"

SEASON_SLOT_USAGE_SQL = f"{_SEASON} SELECT * FROM seasons"

SEMESTER_SLOT_EXTREMES_SQL = (
    f"{_SLOT}, named AS (SELECT * FROM slots WHERE time_slot <> '') "
    + S.extremes("named", "semester", "meetings", "time_slot")
)

TOP_ROOMS_PER_SEMESTER_SQL = f"""{_DAILY}, per_room AS (
  SELECT semester, location, CAST(sum(meetings) AS BIGINT) AS meetings FROM usage GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY semester ORDER BY meetings DESC) AS INTEGER) AS rank FROM per_room
) WHERE rank <= 10"""

ROOM_SLOT_CONFLICTS_SQL = f"""WITH {_SCHED}, {_sections(P1)}, {_meeting_days()}
SELECT semester, location, day, time_slot, count(DISTINCT course_name) AS n_courses,
       list_sort(list(DISTINCT course_name)) AS course_names
FROM mdays GROUP BY semester, location, day, time_slot HAVING count(DISTINCT course_name) >= 2"""

DEPARTMENT_BAND_COUNTS_SQL = f"{_dept_shares()} SELECT department, band, c AS n_lines FROM shares"

YEAR_BAND_COUNTS_SQL = f"{_year_shares()} SELECT year, band, c AS n_lines FROM shares"

ROOM_UTILIZATION_SQL = f"{_P3_ROOMS} SELECT * FROM rooms_util"

DEPARTMENT_YEAR_SIZE_SHARES_SQL = f"""WITH {_DEPT}, d4 AS (
  SELECT department, {S.piece('semester', 1)} AS year, {S.band(_ENROLLED)} AS band FROM dept
  WHERE {S.accepted(P4)} AND {S.has_piece('semester', 1)}
), cnt AS (SELECT department, year, band, count(*) AS c FROM d4 GROUP BY ALL)
SELECT department, year, band, CAST(c * 100 // sum(c) OVER (PARTITION BY department, year) AS BIGINT) AS pct
FROM cnt"""

DAILY_ROOM_USAGE_REPORT_SQL = f"{_DAILY} " + S.extremes("usage", "semester, day", "meetings", "location")

DAILY_ROOM_USAGE_REPORT_ROW_MEAN_SQL = f"{_DAILY} " + S.extremes(
    "usage", "semester, day", "meetings", "location", "rows"
)

SEASONAL_SLOT_REPORT_SQL = f"{_SEASON} " + S.extremes("seasons", "season", "meetings", "time_slot")

SEASONAL_SLOT_REPORT_ROW_MEAN_SQL = f"{_SEASON} " + S.extremes(
    "seasons", "season", "meetings", "time_slot", "rows"
)

HALL_UTILIZATION_REPORT_SQL = f"{_P3_ROOMS} " + S.extremes("rooms_util", "hall", "utilization", "room")

HALL_UTILIZATION_REPORT_ROW_MEAN_SQL = f"{_P3_ROOMS} " + S.extremes(
    "rooms_util", "hall", "utilization", "room", "rows"
)

DEPARTMENT_SIZE_REPORT_SQL = f"{_dept_shares()} SELECT department, pct, min(band) AS band FROM shares GROUP BY ALL"

DEPARTMENT_SIZE_REPORT_ALL_TIES_SQL = f"{_dept_shares()} SELECT department, pct, band FROM shares"

DEPARTMENT_SIZE_REPORT_ZERO_LOWEST_SQL = (
    f"{_dept_shares('lowest')} SELECT department, pct, min(band) AS band FROM shares GROUP BY ALL"
)

YEARLY_SIZE_REPORT_SQL = f"{_year_shares()} SELECT year, band, pct FROM shares"

YEARLY_SIZE_REPORT_ZERO_LOWEST_SQL = f"{_year_shares('lowest')} SELECT year, band, pct FROM shares"

EXACT_DUPLICATE_LINES_SQL = r"""SELECT regexp_replace(value, '\r\z', '') AS value, count(*) AS n_lines,
  count(DISTINCT file_name) AS n_files, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM schedule_lines GROUP BY 1 HAVING count(*) >= 2"""

FILE_AUDIT_SQL = f"""WITH {_SCHED}
SELECT file_name, split_part(file_name, '/', 2) AS semester_id, count(*) AS n_lines,
  count(*) FILTER (WHERE {S.accepted(P1)}) AS n_p1,
  count(*) FILTER (WHERE {S.accepted(P2)}) AS n_p2,
  count(*) FILTER (WHERE {S.accepted(P3)}) AS n_p3,
  count(*) FILTER (WHERE {S.accepted(P5)}) AS n_p5,
  count(*) FILTER (WHERE ends_with(raw_value, chr(13))) AS n_cr,
  min(arrived_at) AS arrived_at
FROM sched GROUP BY file_name"""

LATE_FILES_SQL = """WITH files AS (
  SELECT file_name, split_part(file_name, '/', 2) AS semester_id, min(arrived_at) AS arrived_at
  FROM schedule_lines GROUP BY file_name
)
SELECT * FROM (
  SELECT f.file_name, f.semester_id, f.arrived_at,
         CAST(date_diff('day', t.ends_on, CAST(timezone('UTC', f.arrived_at) AS DATE)) AS INTEGER) AS days_late
  FROM files f JOIN terms t ON f.semester_id = t.semester_id
) WHERE days_late > 0"""

ROOM_SEAT_FIT_SQL = f"""WITH {_SCHED}, p5 AS (
  SELECT {_HALL} AS hall, {_ROOM} AS room, {_ENROLLED} AS enrolled FROM sched WHERE {S.accepted(P5)}
), seats AS (
  SELECT hall, room, max(seats) AS seats FROM rooms WHERE seats IS NOT NULL GROUP BY ALL
)
SELECT p.hall, p.room, s.seats, count(*) AS n_lines, count(*) FILTER (WHERE p.enrolled > s.seats) AS n_over,
       max(p.enrolled) AS peak_enrolled
FROM p5 p JOIN seats s ON p.hall = s.hall AND p.room = s.room GROUP BY p.hall, p.room, s.seats"""

ROOM_CAPACITY_PRESSURE_SQL = f"""WITH {_SCHED}, hall_lines AS (
  SELECT semester, {_HALL} AS hall, {_ROOM} AS room, {_ENROLLED} AS enrolled FROM sched WHERE {S.accepted(P3)}
), seats AS (
  SELECT hall, room, max(seats) AS seats FROM rooms WHERE seats IS NOT NULL GROUP BY ALL
), per_room AS (
  SELECT p.semester, p.hall, p.room, s.seats, count(*) AS n_lines, count(*) FILTER (WHERE p.enrolled > s.seats) AS n_over
  FROM hall_lines p JOIN seats s ON p.hall = s.hall AND p.room = s.room GROUP BY p.semester, p.hall, p.room, s.seats
)
SELECT *, n_over / n_lines AS over_share,
       dense_rank() OVER (PARTITION BY semester ORDER BY n_over / n_lines DESC) AS overflow_rank
FROM per_room"""

ROOMS_MISSING_FROM_INVENTORY_SQL = f"""WITH {_SCHED}, used AS (
  SELECT {_HALL} AS hall, {_ROOM} AS room, count(*) AS n_lines FROM sched WHERE {S.accepted(P3)} GROUP BY ALL
)
SELECT * FROM used u WHERE NOT EXISTS (SELECT 1 FROM rooms r WHERE r.hall = u.hall AND r.room = u.room)"""

DUPLICATE_ROOM_LISTINGS_SQL = """SELECT hall, room, count(*) AS n_listings, list_sort(list(room_id)) AS room_ids,
  min(seats) AS min_seats, max(seats) AS max_seats
FROM rooms GROUP BY hall, room HAVING count(*) >= 2"""

IDLE_ROOMS_BY_TERM_SQL = f"""{_DAILY}, used AS (
  SELECT hall, room, list(DISTINCT semester_id) AS used_terms FROM (
    SELECT t.semester_id, {S.trim(S.piece('u.location', 0))} AS hall, {S.trim(S.piece('u.location', 1))} AS room
    FROM usage u JOIN terms t ON u.semester = t.semester
  ) GROUP BY hall, room
), inv AS (SELECT DISTINCT hall, room FROM rooms)
SELECT semester_id, hall, room FROM (
  SELECT i.hall, i.room, unnest(list_filter(
    (SELECT list(semester_id) FROM terms),
    lambda x: NOT list_contains(coalesce(u.used_terms, []::VARCHAR[]), x)
  )) AS semester_id
  FROM inv i LEFT JOIN used u ON i.hall = u.hall AND i.room = u.room
)"""

CLEAN_SECTIONS_TABLE_SQL = f"""WITH {_SCHED}
SELECT line_id, semester_id, semester, {S.piece('semester', 0)} AS season, {S.piece('semester', 1)} AS year,
  location, {_HALL} AS hall, {_ROOM} AS room, days, time_slot, course_num, course_name,
  {_ENROLLED} AS enrolled, {S.to_int('capacity')} AS capacity, arrived_at
FROM sched WHERE {S.accepted(P5)}"""

_LATEST = f"""WITH {_SCHED}, v AS (
  SELECT semester_id, course_num, location, days, time_slot, course_name, {_ENROLLED} AS enrolled,
         {S.to_int('capacity')} AS capacity, arrived_at, line_id
  FROM sched WHERE {S.accepted(P5)}
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY semester_id, course_num, location, days, time_slot ORDER BY arrived_at DESC, line_id DESC
    ) AS rn FROM v
  ) WHERE rn = 1
)"""

UPSERT_LATEST_SECTIONS_SQL = f"""{_LATEST}
SELECT semester_id, course_num, location, days, time_slot, course_name, enrolled, capacity, arrived_at, line_id
FROM latest"""

ENROLLMENT_TOTALS_BY_TERM_SQL = f"""{_LATEST}
SELECT l.semester_id, t.season, t.year, count(*) AS sections, CAST(sum(l.enrolled) AS BIGINT) AS enrolled_total,
       sum(l.enrolled) / count(*) AS enrolled_mean
FROM latest l JOIN terms t ON l.semester_id = t.semester_id GROUP BY l.semester_id, t.season, t.year"""


def _line(key: str, value: str) -> str:
    return f"{key} || chr(9) || {value}"


_SUMMARY_TEXT = "printf('%04d', min_value) || '{sep}' || min_label || '{sep}' || printf('%04d', max_value) || '{sep}' || max_label || '{sep}' || printf('%04d', avg_value)"

REPORT_TEXT_LINES_SQL = f"""WITH daily AS ({DAILY_ROOM_USAGE_REPORT_SQL}),
seasonal AS ({SEASONAL_SLOT_REPORT_SQL}),
hall AS ({HALL_UTILIZATION_REPORT_SQL}),
department AS ({DEPARTMENT_SIZE_REPORT_SQL}),
yearly AS ({YEARLY_SIZE_REPORT_SQL})
SELECT 'daily_room_usage_report' AS report, {_line("semester || '~' || day", _SUMMARY_TEXT.format(sep='~'))} AS line FROM daily
UNION ALL SELECT 'seasonal_slot_report', {_line('season', _SUMMARY_TEXT.format(sep='~'))} FROM seasonal
UNION ALL SELECT 'hall_utilization_report', {_line('hall', _SUMMARY_TEXT.format(sep='_'))} FROM hall
UNION ALL SELECT 'department_size_report', {_line("department || '~' || printf('%03d', pct)", 'band')} FROM department
UNION ALL SELECT 'yearly_size_report', {_line("year || '~' || band", "printf('%03d', pct)")} FROM yearly"""

READ_YEARLY_SIZE_REPORT_TEXT_SQL = YEARLY_SIZE_REPORT_SQL

TERM_LINE_COUNTS_SQL = f"""WITH {_SCHED}, kept AS (
  SELECT semester_id, CAST(timezone('UTC', arrived_at) AS DATE) AS arrived_on FROM sched WHERE {S.accepted(P5)}
)
SELECT k.semester_id, count(*) FILTER (WHERE k.arrived_on <= t.ends_on) AS n_on_time,
       count(*) FILTER (WHERE k.arrived_on > t.ends_on) AS n_late
FROM kept k JOIN terms t ON k.semester_id = t.semester_id GROUP BY k.semester_id"""

CROSS_LISTED_GROUPS_SQL = f"""WITH RECURSIVE {_SCHED}, {_sections(P1)},
pairs AS (SELECT DISTINCT semester, location, days, time_slot, course_name FROM sec),
hubs AS (SELECT semester, location, days, time_slot, min(course_name) AS hub FROM pairs GROUP BY ALL),
star AS (
  SELECT DISTINCT p.course_name AS x, h.hub AS y
  FROM pairs p JOIN hubs h USING (semester, location, days, time_slot) WHERE p.course_name <> h.hub
),
links AS (SELECT x, y FROM star UNION SELECT y, x FROM star),
reach(node, label) AS (
  SELECT DISTINCT x, x FROM links
  UNION
  SELECT l.y, r.label FROM reach r JOIN links l ON r.node = l.x
),
groups AS (SELECT node AS course_name, min(label) AS group_id FROM reach GROUP BY node)
SELECT course_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""

HALL_DAY_USAGE_SQL = f"""{_DAILY}, per_room AS (
  SELECT semester, day, {S.trim(S.piece('location', 0))} AS hall, {S.trim(S.piece('location', 1))} AS room,
         sum(meetings) AS meetings
  FROM usage GROUP BY ALL
), inv AS (SELECT DISTINCT hall, room FROM rooms),
per_hall AS (
  SELECT p.semester, p.day, p.hall, CAST(sum(p.meetings) AS BIGINT) AS meetings, count(*) AS rooms_in_use,
         count(*) FILTER (WHERE i.hall IS NOT NULL) AS listed_in_use
  FROM per_room p LEFT JOIN inv i ON p.hall = i.hall AND p.room = i.room GROUP BY ALL
), listed AS (SELECT hall, count(*) AS rooms_listed FROM inv GROUP BY hall)
SELECT h.semester, h.day, h.hall, h.meetings, h.rooms_in_use, h.listed_in_use, l.rooms_listed,
       h.listed_in_use / l.rooms_listed AS share_in_use
FROM per_hall h LEFT JOIN listed l ON h.hall = l.hall"""


_HISTORY_KEYS = "semester_id, course_num, location, days, time_slot"

SECTION_HISTORY_SQL = f"""WITH {_SCHED}, lines AS (
  SELECT {_HISTORY_KEYS}, course_name, {_ENROLLED} AS enrolled, {S.to_int('capacity')} AS capacity, arrived_at
  FROM sched WHERE {S.accepted(P5)}
  QUALIFY row_number() OVER (PARTITION BY {_HISTORY_KEYS}, arrived_at ORDER BY line_id DESC) = 1
), marked AS (
  SELECT *, row_number() OVER s = 1 OR lag(course_name) OVER s IS DISTINCT FROM course_name
            OR lag(enrolled) OVER s IS DISTINCT FROM enrolled OR lag(capacity) OVER s IS DISTINCT FROM capacity AS starts
  FROM lines WINDOW s AS (PARTITION BY {_HISTORY_KEYS} ORDER BY arrived_at)
)
SELECT {_HISTORY_KEYS}, row_number() OVER s AS version, course_name, enrolled, capacity,
       arrived_at AS valid_from, lead(arrived_at) OVER s AS valid_to
FROM marked WHERE starts WINDOW s AS (PARTITION BY {_HISTORY_KEYS} ORDER BY arrived_at)"""

RECONCILE_DEPARTMENT_FEED_SQL = f"""{_LATEST}, {_DEPT}, registrar AS (
  SELECT semester_id, course_num, count(*) AS n, sum(enrolled) AS students FROM latest GROUP BY ALL
), department AS (
  SELECT semester_id, course_num, count(*) AS n, sum(enrolled) AS students FROM (
    SELECT semester_id, course_num, {_ENROLLED} AS enrolled FROM dept WHERE {S.accepted(P4)}
    QUALIFY row_number() OVER (PARTITION BY {_HISTORY_KEYS} ORDER BY arrived_at DESC, line_id DESC) = 1
  ) GROUP BY ALL
)
SELECT semester_id, course_num, coalesce(r.n, 0) AS registrar_sections, coalesce(d.n, 0) AS department_sections,
       CAST(coalesce(r.students, 0) AS BIGINT) AS registrar_enrolled,
       CAST(coalesce(d.students, 0) AS BIGINT) AS department_enrolled,
       CASE WHEN d.n IS NULL THEN 'registrar_only' WHEN r.n IS NULL THEN 'department_only'
            WHEN r.n = d.n AND r.students = d.students THEN 'equal' ELSE 'different' END AS status
FROM registrar r FULL JOIN department d USING (semester_id, course_num)"""

ENROLLMENT_DASHBOARD_CUBE_SQL = f"""{_LATEST}
SELECT year, season, hall, band, count(*) AS sections, CAST(sum(enrolled) AS BIGINT) AS enrolled_total,
       count(DISTINCT place) AS rooms
FROM (
  SELECT t.year, t.season, {_HALL} AS hall, {S.band('enrolled')} AS band, enrolled, [{_HALL}, {_ROOM}] AS place
  FROM latest JOIN terms t USING (semester_id)
) GROUP BY CUBE (year, season, hall, band)"""

ROOM_SIZE_SHORTAGE_SQL = f"""{_LATEST}, sizes AS (SELECT unnest([1, 20, 60, 100, 140, 180, 220]) AS min_seats),
needed AS (
  SELECT semester_id, day, time_slot, min_seats, count(*) AS sections FROM (
    SELECT semester_id, time_slot, enrolled,
           unnest(list_distinct(regexp_extract_all({S.day_pattern('days')}, '(?s).'))) AS day FROM latest
  ) JOIN sizes ON enrolled >= min_seats GROUP BY ALL
), available AS (
  SELECT semester_id, min_seats, count(*) AS rooms FROM (
    SELECT semester_id, hall, room, max(seats) AS seats FROM room_term_seats GROUP BY ALL
  ) JOIN sizes ON seats >= min_seats GROUP BY ALL
)
SELECT semester_id, day, time_slot, min_seats, sections, coalesce(rooms, 0) AS rooms,
       greatest(sections - coalesce(rooms, 0), 0) AS shortage
FROM needed LEFT JOIN available USING (semester_id, min_seats)"""


def _canonical_words(x: str) -> str:
    return rf"regexp_extract_all(nfc_normalize(lower({x})), '[^\x00-\x20]+')"


MATCH_LOCATIONS_TO_INVENTORY_SQL = f"""WITH {_SCHED}, spellings AS (
  SELECT location, count(*) AS n_lines FROM sched WHERE n_fields >= 3 GROUP BY location
), listed AS (
  SELECT {_canonical_words('hall')} || {_canonical_words('room')} AS place, min(room_id) AS room_id FROM rooms
  WHERE len({_canonical_words('hall')}) = 1 AND len({_canonical_words('room')}) = 1 GROUP BY place
)
SELECT s.location, s.n_lines, r.room_id, r.hall, r.room
FROM spellings s LEFT JOIN listed l ON {_canonical_words('s.location')}[1:2] = l.place
LEFT JOIN (SELECT DISTINCT room_id, hall, room FROM rooms) r ON r.room_id = l.room_id"""

_TRIMMED_SLOT = S.trim("time_slot")
_CLOCK = "([01]?[0-9]|2[0-3]):([0-5][0-9])"
_SLOT_PART = [f"CAST(regexp_extract(slot, '{_CLOCK}-{_CLOCK}', {i}) AS INTEGER)" for i in range(1, 5)]

PEAK_ROOMS_IN_USE_SQL = f"""{_DAILY}, slots AS (
  SELECT DISTINCT semester, day, location, {_TRIMMED_SLOT} AS slot FROM mdays
  WHERE regexp_full_match({_TRIMMED_SLOT}, '{_CLOCK}-{_CLOCK}')
), minutes AS (
  SELECT semester, day, minute, count(DISTINCT location) AS in_use FROM (
    SELECT semester, day, location,
           unnest(range({_SLOT_PART[0]} * 60 + {_SLOT_PART[1]}, {_SLOT_PART[2]} * 60 + {_SLOT_PART[3]})) AS minute FROM slots
  ) GROUP BY ALL
), peaks AS (
  SELECT semester, day, max(in_use) AS peak_rooms, CAST(sum(in_use) AS BIGINT) AS room_minutes FROM minutes GROUP BY ALL
)
SELECT semester, day, peak_rooms, printf('%02d:%02d', min(minute) // 60, min(minute) % 60) AS peak_start, room_minutes
FROM peaks JOIN minutes USING (semester, day) WHERE in_use = peak_rooms GROUP BY semester, day, peak_rooms, room_minutes"""

SEATS_AS_OF_TERM_SQL = """
WITH records AS (SELECT r.*, t.starts_on FROM room_term_seats r JOIN terms t USING (semester_id)),
rooms_seen AS (SELECT DISTINCT hall, room FROM records)
SELECT t.semester_id, r.hall, r.room, known.seats, known.semester_id AS as_of_semester_id
FROM rooms_seen r CROSS JOIN terms t LEFT JOIN LATERAL (
  SELECT k.seats, k.semester_id FROM records k
  WHERE k.hall = r.hall AND k.room = r.room AND k.seats IS NOT NULL
    AND (k.starts_on, k.semester_id) <= (t.starts_on, t.semester_id)
  ORDER BY k.starts_on DESC, k.semester_id DESC, k.seats DESC LIMIT 1
) known ON true"""

COURSE_ROTATION_SQL = f"""{_LATEST}, offered AS (
  SELECT DISTINCT course_num, season, year FROM latest JOIN terms USING (semester_id)
), gaps AS (
  SELECT *, year - lag(year) OVER (PARTITION BY course_num, season ORDER BY year) AS gap FROM offered
), shares AS (
  SELECT course_num, season, gap, count(*) AS n, sum(count(*)) OVER (PARTITION BY course_num, season) AS gaps
  FROM gaps WHERE gap IS NOT NULL GROUP BY course_num, season, gap
), cycles AS (SELECT course_num, season, gap FROM shares WHERE gaps >= 3 AND 4 * n >= 3 * gaps)
SELECT o.course_num, o.season, count(*) AS offerings, max(o.year) AS last_year, any_value(c.gap) AS cycle_years,
       max(o.year) + any_value(c.gap) AS next_year
FROM offered o LEFT JOIN cycles c ON o.course_num = c.course_num AND o.season = c.season GROUP BY o.course_num, o.season"""

COURSE_BUNDLES_SQL = f"""{_LATEST}, offered AS (
  SELECT DISTINCT course_num, semester_id, year FROM latest JOIN terms USING (semester_id)
), years AS (SELECT DISTINCT year FROM terms),
spans AS (SELECT a.year AS from_year, b.year AS to_year FROM years a JOIN years b ON b.year >= a.year + 4),
held AS (
  SELECT from_year, to_year, course_num, list(semester_id ORDER BY year, semester_id) AS semester_ids
  FROM spans JOIN offered ON year BETWEEN from_year AND to_year GROUP BY ALL HAVING count(*) >= 4
), bundles AS (
  SELECT from_year, to_year, semester_ids, list(course_num ORDER BY course_num) AS members
  FROM held GROUP BY ALL HAVING count(*) > 1
)
SELECT from_year, to_year, semester_ids, len(members) AS courses, unnest(members) AS course_num
FROM bundles b WHERE NOT EXISTS (
  FROM bundles o WHERE o.members = b.members AND o.from_year <= b.from_year AND o.to_year >= b.to_year
    AND o.to_year - o.from_year > b.to_year - b.from_year
)"""

# The exact numbers that the estimates must come near.
DISTINCT_ROOMS_ANY_SPAN_SQL = f"""WITH {_SCHED}, calendar AS (
  SELECT semester_id, row_number() OVER (ORDER BY starts_on, semester_id) AS place FROM terms
), used AS (
  SELECT DISTINCT {_HALL} AS hall, {_ROOM} AS room, place FROM sched JOIN calendar USING (semester_id) WHERE {S.accepted(P1)}
), spans AS (
  SELECT a.place AS first, b.place AS last, a.semester_id AS from_semester_id, b.semester_id AS to_semester_id
  FROM calendar a JOIN calendar b ON a.place <= b.place
)
SELECT hall, from_semester_id, to_semester_id, count(DISTINCT room) AS rooms
FROM used JOIN spans ON place BETWEEN first AND last GROUP BY ALL"""

DELIVERY_SESSIONS_SQL = """
WITH placed AS (
  SELECT string_split(file_name, '/')[2] AS semester_id, file_name, arrived_at
  FROM schedule_lines WHERE len(string_split(file_name, '/')) >= 3
), numbered AS (
  SELECT *, sum(late) OVER (PARTITION BY semester_id ORDER BY arrived_at) AS delivery FROM (
    SELECT *, CASE WHEN arrived_at - lag(arrived_at) OVER (PARTITION BY semester_id ORDER BY arrived_at)
                        > INTERVAL 720 HOURS THEN 1 ELSE 0 END AS late FROM placed
  )
), single AS (
  SELECT semester_id, delivery, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
         count(DISTINCT file_name) AS files, count(*) AS lines
  FROM numbered GROUP BY semester_id, delivery
)
SELECT semester_id, started_at, ended_at, files, lines,
       date_sub('hour', lag(ended_at) OVER (PARTITION BY semester_id ORDER BY delivery), started_at) // 24 AS silent_days
FROM single"""

DEPARTMENT_GROWTH_SQL = f"""WITH {_DEPT}, latest AS (
  SELECT semester_id, course_num, department, {_ENROLLED} AS enrolled FROM dept WHERE {S.accepted(P4)}
  QUALIFY row_number() OVER (PARTITION BY {_HISTORY_KEYS} ORDER BY arrived_at DESC, line_id DESC) = 1
), totals AS (
  SELECT department, year, count(DISTINCT course_num) AS courses, count(*) AS sections,
         CAST(sum(enrolled) AS BIGINT) AS students, sum(enrolled) / count(*) AS mean_size
  FROM latest JOIN terms USING (semester_id) GROUP BY department, year
)
SELECT t.*, t.courses - b.courses AS courses_change, t.students - b.students AS students_change,
       t.mean_size - b.mean_size AS mean_size_change
FROM totals t LEFT JOIN totals b ON t.department = b.department AND t.year = b.year + 1"""

OVERFULL_SECTION_MOVES_SQL = f"""{_LATEST}, meeting AS (
  SELECT {_HISTORY_KEYS}, enrolled, {_HALL} AS hall, {_ROOM} AS room,
         list_distinct(regexp_extract_all({S.day_pattern('days')}, '(?s).')) AS meets,
         {_SLOT_PART[0]} * 60 + {_SLOT_PART[1]} AS first_minute, {_SLOT_PART[2]} * 60 + {_SLOT_PART[3]} AS last_minute
  FROM (SELECT *, {_TRIMMED_SLOT} AS slot FROM latest) WHERE regexp_full_match(slot, '{_CLOCK}-{_CLOCK}')
), timed AS (SELECT * FROM meeting WHERE len(meets) > 0 AND last_minute > first_minute),
seated AS (
  SELECT semester_id, hall, room, max(seats) AS seats FROM room_term_seats WHERE seats IS NOT NULL GROUP BY ALL
), overfull AS (
  SELECT t.*, s.seats, row_number() OVER () AS request
  FROM timed t JOIN seated s USING (semester_id, hall, room) WHERE t.enrolled > s.seats
), free AS (
  SELECT o.request, s.hall, s.room, s.seats FROM overfull o
  JOIN seated s ON s.semester_id = o.semester_id AND s.seats >= o.enrolled
  ANTI JOIN timed t ON t.semester_id = o.semester_id AND t.hall = s.hall AND t.room = s.room
    AND t.first_minute < o.last_minute AND t.last_minute > o.first_minute AND list_has_any(t.meets, o.meets)
  QUALIFY row_number() OVER (PARTITION BY o.request ORDER BY s.seats, s.hall, s.room) = 1
)
SELECT {_HISTORY_KEYS}, enrolled, o.hall, o.room, o.seats, f.hall AS new_hall, f.room AS new_room, f.seats AS new_seats
FROM overfull o LEFT JOIN free f USING (request)"""
