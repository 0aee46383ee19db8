"""Detect scheduling conflicts between sections that share a student, instructor or room."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, lower, regexp_extract, struct

from mortise.functions.columns import with_costly_column
from mortise.operators.joins import lookup
from mortise.plans.campus.reports import ENROLLMENT_KEY
from mortise.schemas.campus import ENROLLMENTS, SECTIONS
from mortise.sources.scratch import materialize
from mortise.sources.source import open_folders

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

_DAY_PATTERN = f"(?:{'|'.join(WEEKDAYS)})"
_TIME_PATTERN = "([01][0-9]|2[0-3]):([0-5][0-9])"
_SCHEDULE_PATTERN = rf"(?i)\A *({_DAY_PATTERN}(?:/{_DAY_PATTERN})*+) {_TIME_PATTERN}-{_TIME_PATTERN} *\z"
_RESOURCE_KEY = ["kind", "holder", "term_id"]


def with_parsed_schedule(sections: DataFrame) -> DataFrame:
    """Add ``meets``: a weekday bitmask and the start and end minute of day, or null if invalid."""

    def extract_minute_of_day(hour_group: int) -> Column:
        hours, minutes = (
            regexp_extract("schedule", _SCHEDULE_PATTERN, n)
            for n in (hour_group, hour_group + 1)
        )
        return hours.try_cast("int") * 60 + minutes.try_cast("int")

    day_names = lower(regexp_extract("schedule", _SCHEDULE_PATTERN, 1))
    day_mask = sum(
        day_names.contains(day).cast("int") * 2**bit for bit, day in enumerate(WEEKDAYS)
    )
    meets = struct(
        day_mask.alias("days"),
        extract_minute_of_day(2).alias("start"),
        extract_minute_of_day(4).alias("end"),
    )
    parsed = with_costly_column(sections, "meets", meets)
    return parsed.withColumn("meets", expr("IF(meets.start < meets.end, meets, NULL)"))


def _find_booking_conflicts(bookings: DataFrame) -> DataFrame:
    """Return the pairs of overlapping bookings for each resource.

    Each pair matches in only one (day, hour) bucket: the first day they share and the hour in
    which the later one starts. Bookings in different buckets are never compared.
    """
    by_day = bookings.withColumn(
        "day", explode(lit([2**bit for bit in range(len(WEEKDAYS))]))
    )
    by_day = by_day.filter("meets.days & day > 0")
    booking_expr = "struct(meets.start, section_id, meets.end, meets.days)"
    hours_expr = "explode(sequence(meets.start div 60, (meets.end - 1) div 60))"
    active = by_day.selectExpr(
        *_RESOURCE_KEY, "day", f"{hours_expr} AS hour", f"{booking_expr} AS a"
    )
    starting = by_day.selectExpr(
        *_RESOURCE_KEY, "day", "meets.start div 60 AS hour", f"{booking_expr} AS b"
    )
    return (
        active.join(starting, [*_RESOURCE_KEY, "day", "hour"])
        .filter("a < b AND b.start < a.end AND a.days & b.days & (day - 1) = 0")
        .selectExpr(
            "kind",
            "holder",
            "least(a.section_id, b.section_id) AS section_a",
            "greatest(a.section_id, b.section_id) AS section_b",
            "term_id",
            "(least(a.end, b.end) - b.start) * bit_count(a.days & b.days) AS overlap_minutes",
        )
    )


def timetable_clashes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the students, instructors and rooms that have overlapping sections in a term.

    Schedules must fully match the format ``Mon/Wed 10:00-11:15``; other sections are excluded and
    written to ``reports/unreadable_schedules``. Back-to-back sections do not overlap, and empty or
    "online" rooms are treated as null. Columns: ``kind`` (student, instructor or room),
    ``holder, section_a, section_b, term_id`` and the ``overlap_minutes`` per week.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    sections = source.rows(SECTIONS, "term_id", "instructor_id", "room", "schedule")
    sections = materialize(
        with_parsed_schedule(sections.withColumnRenamed("id", "section_id"))
    )
    unparseable = sections.filter("meets IS NULL").select(
        "section_id", "term_id", "schedule"
    )
    store.write("reports/unreadable_schedules", unparseable)

    scheduled = sections.dropna(subset=["meets", "term_id"])
    booking_columns = ("section_id", "term_id", "meets")
    room_expr = "IF(lower(trim(room)) IN ('', 'online'), NULL, room)"
    instructor_room_bookings = scheduled.selectExpr(
        *booking_columns,
        f"stack(2, 'instructor', string(instructor_id), 'room', {room_expr}) AS (kind, holder)",
    )
    enrollments = lookup(
        source.delivered(ENROLLMENTS).select(*ENROLLMENT_KEY).distinct(),
        scheduled,
        "section_id",
    )
    student_bookings = enrollments.selectExpr(
        *booking_columns, "'student' AS kind", "string(student_id) AS holder"
    )
    return _find_booking_conflicts(
        materialize(
            instructor_room_bookings.union(student_bookings).dropna(subset="holder")
        )
    )
