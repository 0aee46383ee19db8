"""Campus schemas: departments, instructors, students, terms, courses, sections and enrollments."""

from mortise.schemas.documents import Field, payload_fields
from mortise.schemas.tables import (
    Attribute,
    Check,
    TimeDefault,
    ForeignKey,
    OnDelete,
    Table,
)

_ID = Attribute("id", "bigint")

DEPARTMENTS = Table(
    "departments",
    (_ID, Attribute("code", "string"), Attribute("name", "string")),
    unique=(("code",),),
    landed=False,
)

INSTRUCTORS = Table(
    "instructors",
    (
        _ID,
        Attribute("full_name", "string"),
        Attribute("email", "string", nullable=True),
        Attribute("department_id", "bigint", nullable=True),
        Attribute("hired_at", "date", nullable=True, default=TimeDefault.TODAY),
    ),
    unique=(("email",),),
    foreign_keys=(ForeignKey("department_id", DEPARTMENTS, OnDelete.SET_NULL),),
    landed=False,
)

STUDENTS = Table(
    "students",
    (
        _ID,
        Attribute("student_no", "string"),
        Attribute("full_name", "string"),
        Attribute("email", "string", nullable=True),
        Attribute("enrolled_at", "date", default=TimeDefault.TODAY),
    ),
    unique=(("student_no",), ("email",)),
)

TERMS = Table(
    "terms",
    (
        _ID,
        Attribute("name", "string"),
        Attribute("start_date", "date"),
        Attribute("end_date", "date"),
    ),
    unique=(("name",),),
    checks=(Check("date_order", "end_date", "start_date < end_date"),),
)

COURSES = Table(
    "courses",
    (
        _ID,
        Attribute("department_id", "bigint"),
        Attribute("code", "string"),
        Attribute("title", "string"),
        Attribute("credit_hours", "int", minimum=1, maximum=6),
    ),
    unique=(("department_id", "code"),),
    foreign_keys=(ForeignKey("department_id", DEPARTMENTS, OnDelete.RESTRICT),),
)

SECTIONS = Table(
    "sections",
    (
        _ID,
        Attribute("course_id", "bigint"),
        Attribute("term_id", "bigint"),
        Attribute("section_code", "string"),
        Attribute("instructor_id", "bigint", nullable=True),
        Attribute("capacity", "int", default=30, minimum=1),
        Attribute("schedule", "string", nullable=True),
        Attribute("room", "string", nullable=True),
    ),
    unique=(("course_id", "term_id", "section_code"),),
    foreign_keys=(
        ForeignKey("course_id", COURSES, OnDelete.RESTRICT),
        ForeignKey("term_id", TERMS, OnDelete.RESTRICT),
        ForeignKey("instructor_id", INSTRUCTORS, OnDelete.SET_NULL),
    ),
)

ENROLLMENTS = Table(
    "enrollments",
    (
        _ID,
        Attribute("student_id", "bigint"),
        Attribute("section_id", "bigint"),
        Attribute("enrolled_on", "date", default=TimeDefault.TODAY),
        Attribute("grade", "string", nullable=True),
    ),
    unique=(("student_id", "section_id"),),
    foreign_keys=(
        ForeignKey("student_id", STUDENTS, OnDelete.CASCADE),
        ForeignKey("section_id", SECTIONS, OnDelete.CASCADE),
    ),
    feed=True,
)

CAMPUS_TABLES = (
    DEPARTMENTS,
    INSTRUCTORS,
    STUDENTS,
    TERMS,
    COURSES,
    SECTIONS,
    ENROLLMENTS,
)

# Request payload schemas for the campus applications.
NEW_DEPARTMENT = payload_fields(DEPARTMENTS, "code", "name")
NEW_INSTRUCTOR = payload_fields(
    INSTRUCTORS, "full_name", "email", "department_id", "hired_at"
)
NEW_STUDENT = payload_fields(
    STUDENTS, "student_no", "full_name", "email", "enrolled_at"
)
NEW_SECTION = payload_fields(SECTIONS, *SECTIONS.names[1:])
NEW_ENROLLMENT = payload_fields(STUDENTS, "student_no") + payload_fields(
    ENROLLMENTS, "section_id"
)
GRADE_POSTING = (Field("grade", nullable=True),)
