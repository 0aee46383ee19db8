"""Test the output of the campus jobs on small synthetic inputs."""

from datetime import date

import pytest

from mortise import Source
from mortise.plans.campus import changes, inserts, lookups, reports
from mortise.plans.campus.load import campus_load
from mortise.plans.renumbering import renumber_parent_keys
from mortise.schemas.campus import ENROLLMENTS
from tests.support.frames import collect_sorted_rows
from tests.support.inputs import NOON, make_input, make_request

DAY = date(2025, 9, 1)

TABLES = {
    "app_requests": [
        make_request(
            1, "departments INSERT", {"code": "CS", "name": "Computing"}, row_id=1
        ),
        make_request(2, "departments INSERT", {"code": "AR", "name": "Art"}, row_id=2),
        make_request(
            3, "instructors INSERT", {"full_name": "Vale", "department_id": 1}, row_id=1
        ),
        make_request(
            4,
            "instructors INSERT",
            {"full_name": "Moss", "department_id": 2, "hired_at": None},
            row_id=2,
        ),
    ],
    "students": [
        (1, "S1", "Obi", "obi@example.test", DAY),
        (2, "S2", "Ida", None, DAY),
    ],
    "terms": [(1, "2025 Fall", DAY, date(2025, 12, 20))],
    "courses": [(1, 1, "CS1", "Programs", 3), (2, 1, "CS2", "Proofs", 4)],
    "sections": [
        (1, 1, 1, "A", 1, 40, "Mon", "R1"),
        (2, 2, 1, "A", 2, 35, "Tue", "R2"),
    ],
    "enrollments": [(1, 1, 1, DAY), (2, 2, 1, DAY), (3, 1, 2, DAY), (3, 1, 2, DAY)],
}


@pytest.fixture
def campus(spark, tmp_path):
    """Return a factory that writes the base tables, plus any extra rows, to an input directory."""
    return lambda **extra_rows: make_input(
        tmp_path, {n: TABLES[n] + extra_rows.get(n, []) for n in TABLES}
    )


def test_load_cascades_rejection_to_all_descendants(spark, store, campus):
    input_dir = campus(
        app_requests=[
            make_request(
                5, "departments INSERT", {"code": "CS", "name": "Again"}, row_id=3
            )
        ],
        courses=[(3, 3, "X", "X", 3)],
        sections=[(3, 3, 1, "A", None, 10)],
        enrollments=[(4, 1, 3, DAY), (5, 1, 1, DAY)],
    )
    counts = campus_load(spark, input_dir, store.root, student_no="S1")
    assert collect_sorted_rows(counts.filter("outcome <> 'loaded'")) == [
        ("courses", "orphan", 1),
        ("departments", "duplicate", 1),
        ("enrollments", "duplicate", 1),
        ("enrollments", "orphan", 1),
        ("sections", "orphan", 1),
    ]
    assert collect_sorted_rows(store.read("instructors"), "id", "hired_at") == [
        (1, NOON.date()),
        (2, None),
    ]
    assert collect_sorted_rows(
        store.read("reports/student_schedule"), "code", "room"
    ) == [
        ("CS1", "R1"),
        ("CS2", "R2"),
    ]
    assert collect_sorted_rows(store.read("reports/section_roster"), "full_name") == [
        ("Ida",),
        ("Obi",),
    ]
    assert collect_sorted_rows(store.read("reports/credits_per_student")) == [
        ("S1", "Obi", 7),
        ("S2", "Ida", 3),
    ]


def test_enrollment_resolves_student_inserted_in_same_batch(spark, store, campus):
    requests = [
        make_request(10, "enrollments INSERT", {"student_no": "S3", "section_id": 2}),
        make_request(
            11,
            "students INSERT",
            {"student_no": "S1", "full_name": "Twin", "email": "e"},
        ),
        make_request(
            12,
            "students INSERT",
            {"student_no": "S3", "full_name": "New", "email": "e"},
        ),
        make_request(13, "enrollments INSERT", {"student_no": "S1", "section_id": 1}),
        make_request(14, "enrollments INSERT", {"student_no": "s1", "section_id": 1}),
    ]
    inserts.insert_enrollments_by_student_no(
        spark, campus(app_requests=requests), store.root
    )
    assert collect_sorted_rows(store.read("students"))[2:] == [
        (3, "S3", "New", "e", NOON.date())
    ]
    enrollments = Source(spark, store.root).rows(ENROLLMENTS)
    assert collect_sorted_rows(enrollments)[3:] == [(4, 3, 2, NOON.date(), None)]
    quarantined = collect_sorted_rows(
        store.read("quarantine/enrollments"), "request_id", "outcome"
    )
    assert quarantined == [(13, "duplicate"), (14, "orphan")]


def test_insert_defaults_omitted_capacity_and_rejects_null(spark, store, campus):
    section = {"course_id": 1, "term_id": 1, "section_code": "B"}
    requests = [
        make_request(10, "sections INSERT", {**section, "capacity": None}),
        make_request(11, "sections INSERT", section),
    ]
    inserts.insert_sections(spark, campus(app_requests=requests), store.root)
    assert collect_sorted_rows(store.read("sections"))[2:] == [
        (3, 1, 1, "B", None, 30, None, None)
    ]


def test_grades_are_merged_into_full_table(spark, store, campus):
    updates = [({"grade": "A"}, 3), ({"grade": "B"}, 3), ({}, 3), ({"grade": "C"}, 9)]
    requests = [
        make_request(n, "enrollments UPDATE", payload, row_id=key)
        for n, (payload, key) in enumerate(updates, 10)
    ]
    changes.post_grades(spark, campus(app_requests=requests), store.root)
    assert collect_sorted_rows(store.read("enrollments"), "id", "grade") == [
        (1, None),
        (2, None),
        (3, "B"),
    ]
    assert collect_sorted_rows(store.read("quarantine/enrollments"), "request_id") == [
        (12,),
        (13,),
    ]


def test_restricted_department_delete_preserves_instructor_references(
    spark, store, campus
):
    requests = [
        make_request(10 + key, "departments DELETE", row_id=key) for key in (1, 2)
    ]
    changes.delete_departments_mixed(spark, campus(app_requests=requests), store.root)
    assert collect_sorted_rows(store.read("departments"), "id") == [(1,)]
    assert collect_sorted_rows(store.read("instructors"), "id", "department_id") == [
        (1, 1),
        (2, None),
    ]


def test_instructor_delete_sets_section_foreign_key_to_null(spark, store, campus):
    input_dir = campus(app_requests=[make_request(10, "instructors DELETE", row_id=1)])
    changes.delete_instructors_set_null(spark, input_dir, store.root)
    assert collect_sorted_rows(store.read("instructors"), "id") == [(2,)]
    assert collect_sorted_rows(store.read("sections"), "id", "instructor_id") == [
        (1, None),
        (2, 2),
    ]


def test_student_delete_cascades_to_enrollments(spark, store, campus):
    input_dir = campus(app_requests=[make_request(10, "students DELETE", row_id=1)])
    changes.delete_students_sections_cascade(spark, input_dir, store.root)
    assert collect_sorted_rows(store.read("enrollments"), "id") == [(2,)]
    assert store.read("sections").count() == 2


def test_section_rekey_cascades_to_enrollments(spark, store, campus):
    input_dir = campus(
        app_requests=[make_request(10, "sections REKEY", row_id=1, new_id=7)]
    )
    changes.rekey_sections_cascade(spark, input_dir, store.root)
    assert collect_sorted_rows(store.read("enrollments"), "id", "section_id") == [
        (1, 7),
        (2, 7),
        (3, 2),
    ]


def test_renumbering_updates_foreign_keys_and_leaves_orphans_unmatched(
    spark, store, campus
):
    renumber_parent_keys(
        spark, campus(enrollments=[(4, 2, 20, DAY)]), store.root, first_id=20
    )
    enrollments = collect_sorted_rows(
        store.read("enrollments"), "id", "student_id", "section_id"
    )
    assert enrollments == [(1, 21, 21), (2, 22, 21), (3, 21, 22), (4, 22, 20)]
    sections = collect_sorted_rows(
        store.read("sections"), "id", "course_id", "term_id", "instructor_id"
    )
    assert sections == [(21, 21, 21, 21), (22, 22, 21, 22)]


def test_sections_with_unknown_terms_share_one_partition(spark, store, campus):
    input_dir = campus(
        sections=[(3, 1, 98, "A"), (4, 1, 99, "A"), (5, 1, None, "A"), (6, 1, 1, None)]
    )
    result = lookups.term_sections(spark, input_dir, store.root, course_id=1)
    assert collect_sorted_rows(result, "id", "position") == [(1, 1), (6, 2)]
    stored = store.read("sections")
    assert len({path.rsplit("/", 2)[1] for path in stored.inputFiles()}) == 2
    assert collect_sorted_rows(stored.filter("term IS NULL"), "term_id") == [
        (98,),
        (99,),
        (None,),
    ]


def test_rosters_and_schedules_are_both_published(spark, store, campus):
    reports.publish_term_rosters(spark, campus(), store.root)
    rosters = collect_sorted_rows(
        store.read("rosters"), "section_id", "roster_position", "full_name"
    )
    assert rosters == [(1, 1, "Ida"), (1, 2, "Obi"), (2, 1, "Obi")]
    schedules = collect_sorted_rows(
        store.read("schedules"), "student_id", "schedule_position", "title", "room"
    )
    assert schedules == [
        (1, 1, "Programs", "R1"),
        (1, 2, "Proofs", "R2"),
        (2, 1, "Programs", "R1"),
    ]
