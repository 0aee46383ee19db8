"""Jobs for campus staff, students, courses, sections and enrollments."""
