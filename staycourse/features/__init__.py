"""Enrolment-level and course-level features built from the source tables."""
