"""Test suite for staycourse."""
