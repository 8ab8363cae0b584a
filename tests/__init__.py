"""Tests for the flapboard library."""
