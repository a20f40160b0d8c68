"""Tests for the tallygrid library."""
