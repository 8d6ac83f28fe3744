"""Tests for the tillwatch library."""
