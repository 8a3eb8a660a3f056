"""Tests for prepcast."""
