"""Tests for pickcast."""
