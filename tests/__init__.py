"""Tests for tickboard."""
