"""Tests for the pacehouse library."""
