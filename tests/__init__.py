"""Tests for the pulsegrid library."""
