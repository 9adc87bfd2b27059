"""Tests for the vitalstar library."""
