"""Tests for the corpus operators. All texts, pages, addresses and lists used here are synthetic."""
