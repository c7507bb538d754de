"""Tests for the training corpus preprocessing operators."""
