"""Tests for the corpus operators. All texts and chats used in these tests are synthetic."""
