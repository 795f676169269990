"""Tests for the corpus operators. All texts, URLs, archives and chats are synthetic."""
