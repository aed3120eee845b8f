"""Tests for the corpus operators. All texts, insults and credentials used here are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
