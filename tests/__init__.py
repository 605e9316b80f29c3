"""Tests for the siptally package."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
