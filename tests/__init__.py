"""Tests for the kerbside library."""

import pytest

pytest.register_assert_rewrite("tests.support")
