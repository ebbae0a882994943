"""Test data and simple reference implementations used to verify the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
