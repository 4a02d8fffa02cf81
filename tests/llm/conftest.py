from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="classgrid-llm-")
