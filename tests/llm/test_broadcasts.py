"""Tests that broadcast values work on executors that cannot import the package."""

import subprocess
import sys

from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.texts import TextBatch


def test_broadcast_value_unpickles_without_package(spark):
    broadcast = send_to_executors(spark, TextBatch.of(["one two"]))
    script = "import pickle, sys; sys.modules['riskloom'] = None; print(pickle.load(sys.stdin.buffer).words().counts)"
    with open(broadcast._path, "rb") as pickle_file:
        result = subprocess.run(
            [sys.executable, "-c", script],
            stdin=pickle_file,
            capture_output=True,
            check=True,
        )
    assert result.stdout.strip() == b"[2]"
