"""Tests that objects serialized for tasks can be unpickled on executors without lapsewatch installed."""

import subprocess
import sys

from pyspark import cloudpickle

from lapsewatch.llm.bpe import Tokenizer
from lapsewatch.llm.similarity import JaccardThreshold
from lapsewatch.llm.wildcards import WildcardAutomaton

EXECUTOR_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["lapsewatch"] = None
tokenizer, threshold, automaton = pickle.load(sys.stdin.buffer)
print(tokenizer.encode("hi"), threshold.reached(4, 4, 5), automaton.first_match(pyarrow.array(["ab"])))
"""


def test_task_objects_unpickle_without_library_installed():
    task_objects = (
        Tokenizer({bytes([byte]): byte for byte in range(256)}),
        JaccardThreshold(80),
        WildcardAutomaton(["b", "a*"]),
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", EXECUTOR_SCRIPT], input=cloudpickle.dumps(task_objects)
    )
    assert stdout.strip() == b"[104 105] True [1]"
