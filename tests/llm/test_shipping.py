"""Test that models can be unpickled on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from siptally.llm.encoding import TextEncoder
from siptally.llm.suffix_automaton import SuffixAutomaton
from siptally.llm.token_counts import PieceAutomaton
from siptally.llm.topics import Topics
from siptally.llm.toxicity import ToxicityModel
from siptally.llm.voronoi import MetricJoin


def test_models_unpickle_without_the_package():
    models = [
        MetricJoin,
        PieceAutomaton,
        SuffixAutomaton,
        TextEncoder,
        Topics,
        ToxicityModel,
    ]
    unpickle_script = "import pickle, sys; sys.modules['siptally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(models),
        check=True,
    )
