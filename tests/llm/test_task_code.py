"""Tests that executors can load the operators' task code without the package installed."""

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from cratewise.llm.language_mixture import LanguageProfiles
from cratewise.llm.parity_sketches import SimilarityConfig
from cratewise.llm.rule_cascade import PROSE_RULES
from cratewise.llm.secret_ledger import DEFAULT_RULES


def test_models_and_rules_unpickle_without_package_installed():
    payload = cloudpickle.dumps(
        [
            LanguageProfiles(["xx"], np.zeros((1, 1))),
            SimilarityConfig(),
            PROSE_RULES,
            DEFAULT_RULES,
        ]
    )
    program = "import pickle, sys; sys.modules['cratewise'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program], input=payload, check=True, timeout=60
    )
